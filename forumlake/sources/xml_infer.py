"""Discovering the attributes and types of raw dump files without a schema.

Only well-formed single-record lines are examined (the same test the
ingest applies, ignoring declared types).  Each line is taken apart into
attribute names, exactly as written, and values, which Spark's XML parser
decodes.  Each (file, attribute) pair then gets its count and the narrowest
type every present value fits, in this order: bigint, double, boolean,
timestamp, string.  An empty value fits only string.  Nothing is gathered
on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.sources.xml_lines import _TIMESTAMP, _XML_OPTIONS, ATTRIBUTE, DOUBLE, element_problem, is_structural

_BIGINT = r"^[+-]?[0-9]+\z"

TYPE_ORDER = ("bigint", "double", "boolean", "timestamp", "string")


def _fits(value):
    low = F.lower(value)
    return {
        "bigint": value.rlike(_BIGINT) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DOUBLE),
        "boolean": low.isin("true", "false"),
        "timestamp": value.rlike(_TIMESTAMP) & F.concat(value, F.lit("Z")).try_cast("timestamp").isNotNull(),
    }


def infer_xml_schema(lines: DataFrame) -> DataFrame:
    """One row per file and attribute: inferred_type and n_present."""
    line = F.col("line")
    records = lines.where(~is_structural(line, F.col("file_name")) & element_problem(line).isNull())
    pairs = F.arrays_zip(
        F.regexp_extract_all(line, F.lit(ATTRIBUTE), 1).alias("attribute"), F.regexp_extract_all(line, F.lit(ATTRIBUTE), 2).alias("quoted")
    )
    decoded = F.from_xml(F.concat(F.lit("<row v="), "quoted", F.lit("/>")), "_v string", _XML_OPTIONS)["_v"]
    values = records.select("file_name", F.inline(pairs).alias("attribute", "quoted")).select("file_name", "attribute", decoded.alias("value"))
    fits = _fits(F.col("value"))
    stats = values.groupBy("file_name", "attribute").agg(
        F.count(F.lit(1)).alias("n_present"),
        *[F.min(fits[t].cast("int")).alias(f"all_{t}") for t in TYPE_ORDER[:-1]],
    )
    inferred = F.lit("string")
    for t in reversed(TYPE_ORDER[:-1]):
        inferred = F.when(F.col(f"all_{t}") == 1, F.lit(t)).otherwise(inferred)
    return stats.select("file_name", "attribute", inferred.alias("inferred_type"), "n_present").orderBy(
        "file_name", "attribute"
    )
