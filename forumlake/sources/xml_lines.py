"""Parsing raw dump lines into typed records and quarantined rejects.

A dump file is one XML document with one ``<row Attr="value" ... />``
element per line, between a declaration line and the root element's
opening and closing lines.  Lines arrive as a DataFrame of
``(file_name, line_no, line)``; splitting a file into lines lets Spark
spread one large file over many tasks, where the ``xml`` file source reads
a file in one task.

Every line is classified once:

* structural: blank, the declaration (a leading byte-order mark allowed) or
  the bare opening or closing tag of the file's root element, which is named
  like the file; skipped;
* a record: exactly one ``row`` element, well-formed, whose declared
  attributes all convert to their column types; becomes one typed row;
* anything else is rejected with a reason and never dropped silently.

Attribute values are decoded by Spark's own XML parser (``from_xml``) and
kept verbatim otherwise (no trimming).  Conversions are strict: integers
are an optional sign and digits within the column's range, timestamps are
``YYYY-MM-DDTHH:MM:SS`` with an optional fraction read as UTC, booleans
``true``/``false`` in any case.  An absent attribute gives NULL; a present
value that does not convert (the empty string included) rejects the line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.catalog import TableSpec

LINE_COLUMNS = ["file_name", "line_no", "line"]

_PREFIX = "_"
_CORRUPT = "_corrupt_record"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "attributePrefix": _PREFIX,
    "ignoreSurroundingSpaces": "false",
    "rowTag": "row",
}

# Line shapes, matched against the line without a leading byte-order mark.
_BLANK = r"^\s*$"
_DECLARATION = r"^\s*<\?xml[^>]*\?>\s*$"
_BARE_TAG = r"^\s*</?([A-Za-z_][\w.\-]*)\s*>\s*$"
_STARTS_AS_ROW = r"^\s*<row[\s/>]"
# One attribute: its name, then its value in quotes, which cannot hold '<'.
ATTRIBUTE = r"""\s([A-Za-z_:][\w:.\-]*+)\s*+=\s*+("[^"<]*+"|'[^'<]*+')"""
# A whole line that is one complete element with white space around it.
_ELEMENT = rf"^\s*<row(?:\s*{ATTRIBUTE})*+\s*/>\s*\z"
_OPENING_TAG = r"<[^/]"
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)"

# \z and not $, which also matches before a final line break.
_INTEGER = r"^[+-]?[0-9]+\z"
DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def is_structural(line: Column, file_name: Column) -> Column:
    """Blank, declaration and root-tag lines, which carry no record."""
    s = _stripped(line)
    root = F.lower(F.regexp_replace(file_name, r"(?i)\.xml$", ""))
    return s.rlike(_BLANK) | s.rlike(_DECLARATION) | (s.rlike(_BARE_TAG) & (F.regexp_extract(s, _BARE_TAG, 1) == root))


def attribute_names(line: Column) -> Column:
    """Names of a line's attributes, as written; text inside values is not searched."""
    return F.regexp_extract_all(line, F.lit(ATTRIBUTE), 1)


def element_problem(line: Column) -> Column:
    """Why a line is not one complete row element; NULL if it is."""
    names = attribute_names(line)
    return (
        F.when(~line.rlike(_STARTS_AS_ROW), F.lit("not a row element"))
        .when(F.regexp_count(line, F.lit(_OPENING_TAG)) > 1, F.lit("more than one element on the line"))
        .when(~line.rlike(_ELEMENT), F.lit("not one complete element"))
        .when(line.rlike(_BARE_AMPERSAND) | (F.size(F.array_distinct(names)) != F.size(names)), F.lit("malformed XML"))
    )


def _raw_schema(names: list[str]) -> T.StructType:
    fields = [T.StructField(_PREFIX + n, T.StringType(), True) for n in names]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds columns that are computed once per row, however often later steps name them.

    The optimizer copies an ordinary column's expression into every filter
    and column that uses it.  It leaves a generator's output alone.
    """
    values = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.explode(F.array(values)).alias("_computed")).select(*df.columns, "_computed.*")


def parse_elements(lines: DataFrame, attributes: list[str]) -> DataFrame:
    """Adds ``shape`` (NULL for a single well-formed row element, else why
    not) and ``raw``, the named attributes as decoded strings.

    Structural lines must already be removed.  Only attributes with exactly
    the given names reach the decoder, which itself ignores case.
    """
    problem = element_problem(F.col("line"))
    wanted = F.filter(F.regexp_extract_all("line", F.lit(ATTRIBUTE), 0), lambda a: F.regexp_extract(a, ATTRIBUTE, 1).isin(attributes))
    element = F.concat(F.lit("<row"), F.array_join(wanted, ""), F.lit("/>"))
    decoded = F.from_xml(F.when(F.col("problem").isNull(), element), _raw_schema(attributes), _XML_OPTIONS)
    parsed = with_computed(with_computed(lines, {"problem": problem}), {"raw": decoded})
    broken = F.when(F.col("raw").isNull() | F.col(f"raw.{_CORRUPT}").isNotNull(), F.lit("malformed XML"))
    return parsed.withColumn("shape", F.coalesce("problem", broken)).drop("problem")


def _converted(value: Column, sql_type: str) -> Column:
    """The value in its column type; NULL when it does not convert."""
    if sql_type == "string":
        return value
    if sql_type in ("bigint", "int"):
        return F.when(value.rlike(_INTEGER), value.try_cast(sql_type))
    if sql_type == "double":
        return F.when(value.rlike(DOUBLE), value.try_cast("double"))
    if sql_type == "timestamp":
        return F.when(value.rlike(_TIMESTAMP), F.concat(value, F.lit("Z")).try_cast("timestamp"))
    if sql_type == "boolean":
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    raise ValueError(f"unsupported type {sql_type}")


def classify_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Every non-structural line of one file, typed or with a reject reason.

    Returns the line columns, ``reason`` (NULL for an accepted record) and
    one column per catalog field.
    """
    body = lines.where(~is_structural(F.col("line"), F.col("file_name")))
    parsed = parse_elements(body, [f.attribute for f in spec.fields])
    typed, problems = [], []
    for f in spec.fields:
        value = F.col(f"raw.{_PREFIX}{f.attribute}")
        conv = _converted(value, f.sql_type)
        typed.append(conv.alias(f.column))
        problems.append(F.when(value.isNotNull() & conv.isNull(), F.lit(f"bad {f.sql_type} value for {f.attribute}")))
    conversion = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    reason = F.coalesce(F.col("shape"), conversion)
    return parsed.select(*LINE_COLUMNS, reason.alias("reason"), *typed)


def convertible_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed records of one file's lines, with NULL for values that do not convert.

    Attributes are decoded under numbered names, so that some may differ only in case.
    """
    line, names = F.col("line"), [f.attribute for f in spec.fields]
    records = lines.where(~is_structural(line, F.col("file_name")) & element_problem(line).isNull())
    known = F.array(*map(F.lit, names))
    numbered = F.transform(
        F.regexp_extract_all(line, F.lit(ATTRIBUTE), 0),
        lambda a: F.concat(F.lit(" a"), F.array_position(known, F.regexp_extract(a, ATTRIBUTE, 1)).cast("string"), F.lit("="), F.regexp_extract(a, ATTRIBUTE, 2)),
    )
    element = F.concat(F.lit("<row"), F.array_join(numbered, ""), F.lit("/>"))
    decoded = F.from_xml(element, _raw_schema([f"a{i}" for i in range(1, len(names) + 1)]), _XML_OPTIONS)
    raw = with_computed(records, {"raw": decoded})
    return raw.select(*[_converted(F.col(f"raw.{_PREFIX}a{i}"), f.sql_type).alias(f.column) for i, f in enumerate(spec.fields, 1)])


def typed_records(classified: DataFrame, spec: TableSpec) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*spec.columns)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def lines_of(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The lines of the spec's file; the filter reaches the Parquet scan."""
    return lines.where(F.col("file_name") == spec.file_name).select(*LINE_COLUMNS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
