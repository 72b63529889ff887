"""Reading dump XML files from storage.

Two ways in:

* :func:`raw_lines` turns XML files into the ``(file_name, line_no, line)``
  lines the line-mode ingest consumes.  The text source splits large files
  across tasks, and ``line_no`` comes from ``monotonically_increasing_id``:
  unique and increasing along each file (a file's splits are read in
  order), but not dense, so it orders lines without an extra pass.
* :func:`read_xml_document` reads files with Spark's ``xml`` source in
  document mode, for layouts that are not one record per line.  It runs in
  ``FAILFAST`` mode, so malformed XML stops the job instead of silently
  losing the records after it.
* :func:`infer_xml_document` is the same source with schema inference, for
  exploring an unknown file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.catalog import TableSpec
from forumlake.operators.columns import rename_positional
from forumlake.sources.xml_lines import _PREFIX, _converted

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def raw_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of each XML file with an increasing, unique line number."""
    frames = []
    for path in paths:
        frames.append(
            spark.read.text(path).select(
                F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                (F.monotonically_increasing_id() + 1).alias("line_no"),
                F.col("value").alias("line"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_xml_document(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Typed records of a catalog table read with the ``xml`` file source.

    Values are read as strings and converted with the same strict rules as
    the line-mode ingest; a value that does not convert becomes NULL here,
    as document mode has no per-line quarantine.
    """
    schema = T.StructType([T.StructField(_PREFIX + f.attribute, T.StringType(), True) for f in spec.fields])
    raw = (
        spark.read.format("xml")
        .option("rowTag", "row")
        .option("attributePrefix", _PREFIX)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .load(path)
    )
    return rename_positional(raw.select(*[_converted(F.col(_PREFIX + f.attribute), f.sql_type) for f in spec.fields]), spec.columns)


def infer_xml_document(spark: SparkSession, path: str) -> DataFrame:
    """The file's records with columns and types inferred by Spark."""
    return spark.read.format("xml").option("rowTag", "row").option("mode", "FAILFAST").load(path)
