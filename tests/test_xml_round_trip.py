"""Typed tables rendered as dump XML and ingested again come back unchanged."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.catalog import CATALOG
from forumlake.sources import ingest, snapshots
from tests.conftest import data_root


def _escaped(c):
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\n", "&#xA;"), ("\r", "&#xD;"), ("\t", "&#x9;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def render_lines(table: DataFrame, spec) -> DataFrame:
    """The rows of a typed table as dump lines, one attribute per non-NULL value."""
    parts = []
    for f in spec.fields:
        col = F.col(f.column)
        if f.sql_type == "timestamp":
            text = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif f.sql_type == "boolean":
            text = F.when(col, F.lit("True")).otherwise(F.lit("False"))
        else:
            text = _escaped(col.cast("string"))
        parts.append(F.when(col.isNotNull(), F.concat(F.lit(f' {f.attribute}="'), text, F.lit('"'))).otherwise(F.lit("")))
    line = F.concat(F.lit("  <row"), *parts, F.lit(" />"))
    body = table.select(F.lit(spec.file_name).alias("file_name"), (F.monotonically_increasing_id() + 3).alias("line_no"), line.alias("line"))
    spark = table.sparkSession
    frame = spark.createDataFrame(
        [(spec.file_name, 1, '\ufeff<?xml version="1.0" encoding="utf-8"?>'), (spec.file_name, 2, f"<{spec.file_name.removesuffix('.xml').lower()}>")],
        "file_name string, line_no long, line string",
    )
    return frame.unionByName(body)


@pytest.mark.parametrize("name", sorted(CATALOG))
def test_round_trip(spark, scratch_dir, name):
    root = os.path.join(data_root(), "odd")
    spec = CATALOG[name]
    original = spark.read.parquet(os.path.join(root, f"{name}.parquet")).select(*spec.columns)
    lines = render_lines(original, spec)
    manifest = ingest.ingest_dump(spark, lines, scratch_dir, "2023-01-19", strict=True).collect()
    assert [(r["table_name"], r["n_rejected"]) for r in manifest] == [(name, 0)]
    back = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "2023-01-19", name))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_strict_ingest_raises_on_a_bad_line(spark, scratch_dir):
    # made-up lines for the test
    lines = spark.createDataFrame(
        [("Tags.xml", 1, '<row Id="1" TagName="a" Count="x" />')], "file_name string, line_no long, line string"
    )
    with pytest.raises(ingest.RejectedLines):
        ingest.ingest_dump(spark, lines, scratch_dir, "2023-01-19", strict=True)
    assert not snapshots.is_complete(spark, scratch_dir, "2023-01-19")
