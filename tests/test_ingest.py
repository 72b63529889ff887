"""Line-mode XML ingest: classification rules, quarantine and reruns.

The XML lines below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forumlake.catalog import BADGES, CATALOG, VOTES
from forumlake.sources import ingest, snapshots
from forumlake.sources.xml_infer import infer_xml_schema
from forumlake.sources.xml_lines import classify_lines
from tests.conftest import data_root

BOM = "\ufeff"
VOTE_LINES = [
    BOM + '<?xml version="1.0" encoding="utf-8"?>',
    "<votes>",
    '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T13:02:11.250" />',
    '  <row Id="+2" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00" Extra="  padded  " />',
    '  <row Id="3" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" Note="fish & chips" />',
    '  <row Id="4" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" /><row Id="5" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="6" PostId="7"',
    '     VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="x7" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="12345678901234567890" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="" PostId="7" VoteTypeId="2" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="10" PostId="7" VoteTypeId="2" CreationDate="13/45/2020" />',
    '  <row Id="11" PostId="7" VoteTypeId="2" CreationDate="2014-02-30T00:00:00.000" />',
    '  <row Id="12" PostId="7" CreationDate="2014-05-01T00:00:00.000" />',
    '  <row Id="13" PostId="7" VoteTypeId="3000000000" CreationDate="2014-05-01T00:00:00.000" />',
    "",
    "   ",
    "</votes>",
]


def _lines(spark, file_name, lines):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def test_vote_lines_are_classified(spark):
    rows = {r["line_no"]: r for r in classify_lines(_lines(spark, "Votes.xml", VOTE_LINES), VOTES).collect()}
    assert set(rows) == set(range(3, 16)), "structural and blank lines are skipped"
    accepted = {n for n, r in rows.items() if r["reason"] is None}
    assert accepted == {3, 4, 14}
    assert rows[3]["creation_date"] == dt.datetime(2014, 5, 1, 13, 2, 11, 250000)
    assert rows[4]["id"] == 2
    assert rows[14]["vote_type_id"] is None, "a missing attribute is NULL, not a reject"
    for n in (5, 6, 7, 8, 9, 10, 11, 12, 13, 15):
        assert rows[n]["reason"], f"line {n} must be rejected"
    assert "more than one" in rows[6]["reason"]


def test_values_are_decoded_and_kept_verbatim(spark):
    line = (
        '<row Id="1" UserId="2" Name="  Caf&#xE9; &amp; &lt;b&gt;&#xA;x  " Date="2020-01-01T00:00:00" '
        'Class="1" TagBased="TRUE" />'
    )
    r = classify_lines(_lines(spark, "Badges.xml", [line]), BADGES).collect()[0]
    assert r["reason"] is None
    assert r["name"] == "  Café & <b>\nx  "
    assert r["tag_based"] is True


def test_dump_counts_add_up(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "dump_lines.parquet"))
    manifest = {r["table_name"]: r for r in ingest.ingest_dump(spark, lines, scratch_dir, "2023-01-19").collect()}
    assert set(manifest) == set(CATALOG)
    from forumlake.sources.xml_lines import is_structural

    per_file = {
        r["file_name"]: r["n"]
        for r in lines.where(~is_structural(F.col("line"), F.col("file_name"))).groupBy("file_name").agg(F.count("*").alias("n")).collect()
    }
    for spec in CATALOG.values():
        m = manifest[spec.name]
        assert m["n_rows"] + m["n_rejected"] == per_file[spec.file_name]
        written = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "2023-01-19", spec.name))
        assert written.count() == m["n_rows"]
        assert written.columns == spec.columns
    assert snapshots.is_complete(spark, scratch_dir, "2023-01-19")


def test_rerun_after_a_stop_equals_a_clean_run(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "dump_lines.parquet"))
    clean_root, stopped_root = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "stopped")
    clean = sorted(tuple(r) for r in ingest.ingest_dump(spark, lines, clean_root, "2023-01-19").collect())
    ingest.ingest_table(spark, lines, CATALOG["posts"], stopped_root, "2023-01-19")
    ingest.ingest_table(spark, lines.limit(3), CATALOG["votes"], stopped_root, "2023-01-19")
    ingest.ingest_table(spark, lines, CATALOG["tags"], stopped_root, "2023-01-18")
    assert not snapshots.is_complete(spark, stopped_root, "2023-01-19")
    resumed = sorted(tuple(r) for r in ingest.finish_run_date(spark, lines, stopped_root, "2023-01-19").collect())
    assert resumed == clean
    for spec in CATALOG.values():
        a = spark.read.parquet(snapshots.snapshot_path(clean_root, "2023-01-19", spec.name))
        b = spark.read.parquet(snapshots.snapshot_path(stopped_root, "2023-01-19", spec.name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert not snapshots.is_complete(spark, stopped_root, "2023-01-18"), "other dates are left alone"


def test_infer_schema_types(spark):
    lines = [
        '<row Id="1" Score="-3" Ratio="0.5" Flag="True" When="2020-01-01T00:00:00.1" Name="a" Empty="" />',
        '<row Id="2" Score="4" Ratio="2" Flag="false" When="2020-01-02T00:00:00" Name="7" />',
        '<row Id="3" Big="99999999999999999999" />',
        '<row Id="4" Note="fish & chips" />',
    ]
    got = {r["attribute"]: (r["inferred_type"], r["n_present"]) for r in infer_xml_schema(_lines(spark, "X.xml", lines)).collect()}
    assert got == {
        "Id": ("bigint", 3),
        "Score": ("bigint", 2),
        "Ratio": ("double", 2),
        "Flag": ("boolean", 2),
        "When": ("timestamp", 2),
        "Name": ("string", 2),
        "Empty": ("string", 1),
        "Big": ("double", 1),
    }


@pytest.mark.parametrize("bad", ["2023-13-01", "not-a-date"])
def test_run_date_is_checked(bad):
    with pytest.raises(ValueError):
        snapshots.check_run_date(bad)
