"""Which lines count as one complete record, and what is read from them."""

import os

import pytest

from forumlake.catalog import CATALOG
from forumlake.plans.quality import check_round_trip
from forumlake.sources import ingest, snapshots
from forumlake.sources.xml_infer import infer_xml_schema
from forumlake.sources.xml_lines import classify_lines

LINK = 'Id="1" CreationDate="2020-01-01T00:00:00" PostId="2" RelatedPostId="3" LinkTypeId="1"'


def _lines(spark, lines, name="PostLinks.xml"):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")


def test_only_one_complete_element_is_a_record(spark):
    # made-up faulty lines
    good = [f"<row {LINK} />", f"  <row {LINK}/>  ", f"<row {LINK} Extra=' > x = y ' />".replace('Id="1"', "Id='1'", 1)]
    bad = [
        f"<row {LINK} /> garbage", f"<row {LINK} /> & x", f"<row {LINK} /></postlinks>", f"<row {LINK.replace(chr(34) + '3' + chr(34), chr(34) + '3&#10;' + chr(34))} />",
        "<foo>", "</div>", f"<row {LINK} /><row {LINK} />", f"<row {LINK}", f"<row {LINK} Note='a & b' />", f"<row {LINK} Id='2' />",
    ]
    found = classify_lines(_lines(spark, ["<postlinks>", *good, *bad, "</postlinks>", ""]), CATALOG["post_links"]).collect()
    assert {r["line_no"]: r["reason"] is None for r in found} == {i + 1: i < len(good) for i in range(len(good + bad))}


def test_attribute_names_are_case_sensitive(spark):
    [row] = classify_lines(_lines(spark, [f"<row {LINK.replace('Id=', 'id=', 1)} />"]), CATALOG["post_links"]).collect()
    assert row["id"] is None and row["post_id"] == 2


def test_inferred_names_come_from_outside_values(spark):
    lines = _lines(spark, ["""<row a="1" A="x" Body="if x = 'a' then y = 'b'" />""", "<row a='&#50;' />"], "Any.xml")
    assert [tuple(r)[1:] for r in infer_xml_schema(lines).collect()] == [("A", "string", 1), ("Body", "string", 1), ("a", "bigint", 2)]


def test_a_failed_rerun_leaves_the_date_incomplete(spark, scratch_dir):
    good, day = _lines(spark, [f"<row {LINK} />"]), "2023-01-19"
    ingest.ingest_dump(spark, good, scratch_dir, day)
    assert snapshots.is_complete(spark, scratch_dir, day)
    more = _lines(spark, [f"<row {LINK} />", f"<row {LINK.replace('1', '7', 1)} />", "broken"])
    with pytest.raises(ingest.RejectedLines):
        ingest.ingest_dump(spark, more, scratch_dir, day, strict=True)
    assert not snapshots.is_complete(spark, scratch_dir, day)
    assert [tuple(r) for r in ingest.finish_run_date(spark, more, scratch_dir, day).collect()] == [("post_links", 2, 1)]


def test_round_trip_ignores_how_files_are_split(spark, scratch_dir):
    df = spark.range(5000).selectExpr("id", "id * 7919 % 1000003 / 7 as x", "cast(id % 13 as string) as s").repartition(7, "s")
    checks = check_round_trip(spark, {"t": df}, os.path.join(scratch_dir, "copies")).collect()
    assert len(checks) == 3 and all(r["same_type"] and r["same_stats"] for r in checks)
