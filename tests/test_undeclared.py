"""Files without a catalog: types from the lines, corrected where told."""

import os

from forumlake import jobs
from forumlake.catalog import load_catalog
from forumlake.sources.undeclared import ingest_undeclared
from forumlake.sources.xml_infer import infer_xml_schema

DATE = "2023-01-19"
# Made up for the test.
ROWS = [
    '<row Id="1" ID="x &amp; y" Rate="1.5" Open="True" At="2020-01-01T00:00:00.5" />',
    '<row Id="22" ID=" 7" Rate="2" Open="false" At="2020-01-02T00:00:00" New.Name="a" />',
    "<row Id='3000000000' ID='' />",
    "<row />",
    '<row Id="4" Id="5" />',
    '<row Id="6" Rate="a & b" />',
]


def ingest(spark, root, corrections):
    lines = spark.createDataFrame([("Things.xml", i, line) for i, line in enumerate(["<things>", *ROWS, "</things>"])], "file_name string, line_no long, line string")
    found = ingest_undeclared(spark, lines, root, DATE, corrections)
    return {r.attribute: tuple(r)[2:] for r in found.collect()}, spark.read.parquet(f"{root}/{DATE}/things")


def test_types_come_from_the_lines(spark, scratch_dir):
    found, table = ingest(spark, scratch_dir, {})
    assert found == {
        "Id": ("bigint", 4, 3, 0), "ID": ("string", 4, 3, 0), "Rate": ("double", 4, 2, 0), "Open": ("boolean", 4, 2, 0),
        "At": ("timestamp", 4, 2, 0), "New.Name": ("string", 4, 1, 0),
    }
    assert set(table.columns) == {"id", "id_2", "rate", "open", "at", "new_name"}
    folder = f"{scratch_dir}/{DATE}/_catalog/things"
    (spec,) = load_catalog("".join(r.value for r in spark.read.text(folder, wholetext=True).collect())).values()
    assert spec.file_name == "Things.xml" and {f.column: f.sql_type for f in spec.fields}["rate"] == "double"
    names = {f.attribute: f.column for f in spec.fields}
    assert {r[names["ID"]] for r in table.collect()} == {"x & y", " 7", "", None}


def test_corrections_keep_records(spark, scratch_dir):
    found, table = ingest(spark, scratch_dir, {"Things.xml": {"Id": "int", "Rate": "bigint"}, "Other.xml": {"Id": "int"}})
    assert found["Id"] == ("int", 4, 2, 1) and found["Rate"] == ("bigint", 4, 1, 1)
    assert table.count() == 4


def test_counts_agree_with_inference(spark, odd):
    present = {(r.file_name, r.attribute): r.n_present for r in infer_xml_schema(spark.read.parquet(os.path.join(odd, "dump_lines.parquet"))).collect()}
    found = jobs.ingest_undeclared(spark, odd).collect()
    assert {(r.file_name, r.attribute): r.n_values + r.n_failed for r in found} == present
    assert {r.attribute: r.data_type for r in found if r.file_name == "Tags.xml"}["Count"] == "int"
    assert all(r.n_failed == 0 for r in jobs.ingest_undeclared(spark, odd, {}).collect())
