import os

from pyspark.sql import functions as F

from forumlake import jobs
from forumlake.plans import quality
from tests.conftest import data_root


def test_round_trip_keeps_everything(spark):
    rows = jobs.check_round_trip(spark, os.path.join(data_root(), "odd")).collect()
    assert len(rows) == 75
    assert all(r["same_type"] and r["same_stats"] for r in rows)


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "id bigint, name string, flag boolean")
    rows = {r["column_name"]: r for r in quality.profile_table(empty, "t").collect()}
    assert rows["id"]["n_rows"] == 0 and rows["id"]["mean"] is None and rows["name"]["min_value"] is None


def test_profile_formats(spark):
    df = spark.createDataFrame([(1, True, "b"), (3, False, "a")], "n int, f boolean, s string").withColumn(
        "ts", F.lit("2020-01-02 03:04:05.5").cast("timestamp")
    )
    rows = {r["column_name"]: r for r in quality.profile_table(df, "t").collect()}
    assert (rows["n"]["min_value"], rows["n"]["max_value"], rows["n"]["mean"]) == ("1", "3", 2.0)
    assert (rows["f"]["min_value"], rows["f"]["max_value"], rows["f"]["mean"]) == ("false", "true", None)
    assert rows["ts"]["min_value"] == "2020-01-02 03:04:05.500000"
    assert rows["s"]["min_value"] == "a"


def test_duplicate_rows_are_told_apart_by_every_column(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "1:a", ""), (2, "1", ":a"), (3, "", None), (None, "x", "x"), (None, "x", "y")]
    df = spark.createDataFrame(rows, "id long, s string, t string")
    assert tuple(quality.duplicate_rows_report({"t": df}).first()) == ("t", 8, 7, 3, 2)
