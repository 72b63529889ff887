from pyspark.sql import functions as F

from forumlake.operators.versions import latest_versions


def _posts(spark, rows):
    return spark.createDataFrame(rows, "id bigint, last_activity_date string, score int, body string, tag string").withColumn(
        "last_activity_date", F.col("last_activity_date").cast("timestamp")
    )


def test_latest_then_score_then_body(spark):
    rows = [
        (1, "2020-01-01 00:00:00", 5, "a", "old"),
        (1, "2021-01-01 00:00:00", 1, "a", "new"),
        (2, "2020-01-01 00:00:00", 1, "z", "low"),
        (2, "2020-01-01 00:00:00", 3, "a", "high"),
        (3, "2020-01-01 00:00:00", 1, None, "null body"),
        (3, "2020-01-01 00:00:00", 1, "b", "body b"),
        (3, "2020-01-01 00:00:00", 1, "a", "body a"),
        (4, "2020-01-01 00:00:00", 1, "same", "copy"),
        (4, "2020-01-01 00:00:00", 1, "same", "copy"),
    ]
    got = {r["id"]: r["tag"] for r in latest_versions(_posts(spark, rows)).collect()}
    assert got == {1: "new", 2: "high", 3: "body b", 4: "copy"}


def test_running_on_own_output_changes_nothing(spark):
    rows = [(1, "2020-01-01 00:00:00", 5, "a", "x"), (1, "2020-01-02 00:00:00", 5, "a", "y"), (2, "2020-01-01 00:00:00", 1, "b", "z")]
    once = latest_versions(_posts(spark, rows))
    twice = latest_versions(once)
    assert sorted(once.collect()) == sorted(twice.collect())
