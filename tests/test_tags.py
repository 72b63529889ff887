from pyspark.sql import functions as F

from forumlake.functions.tags import split_tags
from forumlake.plans import tags as tag_plans


def test_split_rules(spark):
    cases = [
        ("<a><b-c>", ["a", "b-c"]),
        ("<a><a>", ["a", "a"]),
        ("", [""]),
        ("<>", [""]),
        ("plain", ["plain"]),
        (" Upper", [" Upper"]),
        ("<c++><.net>", ["c++", ".net"]),
        ("<a><>", ["a", ""]),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "tags string")
    got = [r[0] for r in df.select(split_tags("tags")).collect()]
    assert got == [e for _, e in cases]


def test_top_tags_ties_and_order(spark):
    rows = [("1", "b", 10), ("2", "a", 10), ("3", None, 10), ("4", "z", 50), ("5", "c", 1)]
    t = spark.createDataFrame(rows, "id string, tag_name string, count int")
    got = [tuple(r) for r in tag_plans.top_tags(t, k=3).collect()]
    assert got == [("b", 10), ("a", 10), ("z", 50)]


def test_top_tags_by_year_columns_follow_rank(spark):
    posts = spark.createDataFrame(
        [("2020-01-01 00:00:00", "<x><y>"), ("2020-06-01 00:00:00", "<x>"), ("2021-01-01 00:00:00", "<y>")],
        "creation_date string, tags string",
    ).select(F.col("creation_date").cast("timestamp"), "tags")
    t = spark.createDataFrame([("1", "x", 9), ("2", "y", 5), ("3", "never", 1)], "id string, tag_name string, count int")
    got = [tuple(r) for r in tag_plans.top_tags_by_year(posts, t, k=3).collect()]
    assert got == [(2020, 2, 1, None), (2021, None, 1, None)]


def test_cooccurrence_counts_each_pair_once_per_question(spark):
    base = "2020-01-01 00:00:00"
    rows = [(1, 1, "<b><a><a>"), (2, 1, "<a><b><c>"), (3, 2, "<a><b>"), (4, 1, None)]
    posts = spark.createDataFrame(
        [(i, t, base, 0, "x", tags) for i, t, tags in rows],
        "id bigint, post_type_id int, last_activity_date string, score int, body string, tags string",
    ).withColumn("last_activity_date", F.col("last_activity_date").cast("timestamp"))
    got = sorted(tuple(r) for r in tag_plans.tag_cooccurrence(posts).collect())
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
