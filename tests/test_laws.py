"""Laws that tie the analyses to each other, on the tables with odd rows."""

import os

from pyspark.sql import functions as F

from forumlake import jobs
from tests.conftest import data_root


def _root():
    return os.path.join(data_root(), "odd")


def test_daily_posts_sum_to_monthly_and_to_the_table(spark):
    daily = jobs.posts_per_day(spark, _root())
    monthly = {r["month"]: r["n_posts"] for r in jobs.posts_per_month(spark, _root()).collect()}
    rolled = {
        r["m"]: r["n"]
        for r in daily.groupBy(F.trunc("day", "month").alias("m")).agg(F.sum("n_posts").alias("n")).collect()
    }
    assert rolled == monthly
    assert sum(monthly.values()) == spark.read.parquet(os.path.join(_root(), "posts.parquet")).count()


def test_pivot_columns_sum_to_tag_totals(spark):
    matrix = jobs.top_tags_by_year(spark, _root())
    totals = {r["tag"]: r["n_posts"] for r in jobs.top_tag_totals(spark, _root()).collect()}
    ranked = jobs.top_tags(spark, _root()).collect()
    sums = matrix.agg(*[F.sum(f"tag_{i}").alias(f"tag_{i}") for i in range(1, 6)]).first()
    tags = spark.read.parquet(os.path.join(_root(), "tags.parquet"))
    top5 = [
        r["tag_name"]
        for r in tags.orderBy(F.desc("count"), F.asc_nulls_last("tag_name"), F.asc("id")).limit(5).collect()
    ]
    for i, name in enumerate(top5, start=1):
        assert (sums[f"tag_{i}"] or 0) == totals.get(name, 0)
    assert len(ranked) == min(15, tags.count())


def test_acceptance_parts_add_up(spark):
    r = jobs.question_acceptance(spark, _root()).first()
    assert r["n_unaccepted"] + r["n_accepted"] == r["n_questions"]


def test_daily_tag_counts_sum_to_reconciled_post_counts(spark):
    daily = jobs.tag_counts_daily(spark, _root()).groupBy("tag").agg(F.sum("n_posts").alias("n"))
    recon = jobs.reconcile_tag_counts(spark, _root()).where(F.col("post_count") > 0)
    a = {r["tag"]: r["n"] for r in daily.collect()}
    b = {r["tag"]: r["post_count"] for r in recon.collect()}
    assert a == b


def test_ingest_rerun_changes_nothing(spark, scratch_dir):
    from forumlake.sources import ingest, snapshots

    lines = spark.read.parquet(os.path.join(_root(), "dump_lines.parquet"))
    first = sorted(tuple(r) for r in ingest.ingest_dump(spark, lines, scratch_dir, "2023-01-19").collect())
    posts = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "2023-01-19", "posts")).collect()
    second = sorted(tuple(r) for r in ingest.ingest_dump(spark, lines, scratch_dir, "2023-01-19").collect())
    again = spark.read.parquet(snapshots.snapshot_path(scratch_dir, "2023-01-19", "posts")).collect()
    assert first == second and sorted(posts) == sorted(again)
    rejects = ingest.read_rejects(spark, scratch_dir, "2023-01-19")
    assert rejects.count() == sum(r[2] for r in first)
    assert rejects.select("file_name", "line_no").distinct().count() == rejects.count()
