"""Publishing the data sets behind the analysis figures for one snapshot.

Every result is computed exactly as its own analysis defines, with default
parameters, and written as a table under the run date (replacing only that
date's copy).  The writes are independent jobs and are submitted together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from forumlake.plans import activity, questions, tags, users
from forumlake.sources import snapshots


def analysis_results(posts: DataFrame, users_df: DataFrame, tags_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "posts_per_month": activity.posts_per_month(posts),
        "signups_per_month": activity.signups_per_month(users_df),
        "posts_vs_signups": activity.posts_vs_signups(posts, users_df),
        "top_tags": tags.top_tags(tags_df),
        "top_tag_counts_daily": tags.top_tag_counts_daily(posts, tags_df),
        "top_tag_totals": tags.top_tag_totals(posts, tags_df),
        "top_tags_by_year": tags.top_tags_by_year(posts, tags_df),
        "tag_totals_in_period": tags.tag_totals_in_period(posts),
        "top_tags_in_period": tags.top_tags_in_period(posts),
        "longest_tenure_users": users.longest_tenure_users(users_df),
        "highest_scored_questions": questions.highest_scored_questions(posts),
        "lowest_scored_questions": questions.lowest_scored_questions(posts),
        "most_viewed_questions": questions.most_viewed_questions(posts),
        "question_acceptance": questions.question_acceptance(posts),
        "most_commented_questions": questions.most_commented_questions(posts),
    }


def publish_analysis_tables(
    spark: SparkSession, posts: DataFrame, users_df: DataFrame, tags_df: DataFrame, out_root: str, run_date: str
) -> DataFrame:
    """Write every figure's data set under ``run_date``; return rows per result."""
    results = analysis_results(posts, users_df, tags_df)

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = snapshots.write_snapshot(df, out_root, run_date, name)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        counts = list(pool.map(write, results.items()))
    return spark.createDataFrame(counts, "result_name string, n_rows bigint")


def publish_from_snapshot(spark: SparkSession, snapshot_root: str, run_date: str, out_root: str) -> DataFrame:
    """Read posts, users and tags of ``run_date`` and publish its results."""
    tables = {n: snapshots.read_snapshot(spark, snapshot_root, run_date, n) for n in ("posts", "users", "tags")}
    return publish_analysis_tables(spark, tables["posts"], tables["users"], tables["tags"], out_root, run_date)
