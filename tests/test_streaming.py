"""Streams end equal to the batch queries, and restarts repeat nothing."""

import os

import pyarrow.parquet as pq

from forumlake.plans import activity, community, tags
from forumlake.sources import ingest
from forumlake.streaming import feeds
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark


def _split_copy(src: str, dest: str, parts: int) -> str:
    """The table cut into several files, so a stream sees several batches."""
    os.makedirs(dest)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
    return dest


def test_posts_per_month_over_several_batches_and_a_restart(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    src = _split_copy(os.path.join(root, "posts.parquet"), os.path.join(scratch_dir, "posts"), 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    feeds.stream_posts_per_month(spark, src, out, ckpt, max_files=1)
    again = feeds.stream_posts_per_month(spark, src, out, ckpt, max_files=1)
    batch = activity.posts_per_month(spark.read.parquet(os.path.join(root, "posts.parquet")))
    assert_same_rows(rows_of_spark(again), rows_of_spark(batch))


def test_tag_counts_daily_stream_equals_batch(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    src = _split_copy(os.path.join(root, "posts.parquet"), os.path.join(scratch_dir, "posts"), 3)
    got = feeds.stream_tag_counts_daily(spark, src, os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c"), 1)
    batch = tags.tag_counts_daily(spark.read.parquet(os.path.join(root, "posts.parquet")))
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def test_votes_stream_dedupes_and_counts(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    path = os.path.join(root, "votes.parquet")
    src = _split_copy(path, os.path.join(scratch_dir, "votes"), 3)
    votes = spark.read.parquet(path)
    clean = feeds.stream_dedupe_votes(spark, src, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "c1"), 1)
    assert clean.count() == votes.select("id").distinct().count() == clean.select("id").distinct().count()
    per_day = feeds.stream_votes_per_day(spark, src, os.path.join(scratch_dir, "pd"), os.path.join(scratch_dir, "c2"))
    from pyspark.sql import functions as F

    batch = (
        votes.dropDuplicates(["id"])
        .groupBy(F.to_date("creation_date").alias("day"), "vote_type_id")
        .agg(F.count("*").alias("n_votes"))
    )
    assert_same_rows(rows_of_spark(per_day), rows_of_spark(batch))
    assert community.votes_per_month_by_type(votes).count() > 0


def test_stream_ingest_equals_batch_ingest(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path = os.path.join(root, "dump_lines.parquet")
    src = _split_copy(path, os.path.join(scratch_dir, "lines"), 3)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    feeds.stream_ingest_dump_lines(spark, src, out, ckpt, max_files=1)
    streamed = feeds.stream_ingest_dump_lines(spark, src, out, ckpt, max_files=1)
    batch = ingest.ingest_dump(spark, spark.read.parquet(path), os.path.join(scratch_dir, "snap"), "2023-01-19")
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch))
