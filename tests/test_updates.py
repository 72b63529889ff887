"""Increments, renamed tags and folded streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from forumlake import jobs
from forumlake.catalog import CATALOG
from forumlake.plans.synonyms import final_names, merge_tag_synonyms
from forumlake.sources.curated import apply_increment, bucket_versions
from forumlake.streaming.compaction import compact_stream_tables
from forumlake.streaming.folding import UpdateStore

DAY = dt.datetime(2020, 1, 1)


def test_increment_counts_and_rewrites_little(spark, scratch_dir):
    schema = "id string, a int"
    current = spark.createDataFrame([(str(i), i) for i in range(1000)] + [("x", None)], schema)
    increment = spark.createDataFrame([("1", 1), ("2", None), ("x", None), ("new", 5)], schema)
    assert tuple(apply_increment(current, increment, scratch_dir).first()) == (1001, 1, 1, 2, 1002)
    assert sorted(bucket_versions(spark, scratch_dir).values())[-3:] in ([1, 2, 2], [1, 1, 2])


def test_increment_is_computed_once(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(value):
        computed.add(1)
        return value

    current = spark.createDataFrame([(str(i), i) for i in range(100)], "id string, a int")
    increment = spark.createDataFrame([("1", 1), ("2", 0), ("new", 5)], "id string, a int").select(F.udf(counted, "string")("id").alias("id"), "a")
    assert tuple(apply_increment(current, increment, scratch_dir).first()) == (100, 1, 1, 1, 101)
    assert computed.value == 3


def test_incremental_dump_covers_all_tables(spark, sf001):
    for r in jobs.apply_incremental_dump(spark, sf001).collect():
        assert r.n_after == r.n_before + r.n_added
        ids = {str(i.id) for i in jobs.dump_tables(spark, sf001)[r.table_name].select("id").distinct().collect() if i.id is not None}
        assert r.n_added + r.n_changed + r.n_unchanged == len(ids)
    assert len(CATALOG) == jobs.apply_incremental_dump(spark, sf001).count()


def test_synonyms_follow_chains_and_loops(spark):
    renames = [("a", "b"), ("b", "c"), ("l3", "l1"), ("l1", "l2"), ("l2", "l3"), ("into", "l2"), ("same", "same"), ("p", "q")]
    rows = [(i, s, t, DAY) for i, (s, t) in enumerate(renames)] + [(20, "a", "old", DAY - dt.timedelta(1)), (21, "c", "unapproved", None), (22, "b", "tie", DAY - dt.timedelta(1)), (23, "p", "r", DAY)]
    names = final_names(spark.createDataFrame(rows, "id long, source_tag_name string, target_tag_name string, approval_date timestamp"))
    assert {tuple(r) for r in names.collect()} == {("a", "c"), ("b", "c"), ("l1", "l1"), ("l2", "l1"), ("l3", "l1"), ("into", "l1"), ("p", "r")}
    posts = [(1, 1, "<a><b><x>"), (2, 1, "<c>"), (3, 1, None), (4, 2, "<a>"), (5, 1, "<l3>"), (6, 1, "")]
    posts = spark.createDataFrame([(*p, DAY, 0, "") for p in posts], "id long, post_type_id int, tags string, last_activity_date timestamp, score int, body string")
    found = {tuple(r) for r in merge_tag_synonyms(posts, names).collect()}
    assert found == {("c", 2, 3), ("x", 1, 1), ("l1", 1, 1), ("", 1, 1)}
    assert final_names(spark.createDataFrame(rows[:0], names.sparkSession.createDataFrame(rows, "id long, source_tag_name string, target_tag_name string, approval_date timestamp").schema)).isEmpty()


def test_store_reads_right_while_it_folds(spark, scratch_dir):
    store = UpdateStore(spark, scratch_dir, ["k"], "k string, n long", fold_every=2)
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("a", 3), ("c", 1)], [("b", 5)]]):
        store.write(spark.createDataFrame(rows, "k string, n long"), batch)
    expected = [("a", 3), ("b", 5), ("c", 1)]
    assert sorted(map(tuple, store.read().collect())) == expected
    listed = store.read()
    store.write(spark.createDataFrame([("d", 1)], "k string, n long"), 4)
    store.fold()
    assert sorted(map(tuple, listed.collect())) == expected  # what it listed is still there
    store.remove_replaced()
    assert os.listdir(f"{scratch_dir}/updates") == [] and len(os.listdir(f"{scratch_dir}/folded")) == 1
    spark.createDataFrame([("z", 1)], "k string, n long").write.parquet(f"{scratch_dir}/folded/through=9")
    os.remove(f"{scratch_dir}/folded/through=9/_SUCCESS")  # made up: a fold that stopped half-way
    assert sorted(map(tuple, store.read().collect())) == [*expected, ("d", 1)]


def test_folded_streams_match_the_plain_ones(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/posts.parquet").repartition(3).write.parquet(f"{scratch_dir}/posts")
    found = compact_stream_tables(spark, f"{sf001}/votes.parquet", f"{scratch_dir}/posts", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", max_files=1)
    rows = {tuple(r)[1:] for r in found.where("result_name = 'tag_counts_daily'").collect()}
    assert rows == {(r.day, r.tag, r.n_posts) for r in jobs.tag_counts_daily(spark, sf001).collect()}
    assert {(r.period, r.n) for r in found.where("result_name = 'posts_per_month'").collect()} == {(r[0], r[1]) for r in jobs.stream_posts_per_month(spark, sf001).collect()}
    votes = {(r.period, int(r.label), r.n) for r in found.where("result_name = 'votes_per_day'").collect()}
    assert votes == {tuple(r) for r in jobs.stream_votes_per_day(spark, sf001).collect()}
