"""Curated tables are updated bucket by bucket; a snapshot is cleaned and compared row by row."""

import datetime as dt
import os

from forumlake import jobs
from forumlake.catalog import CATALOG, catalog_json, load_catalog
from forumlake.plans.changes import post_content_as_of, snapshot_changes
from forumlake.sources import curated, ingest
from forumlake.sources.curation import curate_snapshot
from forumlake.sources.snapshots import read_snapshot
from forumlake.sources.tables import read_table

POST = "id long, last_activity_date timestamp, score int, body string"
DAY = dt.datetime(2020, 1, 1)


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_upsert_rewrites_only_changed_buckets(spark, scratch_dir):
    root = f"{scratch_dir}/posts"
    first = spark.createDataFrame([(i, DAY, 1, "a") for i in range(500)] + [(3, DAY, 2, None)], POST)
    assert curated.upsert_current_posts(spark, first, root).count() == 500
    before = files(f"{root}/data")

    again = curated.read_current(spark, root, first.schema)
    assert curated.upsert_current_posts(spark, again, root).count() == 500 and files(f"{root}/data") == before

    later = spark.createDataFrame([(7, DAY + dt.timedelta(1), 0, "new"), (8, DAY - dt.timedelta(1), 9, "old"), (1000, DAY, 0, "added")], POST)
    held = curated.bucket_versions(spark, root)
    result = {r.id: r.body for r in curated.upsert_current_posts(spark, later, root).collect()}
    assert result == {7: "new", 8: "a", 1000: "added"}
    now = curated.bucket_versions(spark, root)
    assert 0 < sum(now[b] != v for b, v in held.items()) <= 3 and before <= files(f"{root}/data")
    current = {r.id: (r.score, r.body) for r in curated.read_current(spark, root, first.schema).collect()}
    assert len(current) == 501 and current[3] == (2, None) and current[7] == (0, "new")


def test_unfinished_upsert_is_not_read(spark, scratch_dir):
    root = f"{scratch_dir}/posts"
    rows = spark.createDataFrame([(1, DAY, 1, "a")], POST)
    curated.upsert_current_posts(spark, rows, root)
    rows.write.parquet(f"{root}/data/version=000002/bucket=1")  # made up: an upsert that stopped before its manifest
    assert curated.read_current(spark, root, rows.schema).count() == 1
    later = spark.createDataFrame([(2, DAY, 1, "b")], POST)
    assert curated.upsert_current_posts(spark, later, root).count() == 1
    assert curated.read_current(spark, root, rows.schema).count() == 2


def test_curating_curated_tables_changes_nothing(spark, odd, scratch_dir):
    tables = {name: read_table(spark, odd, name) for name in CATALOG}
    first = {r.table_name: r for r in curate_snapshot(spark, tables, scratch_dir, "2023-01-19").collect()}
    assert all(r.n_rows == r.n_repeats + r.n_quarantined + r.n_kept for r in first.values())
    assert first["votes"].n_quarantined == read_snapshot(spark, scratch_dir, "2023-01-19", "_quarantine/votes").where("failed = array('post_id')").count()
    kept = {name: read_snapshot(spark, scratch_dir, "2023-01-19", name) for name in CATALOG}
    for r in curate_snapshot(spark, kept, scratch_dir, "2023-01-20").collect():
        assert (r.n_repeats, r.n_quarantined, r.n_kept) == (0, 0, first[r.table_name].n_kept)


def test_snapshot_changes(spark):
    schema = "id long, a string, b string"
    earlier = {"t": spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "x", None), (3, "x", "y"), (4, "x", "y"), (4, "z", "y"), (None, "x", "y")], schema)}
    later = {"t": spark.createDataFrame([(1, "x", None), (2, None, "x"), (4, "z", "y"), (4, "x", "y"), (5, "X ", "y")], schema)}
    found = {(r.id, r.change) for r in snapshot_changes(earlier, later).collect()}
    assert found == {("2", "changed"), ("3", "removed"), ("5", "added")}
    back = {(r.id, r.change) for r in snapshot_changes(later, earlier).collect()}
    assert back == {("2", "changed"), ("3", "added"), ("5", "removed")}
    assert snapshot_changes(later, later).isEmpty()


def test_snapshot_changes_of_a_dump(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in CATALOG}
    dump = jobs.dump_tables(spark, sf001)
    counts = {tuple(r) for r in jobs.snapshot_changes(spark, sf001).groupBy("table_name", "change").count().collect()}
    for name in CATALOG:
        old, new = (dict(df.where("id is not null").selectExpr("cast(id as string)", "struct(*) as r").groupBy("id").agg({"r": "collect_set"}).collect()) for df in (dump[name], tables[name]))
        same = {i for i in old.keys() & new.keys() if set(old[i]) == set(new[i])}
        expected = {"added": len(new.keys() - old.keys()), "removed": len(old.keys() - new.keys()), "changed": len(old.keys() & new.keys()) - len(same)}
        assert {(c, n) for t, c, n in counts if t == name} == {(c, n) for c, n in expected.items() if n}


def test_content_before_a_moment(spark):
    schema = "id long, post_history_type_id int, post_id long, creation_date timestamp, text string"
    day = [dt.datetime(2021, 12, d) for d in range(1, 32)]
    rows = [
        (1, 1, 7, day[0], "first title"), (2, 2, 7, day[0], "first body"), (3, 4, 7, day[5], "second title"), (4, 7, 7, day[5], "third title"), (4, 7, 7, day[5], "third title"),
        (5, 5, 7, day[9], None), (6, 10, 7, day[20], "closed"), (7, 3, 7, dt.datetime(2022, 1, 1), "<late>"), (8, 10, 8, day[0], "closed"), (9, 6, 9, day[3], ""),
    ]
    found = {r.post_id: tuple(r)[1:] for r in post_content_as_of(spark.createDataFrame(rows, schema)).collect()}
    assert found == {7: ("third title", None, None, day[9]), 9: (None, None, "", day[3])}


def test_ingest_from_catalog_follows_the_catalog(spark, sf001, scratch_dir):
    assert load_catalog(catalog_json(CATALOG)) == CATALOG
    report = jobs.ingest_from_catalog(spark, sf001)
    n_rows = {r.table_name: r.n_rows for r in report.collect()}
    assert n_rows == {r.table_name: r.n_rows for r in jobs.ingest_dump(spark, sf001).collect()}
    assert [r.column_name for r in report.where("table_name = 'votes'").orderBy("position").collect()] == CATALOG["votes"].columns

    text = """{"Votes": {"schema": {"type": "struct", "fields": [
        {"name": "_Id", "type": "long", "nullable": false, "metadata": []}, {"name": "_UserId", "type": "string", "nullable": true, "metadata": {}}]},
      "column_renames": ["vote", "voter"], "file_name": "ballots"}, "Absent": {"schema": {"type": "struct", "fields": []}, "column_renames": [], "file_name": "nothing"}}"""
    lines = read_table(spark, sf001, "dump_lines")
    found = [tuple(r) for r in ingest.ingest_from_catalog(spark, lines, text, scratch_dir, "2023-01-19").orderBy("position").collect()]
    written = read_snapshot(spark, scratch_dir, "2023-01-19", "ballots")
    n = written.count()
    assert found == [("ballots", 1, "vote", "bigint", n, n), ("ballots", 2, "voter", "string", n, written.where("voter is not null").count())]
