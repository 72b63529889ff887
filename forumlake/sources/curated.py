"""Curated tables with one row per id, updated in place of whole rewrites.

A table's rows are dealt to buckets by a hash of their id.  Their number suits
the table's first rows and stays::

    <root>/data/version=000002/bucket=17/   rows of one bucket as of a version
    <root>/manifest/version=000002/         which version holds each bucket, of how many

An update writes new folders for the buckets that it changes and then a
manifest, which names older folders for all others.  Readers take the newest
complete manifest, so they see the former version until the new one is whole,
and a failed update leaves nothing behind that anyone reads.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.columns import row_digest
from forumlake.operators.versions import latest_versions
from forumlake.session import checkpoint_root, fresh_folder

#: Rows of a bucket when a table is new, and the fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 250_000, 8

MANIFEST = "bucket int, held_by int, buckets int"

_VERSION = re.compile(r"version=(\d+)$")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Numbers of all versions begun, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    found: dict[int, bool] = {}
    for part in ("data", "manifest"):
        base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{part}")
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(base) if fs.exists(base) else []:
            if m := _VERSION.search(status.getPath().getName()):
                done = part == "manifest" and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found[int(m.group(1))] = bool(done) or found.get(int(m.group(1)), False)
    return sorted(found.items())


def _manifest(spark: SparkSession, root: str) -> list:
    """Rows of the newest complete manifest; none for a new table."""
    complete = [number for number, done in _versions(spark, root) if done]
    if not complete:
        return []
    return spark.read.schema(MANIFEST).parquet(f"{root.rstrip('/')}/manifest/version={complete[-1]:06d}").collect()


def bucket_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """The version that holds each bucket, as of the newest complete one; empty for a new table."""
    return {row.bucket: row.held_by for row in _manifest(spark, root)}


def _bucket_paths(root: str, held: dict[int, int]) -> list[str]:
    return [f"{root.rstrip('/')}/data/version={version:06d}/bucket={bucket}" for bucket, version in sorted(held.items())]


def read_current(spark: SparkSession, root: str, schema, buckets: set[int] | None = None) -> DataFrame:
    """The table's rows, or those of some buckets."""
    held = {b: v for b, v in bucket_versions(spark, root).items() if buckets is None or b in buckets}
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*_bucket_paths(root, held))


def upsert(incoming: DataFrame, root: str, merge: Callable[[DataFrame, DataFrame], DataFrame], key: str = "id") -> set[int]:
    """Merge ``incoming`` rows into the table; return the buckets that were rewritten.

    ``merge`` takes current and incoming rows and returns one row per key.
    Buckets whose incoming rows are all in the table already stay as they are.
    """
    spark, manifest = incoming.sparkSession, _manifest(incoming.sparkSession, root)
    if not manifest:
        rows = incoming.count()
        merged = merge(spark.createDataFrame([], incoming.schema), incoming)
        return _write_buckets(merged, root, key, {}, max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))) if rows else set()
    bucket = _bucket(key, manifest[0].buckets)
    marked = incoming.select(bucket.alias("bucket"), F.col(key).alias("key"), row_digest(incoming).alias("digest"))
    asked = {row.bucket for row in marked.select("bucket").distinct().collect()}
    current = read_current(spark, root, incoming.schema, asked)
    known = current.select(F.col(key).alias("key"), row_digest(current).alias("digest"))
    touched = {row.bucket for row in marked.join(known, ["key", "digest"], "left_anti").select("bucket").distinct().collect()}
    return _rewrite(incoming, root, merge, key, manifest, touched)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _rewrite(incoming: DataFrame, root: str, merge: Callable[[DataFrame, DataFrame], DataFrame], key: str, manifest: list, touched: set[int]) -> set[int]:
    """Merge ``incoming`` rows into the ``touched`` buckets."""
    if not touched:
        return touched
    buckets = manifest[0].buckets
    current = read_current(incoming.sparkSession, root, incoming.schema, touched)
    merged = merge(current, incoming.where(_bucket(key, buckets).isin(sorted(touched))))
    return _write_buckets(merged, root, key, {row.bucket: row.held_by for row in manifest}, buckets)


def _write_buckets(merged: DataFrame, root: str, key: str, held: dict[int, int], buckets: int) -> set[int]:
    """Write whole buckets as a new version, beside those ``held`` by older ones; return the written ones."""
    spark, versions = merged.sparkSession, _versions(merged.sparkSession, root)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{root.rstrip('/')}/data/version={number:06d}"
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    merged.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").write.partitionBy("bucket").mode("errorifexists").parquet(path)
    written = {row.bucket for row in spark.read.schema("bucket int").parquet(path).distinct().collect()}
    rows = [(*pair, buckets) for pair in sorted((held | dict.fromkeys(written, number)).items())]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{root.rstrip('/')}/manifest/version={number:06d}")
    return written


def upsert_current_posts(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Merge ``incoming`` post rows into the curated posts table; return the current rows of their ids."""
    newest = latest_versions(incoming)
    upsert(newest, root, lambda current, new: latest_versions(current.unionByName(new)))
    return read_current(spark, root, incoming.schema).join(incoming.select("id").distinct(), "id", "left_semi").select(*incoming.columns)


def apply_increment(current: DataFrame, increment: DataFrame, root: str) -> DataFrame:
    """Write the ``current`` rows as a curated table and replace those that ``increment`` has anew.

    Both hold one row per id.  Returns one row that counts ids before and
    after, and the increment's added, changed and unchanged ones.
    """
    spark = current.sparkSession
    scratch = fresh_folder(checkpoint_root(spark), "increment")
    increment.write.parquet(f"{scratch}/rows")  # several steps use it, and it may come from parsed text
    increment = spark.read.schema(increment.schema).parquet(f"{scratch}/rows")
    upsert(current, root, lambda old, new: new)
    before, manifest = read_current(spark, root, current.schema), _manifest(spark, root)
    known = before.select("id", row_digest(before).alias("known"))
    bucket = _bucket("id", manifest[0].buckets if manifest else LEAST_BUCKETS)
    new = increment.select("id", bucket.alias("bucket"), row_digest(increment).alias("row"))
    state = F.when(F.col("known").isNull(), "added").when(F.col("known") != F.col("row"), "changed").otherwise("unchanged")
    found = new.join(known, "id", "left").groupBy("bucket", state.alias("state")).count().collect()  # three rows per bucket at most
    n = {state: sum(row["count"] for row in found if row.state == state) for state in ("added", "changed", "unchanged")}
    n_before = before.count()

    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select("id"), "id", "left_anti").unionByName(new)

    if manifest:
        _rewrite(increment, root, replace, "id", manifest, {row.bucket for row in found if row.state != "unchanged"})
    else:
        upsert(increment, root, replace)
    after = read_current(spark, root, current.schema).count()
    return spark.createDataFrame([(n_before, *n.values(), after)], "n_before bigint, n_added bigint, n_changed bigint, n_unchanged bigint, n_after bigint")
