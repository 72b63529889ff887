"""Structured Streaming jobs over the forum feeds.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes with exactly-once semantics, so a stop and a
restart neither lose nor repeat rows:

* aggregations run in update mode; each micro-batch's updated groups are
  written by ``foreachBatch`` into a folder named after the batch id, which
  a replayed batch simply overwrites.  The current result is, per key, the
  row of the latest batch (:func:`latest_per_key`).
* the vote de-duplication appends through the Parquet file sink, whose
  commit log already makes appends exactly-once.
* the raw-line ingest appends each batch's typed rows and rejects per table
  into batch-id folders, with a per-batch row-count record.

``run_to_end`` drives a query with the ``availableNow`` trigger: it
processes everything present when it starts, in as many micro-batches as
the source limits allow, and stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.catalog import POSTS, VOTES
from forumlake.functions.periods import utc_day, utc_month
from forumlake.functions.tags import explode_tags
from forumlake.sources.xml_files import LINE_SCHEMA
from forumlake.sources.ingest import files_present, for_each_table, write_table_and_rejects

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "_batch_id"


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A file stream over a table: a folder of Parquet files, or one file.

    The file source watches folders, so a table stored as a single file is
    streamed from its parent folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB rather than on the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(out: str):
    """Writes each micro-batch to its own ``_batch_id=<n>`` folder.

    A replayed batch overwrites its folder, and readers get the batch id
    back as a partition column.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of an update-mode result: per key, its latest batch row."""
    try:
        rows = spark.read.parquet(out)
    except Exception as e:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return latest_rows(rows, keys, BATCH_COLUMN).select(*cols)


def latest_rows(rows: DataFrame, keys: list[str], batch_column: str) -> DataFrame:
    """Per key the row of its latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(batch_column).desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def count_posts_per_month(posts: DataFrame) -> DataFrame:
    return posts.groupBy(utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n_posts"))


def count_tags_daily(posts: DataFrame) -> DataFrame:
    tagged = posts.select("creation_date", explode_tags("tags").alias("tag"))
    return tagged.groupBy(utc_day("creation_date").alias("day"), "tag").agg(F.count(F.lit(1)).alias("n_posts"))


def count_votes_per_day(votes: DataFrame, lateness: str = "90 days") -> DataFrame:
    once = votes.withWatermark("creation_date", lateness).dropDuplicates(["id", "creation_date"])
    return once.groupBy(utc_day("creation_date").alias("day"), "vote_type_id").agg(F.count(F.lit(1)).alias("n_votes"))


def stream_posts_per_month(
    spark: SparkSession, posts_path: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running count of posts rows per UTC month; every row counts."""
    posts = table_stream(spark, posts_path, POSTS.schema, max_files)
    run_to_end(count_posts_per_month(posts).writeStream.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint)
    return latest_per_key(spark, out, ["month"], "month date, n_posts bigint").orderBy(F.col("month").desc())


def stream_tag_counts_daily(
    spark: SparkSession, posts_path: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running tag occurrences per UTC day over the post feed."""
    posts = table_stream(spark, posts_path, POSTS.schema, max_files)
    use_rocksdb_state(spark)
    run_to_end(count_tags_daily(posts).writeStream.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint)
    return latest_per_key(spark, out, ["day", "tag"], "day date, tag string, n_posts bigint").orderBy(
        F.col("day").desc(), "tag"
    )


def stream_votes_per_day(
    spark: SparkSession,
    votes_path: str,
    out: str,
    checkpoint: str,
    lateness: str = "90 days",
    max_files: int | None = None,
) -> DataFrame:
    """Running distinct votes per UTC day and type, tolerating late and repeated votes.

    A vote id seen before is ignored: copies share their creation date, so
    de-duplicating on (id, creation_date) under a watermark keeps state only
    for the lateness window.  Votes older than the watermark are dropped.
    """
    votes = table_stream(spark, votes_path, VOTES.schema, max_files)
    use_rocksdb_state(spark)
    run_to_end(count_votes_per_day(votes, lateness).writeStream.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint)
    return latest_per_key(spark, out, ["day", "vote_type_id"], "day date, vote_type_id int, n_votes bigint").orderBy(
        "day", "vote_type_id"
    )


def stream_dedupe_votes(
    spark: SparkSession, votes_path: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append each vote id once to a clean table; later copies are dropped.

    Seen ids live in the RocksDB state store, so the set can outgrow memory.
    """
    votes = table_stream(spark, votes_path, VOTES.schema, max_files)
    use_rocksdb_state(spark)
    run_to_end(votes.dropDuplicates(["id"]).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(VOTES.schema).parquet(out)


MANIFEST_SCHEMA = "table_name string, n_rows bigint, n_rejected bigint"


def stream_ingest_dump_lines(
    spark: SparkSession, lines_path: str, out: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Continuously ingest raw XML lines into per-table typed sinks.

    Each micro-batch is parsed exactly like the batch ingest; its typed rows
    go to ``<out>/<table>/``, its rejects to ``<out>/_rejects/<table>/`` and
    its counts to ``<out>/_progress/``, all in folders of the batch id.
    Returns rows and rejects per table over everything streamed so far.
    """
    lines = table_stream(spark, lines_path, LINE_SCHEMA, max_files)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            part = f"{BATCH_COLUMN}={batch_id}"

            def run(spec):
                n_rows, n_rejected = write_table_and_rejects(
                    batch, spec, f"{out}/{spec.name}/{part}", f"{out}/_rejects/{spec.name}/{part}"
                )
                return spec.name, n_rows, n_rejected

            counts = for_each_table(files_present(batch), run)
            spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                f"{out}/_progress/{part}"
            )
        finally:
            batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(ingest_batch), checkpoint)
    try:
        progress = spark.read.parquet(f"{out}/_progress")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise
    return progress.groupBy("table_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_rejected").cast("bigint").alias("n_rejected")
    ).orderBy("table_name")
