"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.session import checkpoint_root, fresh_folder

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused folder name under the cluster's shared checkpoint folder."""
    return fresh_folder(checkpoint_root(spark) + "/llm", label)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage where several later steps use the same rows, so that a
    lost executor costs a re-read and not a recomputation, and gives Spark
    the table's real size for choosing joins.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_version(text: Column) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


#: Size as JSON of a table that may be sent to every executor.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows as one side of a join: broadcast if its measured size allows, or joined by a shuffle.

    The other side holds whole texts, which then stay where they are.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and text are in the stored table ``found`` (``doc_id``, ``text_version``)."""
    bad = small_side(found).select(F.col("doc_id").alias("__id"), F.col("text_version").alias("__version"))
    return docs.join(bad, docs.doc_id.eqNullSafe(bad["__id"]) & (text_version(docs.text) == bad["__version"]), "left_anti")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def span_string(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans as text."""

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    base = of(*kinds)
    return found.select("doc_id", *counts, F.sha2(span_string(base), 256).alias("base_sha256"), span_string(F.col("spans")).alias("spans"))
