"""Collapsing repeated and re-exported rows.

A post id can appear more than once: exact copies, and re-exports that carry
a later ``last_activity_date`` and a higher score.  The current version of a
post is the row with the latest ``last_activity_date``, then the higher
score, then the greater body in code-point order (NULL lowest).

The plan hash-partitions the ordering and returned columns on ``id`` once
and keeps the first row of each partition group.  Bodies, most of a dump's
bytes, stay out of it: they are read only for the few ids whose newest rows
tie and differ in a returned column.  Spark inserts a partial per-group limit before the
shuffle (``WindowGroupLimit``), so repeated rows are reduced map-side.  Ids
repeat at most a handful of times, so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def version_order() -> list:
    """Newest version first: latest activity, higher score, greater body."""
    return [
        F.col("last_activity_date").desc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("body").desc_nulls_last(),
    ]


def latest_versions(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post id: its current version.

    ``columns`` restricts the output (and so the shuffled bytes) to the
    columns a caller needs.
    """
    keep = list(posts.columns) if columns is None else list(columns)
    if "id" not in keep:
        keep = ["id"] + keep
    if "body" in keep:
        return _newest(posts, keep)
    returned = F.struct(*keep)
    newest = (
        posts.select(*dict.fromkeys(keep + ["last_activity_date", "score"]))
        .withColumn("_version_rank", F.rank().over(Window.partitionBy("id").orderBy(*version_order()[:2])))
        .filter(F.col("_version_rank") == 1)
        .groupBy("id")
        .agg(F.min(returned).alias("_row"), (F.min(returned) == F.max(returned)).alias("_settled"))
    )
    tied = newest.where(~F.col("_settled")).select("id")
    return newest.where("_settled").select("_row.*").unionByName(_newest(posts.join(tied, "id", "left_semi"), keep))


def _newest(posts: DataFrame, keep: list[str]) -> DataFrame:
    w = Window.partitionBy("id").orderBy(*version_order())
    return (
        posts.select(*dict.fromkeys(keep + ["last_activity_date", "score", "body"]))
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .select(*keep)
    )


def one_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop copies: rows sharing ``key`` are identical, any one is kept."""
    return df.dropDuplicates([key])
