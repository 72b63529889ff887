"""Top-k selection.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
keeps its own k best rows and only those reach the final merge, so no full
sort or shuffle of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under ``order``, numbered 1..k.

    The numbering window runs over at most k rows, after the limit.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_tags_by_stored_count(tags: DataFrame, k: int) -> DataFrame:
    """The k tags rows with the largest stored count, ranked 1..k.

    Ties go to the smaller tag name (NULL names last), then the smaller id.
    Returns ``tag_name``, ``count`` and ``rank``; at most k rows, so the
    result is safe to broadcast.
    """
    order = [F.col("count").desc_nulls_last(), F.col("tag_name").asc_nulls_last(), F.col("id").asc_nulls_last()]
    return ranked_top_k(tags.select("id", "tag_name", "count"), order, k).select("tag_name", "count", "rank")
