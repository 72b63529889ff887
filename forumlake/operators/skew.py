"""Joining rows to their groups when some groups are very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is hot if it holds more than this share of all rows, so there are fewer hot groups than its inverse.
HOT_SHARE = 1e-4


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner-join ``rows`` with one row per group, whatever the groups' sizes.

    ``groups`` has ``key``, the group's row count ``n`` and the columns to
    attach; ``n_rows`` counts all rows.  Hot groups number fewer than
    1 / HOT_SHARE, so they are broadcast and their rows stay where they are;
    no other group is large enough to burden a task of the ordinary join.
    """
    hot = F.col("n") > n_rows * HOT_SHARE
    few = F.broadcast(groups.where(hot).drop("n"))
    near = rows.join(few, key)
    far = rows.join(few.select(key), key, "left_anti").join(groups.where(~hot).drop("n"), key)
    return near.unionByName(far)
