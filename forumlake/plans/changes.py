"""What changed between two snapshots, and how posts read at an earlier time."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.columns import row_digest


def snapshot_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Ids that were added, removed or changed, per table.

    An id changed if the two snapshots hold different sets of rows for it.
    Only digests of rows are shuffled: first by id and digest, which leaves
    each different row once with the snapshots that have it, then by id.
    Rows without an id are left out.
    """

    def rows(df: DataFrame, name: str, is_later: bool) -> DataFrame:
        marks = [F.lit(not is_later).alias("earlier"), F.lit(is_later).alias("later")]
        return df.where("id is not null").select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"), row_digest(df).alias("row"), *marks)

    def either(*columns: str) -> list:
        return [F.bool_or(c).alias(c) for c in columns]

    sides = [rows(df.select(*later[name].columns), name, is_later) for is_later, side in ((False, earlier), (True, later)) for name, df in side.items()]
    different = reduce(DataFrame.unionByName, sides).groupBy("table_name", "id", "row").agg(*either("earlier", "later"))
    different = different.withColumn("moved", F.col("earlier") != F.col("later"))
    ids = different.groupBy("table_name", "id").agg(*either("earlier", "later", "moved")).where("moved")
    change = F.when(~F.col("earlier"), "added").when(~F.col("later"), "removed").otherwise("changed")
    return ids.select("table_name", "id", change.alias("change"))


AS_OF = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
#: Revision types that set a part of a post: first version, edit, rollback.
PART_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def post_content_as_of(post_history: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Title, body and tags of every post as they read at ``as_of``.

    Each part has the text of its last revision before that time, ties by
    greater id; a NULL there stays NULL.  One aggregation, which keeps only
    the newest text of each post and part before anything is shuffled.
    """
    kinds = [kind for types in PART_TYPES.values() for kind in types]
    revisions = post_history.where((F.col("creation_date") < F.lit(as_of)) & F.col("post_history_type_id").isin(kinds))

    def newest(types: tuple[int, ...]):
        return F.max_by("text", F.when(F.col("post_history_type_id").isin(*types), F.struct("creation_date", "id")))

    return revisions.groupBy("post_id").agg(*[newest(types).alias(part) for part, types in PART_TYPES.items()], F.max("creation_date").alias("revised_at"))


_PARTS_SQL = ",\n".join(
    f"  (arg_max({{'t': text}}, (creation_date, id)) FILTER (WHERE post_history_type_id IN {types})).t AS {part}" for part, types in PART_TYPES.items()
)
POST_CONTENT_AS_OF_SQL = f"""
SELECT post_id,
{_PARTS_SQL},
  MAX(creation_date) AS revised_at
FROM post_history
WHERE creation_date < TIMESTAMP '2022-01-01' AND post_history_type_id BETWEEN 1 AND 9
GROUP BY post_id
"""
