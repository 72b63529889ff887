"""Counting streams whose stored updates are folded while they run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.catalog import POSTS, VOTES
from forumlake.streaming import feeds
from forumlake.streaming.folding import UpdateStore


def compact_stream_tables(spark: SparkSession, votes_path: str, posts_path: str, root: str, checkpoint: str, max_files: int | None = None, fold_every: int = 1) -> DataFrame:
    """Run the three counting streams side by side and fold their updates.

    Each store is folded after every ``fold_every`` batches while its stream
    goes on, and once more at the end.  Returns the current rows of all
    stores: ``result_name``, ``period``, ``label`` (vote type or tag, if any)
    and ``n``.
    """
    feeds.use_rocksdb_state(spark)
    votes, posts = (feeds.table_stream(spark, path, spec.schema, max_files) for path, spec in ((votes_path, VOTES), (posts_path, POSTS)))
    streams = {
        "votes_per_day": (feeds.count_votes_per_day(votes), ["day", "vote_type_id"], "day date, vote_type_id int, n_votes bigint"),
        "posts_per_month": (feeds.count_posts_per_month(posts), ["month"], "month date, n_posts bigint"),
        "tag_counts_daily": (feeds.count_tags_daily(posts), ["day", "tag"], "day date, tag string, n_posts bigint"),
    }
    stores = {name: UpdateStore(spark, f"{root}/{name}", keys, schema, fold_every) for name, (_, keys, schema) in streams.items()}
    running = [
        counts.writeStream.outputMode("update").foreachBatch(stores[name].write).option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
        for name, (counts, _, _) in streams.items()
    ]
    for query in running:
        query.awaitTermination()
    results = []
    for name, store in stores.items():
        store.fold()
        store.remove_replaced()
        period, *label, n = store.read().columns
        text = F.col(label[0]).cast("string") if label else F.lit("")
        results.append(store.read().select(F.lit(name).alias("result_name"), F.col(period).alias("period"), text.alias("label"), F.col(n).alias("n")))
    return reduce(DataFrame.unionByName, results)
