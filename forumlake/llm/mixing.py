"""Mixing sources to target weights.

Each source gets a share of the corpus by weight, at most ``max_epochs``
times its own size.  Its documents are taken in a random order that a hash
fixes, whole epochs first, and the last epoch is cut where the running word
count reaches the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.common import WORD, small_side, stored, text_version

#: Rows of one running sum; a source's key range is cut into as many slices as that takes.
SLICE_ROWS = 1000
WEIGHTS = (1, 2, 3)


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``target`` words for each row of (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn.  One
    level of words per unit of weight holds for all sources below their
    limit.  With sources sorted by limit per weight, the level that would
    hold if all earlier ones were at their limit is highest where the first
    source stays below its own; that is the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    limit = max_epochs * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def rest(value: Column, used: Column) -> Column:
        return F.sum(value).over(everything) - F.coalesce(F.sum(used).over(before), F.lit(0))

    level = rest(F.col("source_size"), limit) / rest(F.col("weight"), F.col("weight"))
    levelled = weighed.withColumn("level", level)
    highest = Window.orderBy("weight").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return levelled.select("source", "source_size", F.least(limit.cast("double"), F.max("level").over(highest) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3, seed: int = 1, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """How much of each document the mix takes.

    Returns per row of ``docs``: ``doc_id``, ``text_version``, ``size`` (words),
    ``source_size``, ``target`` (words of its source), ``copies`` (whole
    copies taken) and ``part`` (words of one more copy; at most one document
    of a source has fewer than all).  The words taken of a source equal its
    target, rounded.  A null source is a source of its own, a null text has
    no words, and rows that repeat an id count separately.  The same rows
    and seed give the same mix.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), text_version(F.col(text_col)).alias("text_version"))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_version"), 1)
    rows = stored(rows.withColumn("key", key), "sizes")
    slices = -(-rows.count() // SLICE_ROWS) or 1
    rows = rows.withColumn("slice", F.least(F.floor(F.col("key") / F.lit(2.0**63) * slices), F.lit(slices - 1)))

    parts = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("slice")
    parts = parts.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    targets = targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("left", budget - F.col("copies") * F.col("source_size"))
    plan = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    plan = plan.select(F.col("p.source").alias("of"), F.col("slice").alias("at"), "before", "source_size", "target", "copies", "left")

    running = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_version")
    placed = rows.withColumn("up_to", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = placed.join(plan, placed.source.eqNullSafe(plan.of) & (placed.slice == plan["at"]))
    part = F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("before") - F.col("up_to") + F.col("size")))
    return joined.select("doc_id", "text_version", "size", "source_size", "target", "copies", part.alias("part"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it; same columns.

    Documents stay whole: the one at the cut is taken if at least half of it
    is within the budget.  Rows that repeat both id and text share their
    copies evenly.  Expects ``doc_id``, ``source`` and ``text``.
    """
    whole = F.col("copies") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("int")
    plan = mix_sources(docs, **options).select(F.col("doc_id").alias("__id"), F.col("text_version").alias("__version"), whole.alias("times"))
    plan = stored(plan.groupBy("__id", "__version").agg(F.round(F.avg("times")).cast("int").alias("__times")), "mix")
    taken = docs.join(small_side(plan), docs.doc_id.eqNullSafe(plan["__id"]) & (text_version(docs.text) == plan["__version"])).where("__times > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)
