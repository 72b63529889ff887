"""Exact nearest-rank quantiles of an integer column per group.

A naive exact quantile sorts each group in one task, which breaks when one
group holds a large share of the rows.  This operator is a distributed
radix select instead:

1. One aggregate gives each group's size n and its minimum and maximum.
2. The target rank of quantile q is ``ceil(q * n)`` (1-based).
3. Values are offset by the group minimum and examined 16 bits at a time,
   most significant first.  Each level is one scan that keeps only the rows
   still matching the digits chosen so far, counts rows per 16-bit digit
   (a partial aggregate, so hot groups are summed map-side), and picks the
   digit whose cumulative count covers the remaining rank.  The running
   total of a level never covers more than 65,536 digits per group.

The narrow (group, value) rows are checkpointed once, so no level repeats
the work that made them.  Spark chooses how the per-group target table is
joined to them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.session import checkpoint_root

_DIGIT_BITS = 16
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    targets: dict[str, float],
) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and one column per named quantile.

    ``targets`` maps an output column name to q in (0, 1]; the value is the
    one at 1-based position ``ceil(q * n)`` of the ascending values.
    """
    g = list(group_cols)
    data = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("long").alias("_v"))
    checkpoint_root(df.sparkSession)
    data = data.checkpoint(eager=True)
    stats = data.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    summary = stats.agg(F.max(F.col("_hi") - F.col("_lo")).alias("span")).first()
    span = int(summary["span"] or 0)
    levels = max(1, math.ceil(max(span, 1).bit_length() / _DIGIT_BITS))
    shifts = [_DIGIT_BITS * (levels - 1 - i) for i in range(levels)]

    names = list(targets)
    choice = F.explode(F.array(*[F.struct(F.lit(nm).alias("name"), F.lit(float(targets[nm])).alias("q")) for nm in names]))
    state = stats.select(*g, "n", "_lo", choice.alias("_t")).select(
        *g,
        "_lo",
        F.col("_t.name").alias("_q"),
        F.ceil(F.col("_t.q") * F.col("n")).cast("long").alias("_r"),
        F.lit(0).cast("long").alias("_prefix"),
    )

    for level, s in enumerate(shifts):
        joined = data.join(state, g)
        offset = F.col("_v") - F.col("_lo")
        if level > 0:
            joined = joined.where(F.shiftright(offset, s + _DIGIT_BITS) == F.col("_prefix"))
        digit = F.shiftright(offset, s).bitwiseAND(F.lit(_DIGIT_MASK))
        hist = joined.groupBy(*g, "_q", "_r", "_prefix", "_lo", digit.alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*g, "_q").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        picked = hist.where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        state = picked.select(
            *g,
            "_lo",
            "_q",
            (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
            F.shiftleft(F.col("_prefix"), _DIGIT_BITS).bitwiseOR(F.col("_d")).alias("_prefix"),
        )

    values = state.select(*g, "_q", (F.col("_lo") + F.col("_prefix")).alias("_value"))
    wide = values.groupBy(*g).pivot("_q", names).agg(F.first("_value"))
    return stats.select(*g, "n").join(wide, g, "left").select(*g, "n", *[F.col(nm) for nm in names])
