"""Posts that an account may want to save, learned from what all accounts saved.

A post's score for an account is the chance that the account saves it: the
share of all accounts that saved the post or, if greater, the share among those
who saved some post that this account has too.  The second share is a lower
confidence bound, so that a few chance pairs do not push popular posts aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.topk import ranked_top_k
from forumlake.session import checkpoint_root

FAVORITE = 5
#: Posts that an account saved within this many saves of each other count as saved together.
NEARBY = 5
#: Accounts that must have saved two posts together before one suggests the other.
LEAST_TOGETHER = 4
#: Suggestions that a post can make.
SUGGESTED = 20


def favorites(votes: DataFrame) -> DataFrame:
    """Each account's saved posts once, with the time it first saved them."""
    saves = votes.where((F.col("vote_type_id") == FAVORITE) & F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    return saves.groupBy("user_id", "post_id").agg(F.min("creation_date").alias("saved"))


def latest_favorites(saves: DataFrame) -> DataFrame:
    """The last saved post of every account that saved two or more; ties go to the greater id."""
    latest = saves.groupBy("user_id").agg(F.max(F.struct("saved", "post_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    return latest.where("n > 1").select("user_id", F.col("last.post_id").alias("post_id"))


def _lower_bound(hits: Column, n: Column) -> Column:
    """Lower end of the 95% Wilson interval of a share."""
    share, z2 = hits / n, 4.0
    return (share + z2 / (2 * n) - F.sqrt(z2 * (share * (1 - share) / n + z2 / (4 * n * n)))) / (1 + z2 / n)


def related_posts(known: DataFrame, counts: DataFrame) -> DataFrame:
    """``post_id``, ``other`` and ``chance`` that who saved the first saves the other.

    Each save is paired with the few that follow it, so the pairs grow with
    the saves, however many one account has.
    """
    order = Window.partitionBy("user_id").orderBy("saved", "post_id")
    following = F.array_compact(F.array(*[F.lead("post_id", i).over(order) for i in range(1, NEARBY + 1)]))
    pairs = known.select("post_id", following.alias("following")).select(F.col("post_id").alias("a"), F.explode("following").alias("b"))
    both = F.inline(F.array(*[F.struct(F.col(x).alias("post_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")]))
    together = pairs.groupBy("a", "b").count().select(both, "count").groupBy("post_id", "other").agg(F.sum("count").alias("together")).where(F.col("together") >= LEAST_TOGETHER)
    scored = together.join(counts, "post_id").withColumn("chance", _lower_bound(F.col("together"), F.col("n")))
    best = Window.partitionBy("post_id").orderBy(F.desc("chance"), "other")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= SUGGESTED).select("post_id", "other", "chance")


def recommend_questions(votes: DataFrame, k: int = 10) -> DataFrame:
    """``user_id``, ``rank`` and ``post_id``: up to ``k`` posts for every account that saved any.

    The latest favourite of accounts with two or more is left out of all
    counts, so that it can measure how good the list is.  Fewer than ``k``
    posts only if other accounts saved no more that this one has not.
    """
    checkpoint_root(votes.sparkSession)
    saves = favorites(votes)
    known = saves.join(latest_favorites(saves), ["user_id", "post_id"], "left_anti").checkpoint()
    counts = known.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    accounts = known.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    n_accounts, most = accounts.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()

    # With n known posts, the first k + n popular ones hold k that are new to the account.
    popular = ranked_top_k(counts, [F.desc("n"), F.col("post_id")], k + most).select("rank", "post_id", (F.col("n") / n_accounts).alias("chance"))
    places = accounts.select("user_id", F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("rank"))
    candidates = places.join(popular, "rank").select("user_id", "post_id", "chance")
    related = known.join(related_posts(known, counts), "post_id").select("user_id", F.col("other").alias("post_id"), "chance")
    scores = candidates.unionByName(related).groupBy("user_id", "post_id").agg(F.max("chance").alias("chance"))
    new = scores.join(known.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("chance"), "post_id")
    return new.select("user_id", F.row_number().over(order).alias("rank"), "post_id").where(F.col("rank") <= k)
