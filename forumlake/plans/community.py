"""Comments, votes, badges and revision history.

In these tables rows that share an id are copies, and every figure counts
an id once.  Each analysis first drops copies on a narrow projection (only
the columns it needs, so the shuffle by id moves a few bytes per row, with
a map-side partial de-duplication), then aggregates on its own key.
Per-post and per-account figures are aggregated before they meet the posts
or users table, so a hot post (one post can hold a tenth of all votes) is
summed map-side rather than shuffled to one task row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.periods import seconds_between, utc_month, utc_week
from forumlake.operators.quantiles import exact_quantiles
from forumlake.operators.topk import top_k
from forumlake.operators.versions import latest_versions, one_row_per_id
from forumlake.plans.tags import _LATEST_POSTS_SQL

EDIT_TYPES = (4, 5, 6, 24)  # title, body and tag edits, and applied suggested edits
UP_VOTE, DOWN_VOTE = 2, 3
BOUNTY_START, BOUNTY_CLOSE = 8, 9


def _distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    return one_row_per_id(df.select(*dict.fromkeys(["id"] + columns)))


def comments_per_month(comments: DataFrame) -> DataFrame:
    c = _distinct(comments, ["user_id", "creation_date"])
    return (
        c.groupBy(utc_month("creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_distinct("user_id").alias("n_commenters"),
            F.count_if(F.col("user_id").isNull()).alias("n_anonymous"),
        )
        .orderBy("month")
    )


COMMENTS_PER_MONTH_SQL = """
WITH c AS (SELECT DISTINCT ON (id) id, user_id, creation_date FROM comments)
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month,
       COUNT(*) AS n_comments, COUNT(DISTINCT user_id) AS n_commenters,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS n_anonymous
FROM c GROUP BY 1 ORDER BY 1
"""


def top_commenters(comments: DataFrame, k: int = 20) -> DataFrame:
    c = _distinct(comments.where(F.col("user_id").isNotNull()), ["user_id", "score"])
    per_user = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_comments"), F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score")
    )
    return top_k(
        per_user, [F.col("n_comments").desc(), F.col("total_score").desc(), F.col("user_id").asc()], k
    )


TOP_COMMENTERS_SQL = """
WITH c AS (SELECT DISTINCT ON (id) id, user_id, score FROM comments WHERE user_id IS NOT NULL)
SELECT user_id, COUNT(*) AS n_comments, CAST(COALESCE(SUM(score), 0) AS BIGINT) AS total_score
FROM c GROUP BY 1 ORDER BY n_comments DESC, total_score DESC, user_id ASC LIMIT 20
"""


def reconcile_comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Current posts whose stored comment count differs from the comments present."""
    chosen = latest_versions(posts, ["id", "comment_count"]).select(
        F.col("id").alias("post_id"), F.col("comment_count").alias("stored_comments")
    )
    actual = (
        _distinct(comments, ["post_id"]).groupBy("post_id").agg(F.count(F.lit(1)).alias("actual"))
    )
    j = chosen.join(actual, "post_id", "left").withColumn(
        "actual_comments", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    )
    return (
        j.where(F.col("stored_comments").isNull() | (F.col("stored_comments") != F.col("actual_comments")))
        .select(
            "post_id",
            "stored_comments",
            "actual_comments",
            (F.col("actual_comments") - F.col("stored_comments")).cast("bigint").alias("diff"),
        )
        .orderBy("post_id")
    )


RECONCILE_COMMENT_COUNTS_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
a AS (SELECT post_id, COUNT(DISTINCT id) AS n FROM comments GROUP BY 1),
j AS (SELECT c.id AS post_id, c.comment_count AS stored_comments,
             CAST(COALESCE(a.n, 0) AS BIGINT) AS actual_comments
      FROM c LEFT JOIN a ON a.post_id = c.id)
SELECT post_id, stored_comments, actual_comments,
       CAST(actual_comments - stored_comments AS BIGINT) AS diff
FROM j WHERE stored_comments IS NULL OR stored_comments <> actual_comments ORDER BY 1
"""


def votes_per_month_by_type(votes: DataFrame) -> DataFrame:
    v = _distinct(votes, ["vote_type_id", "creation_date"])
    return (
        v.groupBy(utc_month("creation_date").alias("month"), "vote_type_id")
        .agg(F.count(F.lit(1)).alias("n_votes"))
        .orderBy("month", "vote_type_id")
    )


VOTES_PER_MONTH_BY_TYPE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, vote_type_id,
       COUNT(DISTINCT id) AS n_votes
FROM votes GROUP BY 1, 2 ORDER BY 1, 2
"""


def bounty_totals_per_month(votes: DataFrame) -> DataFrame:
    v = _distinct(
        votes.where(F.col("vote_type_id").isin(BOUNTY_START, BOUNTY_CLOSE)),
        ["vote_type_id", "creation_date", "bounty_amount"],
    )
    start = F.col("vote_type_id") == BOUNTY_START
    close = F.col("vote_type_id") == BOUNTY_CLOSE
    return (
        v.groupBy(utc_month("creation_date").alias("month"))
        .agg(
            F.count_if(start).alias("n_started"),
            F.coalesce(F.sum(F.when(start, F.col("bounty_amount"))), F.lit(0)).cast("bigint").alias("amount_started"),
            F.count_if(close).alias("n_awarded"),
            F.coalesce(F.sum(F.when(close, F.col("bounty_amount"))), F.lit(0)).cast("bigint").alias("amount_awarded"),
        )
        .orderBy("month")
    )


BOUNTY_TOTALS_PER_MONTH_SQL = """
WITH v AS (SELECT DISTINCT ON (id) id, vote_type_id, creation_date, bounty_amount
           FROM votes WHERE vote_type_id IN (8, 9))
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month,
       COUNT(*) FILTER (WHERE vote_type_id = 8) AS n_started,
       CAST(COALESCE(SUM(bounty_amount) FILTER (WHERE vote_type_id = 8), 0) AS BIGINT) AS amount_started,
       COUNT(*) FILTER (WHERE vote_type_id = 9) AS n_awarded,
       CAST(COALESCE(SUM(bounty_amount) FILTER (WHERE vote_type_id = 9), 0) AS BIGINT) AS amount_awarded
FROM v GROUP BY 1 ORDER BY 1
"""


def trending_questions_weekly(votes: DataFrame, k: int = 10) -> DataFrame:
    """Per Monday-to-Monday UTC week, the k posts with the most up votes.

    The per-week ranking filters ``row_number() <= k``; Spark plans that as
    a per-group limit applied before the shuffle as well as after it, so a
    week's full list of voted posts never reaches one task.
    """
    v = _distinct(votes.where(F.col("vote_type_id") == UP_VOTE), ["post_id", "creation_date"])
    per_post = v.groupBy(utc_week("creation_date").alias("week_start"), "post_id").agg(
        F.count(F.lit(1)).alias("n_upvotes")
    )
    w = Window.partitionBy("week_start").orderBy(F.col("n_upvotes").desc(), F.col("post_id").asc())
    return (
        per_post.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .orderBy("week_start", "rank")
    )


TRENDING_QUESTIONS_WEEKLY_SQL = """
WITH v AS (SELECT DISTINCT ON (id) id, post_id, creation_date FROM votes WHERE vote_type_id = 2),
p AS (SELECT CAST(date_trunc('week', timezone('UTC', creation_date)) AS DATE) AS week_start, post_id,
             COUNT(*) AS n_upvotes FROM v GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n_upvotes DESC, post_id ASC) AS INTEGER)
             AS rank FROM p)
SELECT week_start, post_id, n_upvotes, rank FROM r WHERE rank <= 10 ORDER BY 1, 4
"""


def vote_score_check(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per current post: up and down votes in the dump beside the stored score."""
    chosen = latest_versions(posts, ["id", "score"]).select(F.col("id").alias("post_id"), F.col("score").alias("stored_score"))
    v = _distinct(votes.where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE)), ["post_id", "vote_type_id"])
    per_post = v.groupBy("post_id").agg(
        F.count_if(F.col("vote_type_id") == UP_VOTE).alias("up"),
        F.count_if(F.col("vote_type_id") == DOWN_VOTE).alias("down"),
    )
    j = chosen.join(per_post, "post_id", "left")
    n_up = F.coalesce("up", F.lit(0)).cast("bigint")
    n_down = F.coalesce("down", F.lit(0)).cast("bigint")
    return j.select(
        "post_id", "stored_score", n_up.alias("n_up"), n_down.alias("n_down"), (n_up - n_down).alias("vote_score")
    ).orderBy("post_id")


VOTE_SCORE_CHECK_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
v AS (SELECT post_id, COUNT(DISTINCT id) FILTER (WHERE vote_type_id = 2) AS up,
             COUNT(DISTINCT id) FILTER (WHERE vote_type_id = 3) AS down FROM votes GROUP BY 1)
SELECT c.id AS post_id, c.score AS stored_score,
       CAST(COALESCE(v.up, 0) AS BIGINT) AS n_up, CAST(COALESCE(v.down, 0) AS BIGINT) AS n_down,
       CAST(COALESCE(v.up, 0) - COALESCE(v.down, 0) AS BIGINT) AS vote_score
FROM c LEFT JOIN v ON v.post_id = c.id ORDER BY 1
"""


def badges_per_month_by_class(badges: DataFrame) -> DataFrame:
    b = _distinct(badges, ["user_id", "date", "class", "tag_based"])
    return (
        b.groupBy(utc_month("date").alias("month"), "class")
        .agg(
            F.count(F.lit(1)).alias("n_badges"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col("tag_based")).alias("n_tag_based"),
        )
        .orderBy("month", "class")
    )


BADGES_PER_MONTH_BY_CLASS_SQL = """
WITH b AS (SELECT DISTINCT ON (id) id, user_id, date, class, tag_based FROM badges)
SELECT CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month, class,
       COUNT(*) AS n_badges, COUNT(DISTINCT user_id) AS n_users,
       COUNT(*) FILTER (WHERE tag_based) AS n_tag_based
FROM b GROUP BY 1, 2 ORDER BY 1, 2
"""


def first_badge_per_user(badges: DataFrame) -> DataFrame:
    """Each account's earliest badge (ties: smaller badge id)."""
    first = badges.groupBy("user_id").agg(F.min(F.struct("date", "id", "name", "class")).alias("b"))
    return first.select(
        "user_id",
        F.col("b.id").alias("badge_id"),
        F.col("b.name").alias("name"),
        F.col("b.date").alias("date"),
        F.col("b.class").alias("class"),
    ).orderBy("user_id")


FIRST_BADGE_PER_USER_SQL = """
SELECT user_id, id AS badge_id, name, timezone('UTC', date) AS date, class FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date, id) AS r FROM badges)
WHERE r = 1 ORDER BY 1
"""


def edits_per_post(post_history: DataFrame) -> DataFrame:
    """Per post: edit events, distinct editors and the time of the last edit."""
    e = _distinct(
        post_history.where(F.col("post_history_type_id").isin(*EDIT_TYPES)), ["post_id", "user_id", "creation_date"]
    )
    return (
        e.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("n_edits"),
            F.count_distinct("user_id").alias("n_editors"),
            F.max("creation_date").alias("last_edit_date"),
        )
        .orderBy("post_id")
    )


EDITS_PER_POST_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, post_id, user_id, creation_date FROM post_history
           WHERE post_history_type_id IN (4, 5, 6, 24))
SELECT post_id, COUNT(*) AS n_edits, COUNT(DISTINCT user_id) AS n_editors,
       timezone('UTC', MAX(creation_date)) AS last_edit_date
FROM e GROUP BY 1 ORDER BY 1
"""


def revisions_per_month_by_type(post_history: DataFrame) -> DataFrame:
    e = _distinct(post_history, ["post_id", "post_history_type_id", "creation_date"])
    return (
        e.groupBy(utc_month("creation_date").alias("month"), "post_history_type_id")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("post_id").alias("n_posts"))
        .orderBy("month", "post_history_type_id")
    )


REVISIONS_PER_MONTH_BY_TYPE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, post_history_type_id,
       COUNT(DISTINCT id) AS n_events, COUNT(DISTINCT post_id) AS n_posts
FROM post_history GROUP BY 1, 2 ORDER BY 1, 2
"""


SUGGESTED_EDIT = 24


def editor_activity(post_history: DataFrame) -> DataFrame:
    """Per UTC month and editing account: edit events, posts edited, and how
    many of the events were applied suggested edits.

    Events are the edit types (title, body, tag edits, applied suggestions),
    each id once; events without an account are left out.
    """
    e = _distinct(
        post_history.where(F.col("post_history_type_id").isin(*EDIT_TYPES) & F.col("user_id").isNotNull()),
        ["post_id", "user_id", "creation_date", "post_history_type_id"],
    )
    return (
        e.groupBy(utc_month("creation_date").alias("month"), "user_id")
        .agg(
            F.count(F.lit(1)).alias("n_edits"),
            F.count_distinct("post_id").alias("n_posts"),
            F.count_if(F.col("post_history_type_id") == SUGGESTED_EDIT).alias("n_suggested"),
        )
        .orderBy("month", "user_id")
    )


EDITOR_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, post_id, user_id, creation_date, post_history_type_id FROM post_history
           WHERE post_history_type_id IN (4, 5, 6, 24) AND user_id IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, user_id,
       COUNT(*) AS n_edits, COUNT(DISTINCT post_id) AS n_posts,
       COUNT(*) FILTER (WHERE post_history_type_id = 24) AS n_suggested
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""


def first_comment_latency(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per month of posting: commented posts, and the exact nearest-rank
    median and 90th percentile of seconds from a post to its first comment."""
    first = comments.groupBy(F.col("post_id").alias("id")).agg(F.min("creation_date").alias("commented"))
    delays = latest_versions(posts, ["id", "creation_date"]).join(first, "id").select(
        utc_month("creation_date").alias("month"), seconds_between("creation_date", "commented").alias("seconds")
    )
    found = exact_quantiles(delays, ["month"], "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return found.withColumnRenamed("n", "n_commented").orderBy("month")


def badge_latency_by_class(badges: DataFrame, users: DataFrame) -> DataFrame:
    """Per badge class: accounts that have one, and the exact nearest-rank
    median of days from an account's creation to its first such badge."""
    first = badges.groupBy("class", F.col("user_id").alias("id")).agg(F.min("date").alias("awarded"))
    delays = first.join(users.select("id", "creation_date"), "id").select("class", seconds_between("creation_date", "awarded").alias("seconds"))
    found = exact_quantiles(delays, ["class"], "seconds", {"median": 0.5})
    return found.select("class", F.col("n").alias("n_users"), (F.col("median") / 86400).alias("median_days")).orderBy("class")
