"""Account analyses: tenure, reputation, locations and per-account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.periods import seconds_between, utc_month
from forumlake.functions.text import location_key
from forumlake.operators.topk import top_k
from forumlake.operators.versions import latest_versions, one_row_per_id
from forumlake.plans.tags import _LATEST_POSTS_SQL

USER_COLUMNS = [
    "id", "reputation", "creation_date", "display_name", "last_access_date", "website_url", "location",
    "about_me", "views", "up_votes", "down_votes", "profile_image_url", "account_id",
]

SECONDS_PER_YEAR = 31_536_000


def tenure_seconds():
    return seconds_between("creation_date", "last_access_date")


def longest_tenure_users(users: DataFrame, k: int = 5) -> DataFrame:
    """The k accounts with the longest span from creation to last access."""
    with_tenure = users.select(*USER_COLUMNS, tenure_seconds().alias("tenure_seconds"))
    return top_k(with_tenure, [F.col("tenure_seconds").desc_nulls_last(), F.col("id").asc()], k)


LONGEST_TENURE_USERS_SQL = f"""
SELECT {', '.join(f"timezone('UTC', {c}) AS {c}" if c.endswith("_date") else c for c in USER_COLUMNS)},
       CAST(epoch(date_trunc('second', last_access_date)) AS BIGINT)
         - CAST(epoch(date_trunc('second', creation_date)) AS BIGINT) AS tenure_seconds
FROM users ORDER BY tenure_seconds DESC NULLS LAST, id ASC LIMIT 5
"""


def tenure_distribution(users: DataFrame) -> DataFrame:
    """Accounts per whole year (365 days) of tenure; negative spans kept."""
    years = F.floor(tenure_seconds() / F.lit(SECONDS_PER_YEAR)).cast("bigint")
    return users.groupBy(years.alias("tenure_years")).agg(F.count(F.lit(1)).alias("n_users")).orderBy("tenure_years")


TENURE_DISTRIBUTION_SQL = """
SELECT CAST(floor((CAST(epoch(date_trunc('second', last_access_date)) AS BIGINT)
                   - CAST(epoch(date_trunc('second', creation_date)) AS BIGINT)) / 31536000.0) AS BIGINT)
         AS tenure_years,
       COUNT(*) AS n_users
FROM users GROUP BY 1 ORDER BY 1
"""


def reputation_distribution(users: DataFrame) -> DataFrame:
    """Accounts per order of magnitude of reputation.

    The bucket is the number of decimal digits minus one, computed on the
    integer, so powers of ten fall exactly into their bucket.
    """
    rep = F.col("reputation")
    bucket = F.when(rep >= 1, F.length(rep.cast("string")) - 1).when(rep.isNotNull(), F.lit(-1)).cast("int")
    return (
        users.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_users"), F.min("reputation").alias("min_reputation"),
             F.max("reputation").alias("max_reputation"))
        .orderBy("bucket")
    )


REPUTATION_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN reputation >= 1 THEN length(CAST(reputation AS VARCHAR)) - 1
                 WHEN reputation IS NOT NULL THEN -1 END AS INTEGER) AS bucket,
       COUNT(*) AS n_users, MIN(reputation) AS min_reputation, MAX(reputation) AS max_reputation
FROM users GROUP BY 1 ORDER BY 1
"""


def location_counts(users: DataFrame) -> DataFrame:
    """Accounts per normalized location.

    Normalization (Unicode NFKC and full case folding) has no JVM built-in,
    so it runs as a vectorized pandas UDF, once for each different spelling:
    accounts are counted by the location as written first.
    """
    written = users.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    keys = written.select(location_key("location").alias("location_key"), "n")
    return (
        keys.where(F.col("location_key").isNotNull())
        .groupBy("location_key")
        .agg(F.sum("n").alias("n_users"))
        .orderBy(F.col("n_users").desc(), "location_key")
    )


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame) -> DataFrame:
    """Per account: questions, answers, accepted answers, comments and badges.

    Every source is aggregated to one row per account before it is joined
    to ``users``, so an account owning a tenth of all posts contributes one
    row to each join.
    """
    chosen = latest_versions(posts, ["id", "post_type_id", "owner_user_id", "accepted_answer_id"])
    accepted = (
        chosen.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull())
        .select(F.col("accepted_answer_id").alias("id"), F.lit(1).alias("acc"))
        .distinct()
    )
    owned = chosen.where(F.col("owner_user_id").isNotNull() & F.col("post_type_id").isin(1, 2))
    post_counts = (
        owned.join(accepted, "id", "left")
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(
            F.count_if(F.col("post_type_id") == 1).alias("n_questions"),
            F.count_if(F.col("post_type_id") == 2).alias("n_answers"),
            F.count_if((F.col("post_type_id") == 2) & F.col("acc").isNotNull()).alias("n_accepted"),
        )
    )
    comment_counts = (
        comments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("n_comments"))
    )
    badge_counts = (
        badges.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("id").alias("n_badges"),
            F.count_distinct(F.when(F.col("class") == 1, F.col("id"))).alias("n_gold"),
        )
    )
    out = (
        users.select(F.col("id").alias("user_id"))
        .join(post_counts, "user_id", "left")
        .join(comment_counts, "user_id", "left")
        .join(badge_counts, "user_id", "left")
    )
    cols = ["n_questions", "n_answers", "n_accepted", "n_comments", "n_badges", "n_gold"]
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
acc AS (SELECT DISTINCT accepted_answer_id AS id FROM c
        WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL),
p AS (SELECT owner_user_id AS user_id,
             COUNT(*) FILTER (WHERE post_type_id = 1) AS n_questions,
             COUNT(*) FILTER (WHERE post_type_id = 2) AS n_answers,
             COUNT(*) FILTER (WHERE post_type_id = 2 AND acc.id IS NOT NULL) AS n_accepted
      FROM c LEFT JOIN acc USING (id)
      WHERE owner_user_id IS NOT NULL AND post_type_id IN (1, 2) GROUP BY 1),
cm AS (SELECT user_id, COUNT(DISTINCT id) AS n_comments FROM comments WHERE user_id IS NOT NULL GROUP BY 1),
b AS (SELECT user_id, COUNT(DISTINCT id) AS n_badges,
             COUNT(DISTINCT CASE WHEN class = 1 THEN id END) AS n_gold
      FROM badges WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id,
       CAST(COALESCE(p.n_questions, 0) AS BIGINT) AS n_questions,
       CAST(COALESCE(p.n_answers, 0) AS BIGINT) AS n_answers,
       CAST(COALESCE(p.n_accepted, 0) AS BIGINT) AS n_accepted,
       CAST(COALESCE(cm.n_comments, 0) AS BIGINT) AS n_comments,
       CAST(COALESCE(b.n_badges, 0) AS BIGINT) AS n_badges,
       CAST(COALESCE(b.n_gold, 0) AS BIGINT) AS n_gold
FROM users u LEFT JOIN p ON p.user_id = u.id LEFT JOIN cm ON cm.user_id = u.id
LEFT JOIN b ON b.user_id = u.id ORDER BY 1
"""


#: Points for the author by vote type: accepted, up, down.
VOTE_POINTS = {1: 15, 2: 10, 3: -2}


def reputation_history(posts: DataFrame, votes: DataFrame, points: dict[int, int] = VOTE_POINTS) -> DataFrame:
    """Per account and month: counted votes on its questions and answers, their points, and the running total.

    Accepts count on answers only.  Votes are summed up by post, month and
    type before they meet the posts, so a post with very many votes is a few
    rows there.
    """
    counted = one_row_per_id(votes.where(F.col("vote_type_id").isin(*points)).select("id", "post_id", "vote_type_id", "creation_date"))
    sums = counted.groupBy("post_id", "vote_type_id", utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    authored = latest_versions(posts, ["id", "post_type_id", "owner_user_id"]).where("owner_user_id is not null and post_type_id in (1, 2)")
    worth = F.create_map(*[F.lit(x) for pair in points.items() for x in pair])
    earned = sums.join(authored.withColumnRenamed("id", "post_id"), "post_id").where("vote_type_id != 1 or post_type_id = 2")
    months = earned.groupBy("owner_user_id", "month").agg(F.sum("n").alias("n_votes"), F.sum(F.col("n") * worth[F.col("vote_type_id")]).alias("points"))
    return months.withColumn("total", F.sum("points").over(Window.partitionBy("owner_user_id").orderBy("month")))


REPUTATION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes),
m AS (SELECT p.owner_user_id, date_trunc('month', v.creation_date)::DATE AS month, COUNT(*) AS n_votes,
        SUM(CASE v.vote_type_id WHEN 1 THEN 15 WHEN 2 THEN 10 ELSE -2 END)::BIGINT AS points
      FROM v JOIN {_LATEST_POSTS_SQL} p ON p.id = v.post_id
      WHERE p.owner_user_id IS NOT NULL AND (v.vote_type_id IN (2, 3) AND p.post_type_id IN (1, 2) OR v.vote_type_id = 1 AND p.post_type_id = 2)
      GROUP BY ALL)
SELECT *, SUM(points) OVER (PARTITION BY owner_user_id ORDER BY month)::BIGINT AS total FROM m
"""
