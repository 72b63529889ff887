"""Activity over time: posts, sign-ups and active accounts per period.

All period keys are UTC calendar periods.  Every aggregation here groups on
a low-cardinality period key, so the plans are a scan, a partial
(map-side) aggregate, one small shuffle and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.periods import utc_day, utc_month


def posts_per_day(posts: DataFrame) -> DataFrame:
    """Rows created per UTC day, every row counted as it stands; newest first."""
    return (
        posts.groupBy(utc_day("creation_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("day").desc())
    )


POSTS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', creation_date) AS DATE) AS day, COUNT(*) AS n_posts
FROM posts GROUP BY 1 ORDER BY 1 DESC
"""


def posts_per_month(posts: DataFrame) -> DataFrame:
    """Rows created per UTC month (first day of the month); newest first."""
    return (
        posts.groupBy(utc_month("creation_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("month").desc())
    )


POSTS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month,
       COUNT(*) AS n_posts
FROM posts GROUP BY 1 ORDER BY 1 DESC
"""


def signups_per_month(users: DataFrame) -> DataFrame:
    """Accounts created per UTC month, the system account included."""
    return (
        users.groupBy(utc_month("creation_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_users"))
        .orderBy(F.col("month").desc())
    )


SIGNUPS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month,
       COUNT(*) AS n_users
FROM users GROUP BY 1 ORDER BY 1 DESC
"""


def posts_vs_signups(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly posts beside monthly sign-ups on one axis; 0 where a side is empty.

    Both sides are aggregated to one row per month before the full outer
    join, so the join moves only a few hundred rows.
    """
    p = posts.groupBy(utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n_posts"))
    u = users.groupBy(utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n_users"))
    return (
        p.join(u, "month", "full_outer")
        .select(
            "month",
            F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
            F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        )
        .orderBy(F.col("month").desc())
    )


POSTS_VS_SIGNUPS_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, COUNT(*) AS n
  FROM posts GROUP BY 1),
u AS (
  SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, COUNT(*) AS n
  FROM users GROUP BY 1)
SELECT COALESCE(p.month, u.month) AS month,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS n_posts,
       CAST(COALESCE(u.n, 0) AS BIGINT) AS n_users
FROM p FULL OUTER JOIN u ON p.month = u.month
ORDER BY 1 DESC
"""


def activity_by_weekday_hour(posts: DataFrame) -> DataFrame:
    """Posts per UTC weekday (1 Monday .. 7 Sunday) and hour of day."""
    weekday = ((F.dayofweek("creation_date") + 5) % 7 + 1).cast("int")
    return (
        posts.groupBy(weekday.alias("weekday"), F.hour("creation_date").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy("weekday", "hour")
    )


ACTIVITY_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(timezone('UTC', creation_date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', creation_date)) AS INTEGER) AS hour,
       COUNT(*) AS n_posts
FROM posts GROUP BY 1, 2 ORDER BY 1, 2
"""


def _activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(account, month, source) for every post and comment with an author."""
    p = posts.where(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("account"),
        utc_month("creation_date").alias("month"),
        F.lit(True).alias("from_posts"),
    )
    c = comments.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("account"),
        utc_month("creation_date").alias("month"),
        F.lit(False).alias("from_posts"),
    )
    return p.unionByName(c)


def monthly_active_users(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct accounts that posted or commented per UTC month.

    The activity is first reduced to one row per (month, account) with a
    partial aggregate, so a very active account adds one row per month and
    task rather than one per post.
    """
    per_account = (
        _activity(posts, comments)
        .groupBy("month", "account")
        .agg(
            F.max(F.col("from_posts").cast("int")).alias("posted"),
            F.max((~F.col("from_posts")).cast("int")).alias("commented"),
        )
    )
    return (
        per_account.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.sum("posted").cast("bigint").alias("n_posting"),
            F.sum("commented").cast("bigint").alias("n_commenting"),
        )
        .orderBy("month")
    )


MONTHLY_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT owner_user_id AS account,
         CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, 1 AS p, 0 AS c
  FROM posts WHERE owner_user_id IS NOT NULL
  UNION ALL
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE), 0, 1
  FROM comments WHERE user_id IS NOT NULL),
g AS (SELECT month, account, MAX(p) AS p, MAX(c) AS c FROM a GROUP BY 1, 2)
SELECT month, COUNT(*) AS n_active, CAST(SUM(p) AS BIGINT) AS n_posting,
       CAST(SUM(c) AS BIGINT) AS n_commenting
FROM g GROUP BY 1 ORDER BY 1
"""


def approx_monthly_active_users(posts: DataFrame, comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active accounts per month (HyperLogLog++).

    Each task keeps one fixed-size sketch per month, so memory does not grow
    with the number of accounts.  ``rsd`` is the relative standard deviation.
    """
    return (
        _activity(posts, comments)
        .groupBy("month")
        .agg(F.approx_count_distinct("account", rsd).cast("double").alias("n_active_approx"))
        .orderBy("month")
    )


def signup_cohort_retention(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per monthly sign-up cohort, its accounts active in each later month.

    Activity is reduced to distinct (account, month) pairs before the join
    with the accounts, and cohort sizes are aggregated separately and joined
    back per cohort (a few hundred rows).
    """
    cohorts = users.select(F.col("id").alias("account"), utc_month("creation_date").alias("cohort_month"))
    active = _activity(posts, comments).select("account", "month").distinct()
    months_after = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    retained = (
        active.join(cohorts, "account")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return retained.join(sizes, "cohort_month").orderBy("cohort_month", "months_after")


SIGNUP_COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT id AS account, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS cohort_month
  FROM users),
active AS (
  SELECT DISTINCT account, month FROM (
    SELECT owner_user_id AS account, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month
    FROM posts WHERE owner_user_id IS NOT NULL
    UNION ALL
    SELECT user_id, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE)
    FROM comments WHERE user_id IS NOT NULL)),
r AS (
  SELECT c.cohort_month,
         CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
           AS months_after,
         COUNT(*) AS n_active
  FROM active a JOIN cohorts c USING (account)
  WHERE a.month >= c.cohort_month GROUP BY 1, 2),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT r.cohort_month, r.months_after, r.n_active, s.cohort_size
FROM r JOIN s USING (cohort_month) ORDER BY 1, 2
"""
