"""Question rankings, acceptance and answer timing.

Except for :func:`question_acceptance`, which counts rows as they stand,
these analyses work on the current version of each post
(:func:`forumlake.operators.versions.latest_versions`).  Answers are always
aggregated per question before they are joined to the questions, so a
question with very many answers is reduced map-side and never lands whole
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.periods import seconds_between, utc_month, utc_year
from forumlake.functions.text import casefold, words
from forumlake.operators.quantiles import exact_quantiles
from forumlake.operators.topk import top_k
from forumlake.operators.versions import latest_versions
from forumlake.plans.tags import _LATEST_POSTS_SQL

POST_COLUMNS = [
    "id", "post_type_id", "accepted_answer_id", "parent_id", "creation_date", "score", "view_count", "body",
    "owner_user_id", "owner_display_name", "last_editor_user_id", "last_editor_display_name", "last_edit_date",
    "last_activity_date", "title", "tags", "answer_count", "comment_count", "favorite_count", "closed_date",
    "community_owned_date", "content_license",
]


def latest_posts(posts: DataFrame) -> DataFrame:
    """One current row per post id, all columns copied from the chosen row."""
    return latest_versions(posts)


_POST_TIMESTAMPS = {"creation_date", "last_edit_date", "last_activity_date", "closed_date", "community_owned_date"}

LATEST_POSTS_SQL = f"""
SELECT {', '.join(f"timezone('UTC', {c}) AS {c}" if c in _POST_TIMESTAMPS else c for c in POST_COLUMNS)}
FROM {_LATEST_POSTS_SQL} ORDER BY id
"""


def _questions(posts: DataFrame, columns: list[str]) -> DataFrame:
    chosen = latest_versions(posts, list(dict.fromkeys(["id", "post_type_id"] + columns)))
    return chosen.where(F.col("post_type_id") == 1)


def highest_scored_questions(posts: DataFrame, k: int = 10) -> DataFrame:
    q = _questions(posts, ["title", "score", "tags"])
    return top_k(q, [F.col("score").desc_nulls_last(), F.col("id").asc()], k).select("id", "title", "score", "tags")


HIGHEST_SCORED_QUESTIONS_SQL = f"""
SELECT id, title, score, tags FROM {_LATEST_POSTS_SQL}
WHERE post_type_id = 1 ORDER BY score DESC NULLS LAST, id ASC LIMIT 10
"""


def lowest_scored_questions(posts: DataFrame, k: int = 5) -> DataFrame:
    q = _questions(posts, ["title", "score"])
    return top_k(q, [F.col("score").asc_nulls_first(), F.col("id").asc()], k).select("id", "title", "score")


LOWEST_SCORED_QUESTIONS_SQL = f"""
SELECT id, title, score FROM {_LATEST_POSTS_SQL}
WHERE post_type_id = 1 ORDER BY score ASC NULLS FIRST, id ASC LIMIT 5
"""


def most_viewed_questions(posts: DataFrame, k: int = 10) -> DataFrame:
    q = _questions(posts, ["title", "view_count", "tags"])
    return top_k(q, [F.col("view_count").desc_nulls_last(), F.col("id").asc()], k).select(
        "id", "title", "view_count", "tags"
    )


MOST_VIEWED_QUESTIONS_SQL = f"""
SELECT id, title, view_count, tags FROM {_LATEST_POSTS_SQL}
WHERE post_type_id = 1 ORDER BY view_count DESC NULLS LAST, id ASC LIMIT 10
"""


def most_commented_questions(posts: DataFrame, k: int = 10) -> DataFrame:
    """Questions by their stored comment count; the comments table is not read."""
    q = _questions(posts, ["title", "comment_count", "tags"])
    return top_k(q, [F.col("comment_count").desc_nulls_last(), F.col("id").asc()], k).select(
        "id", "title", "comment_count", "tags"
    )


MOST_COMMENTED_QUESTIONS_SQL = f"""
SELECT id, title, comment_count, tags FROM {_LATEST_POSTS_SQL}
WHERE post_type_id = 1 ORDER BY comment_count DESC NULLS LAST, id ASC LIMIT 10
"""


def question_acceptance(posts: DataFrame) -> DataFrame:
    """Question rows with and without an accepted answer, in one pass."""
    q = posts.where(F.col("post_type_id") == 1)
    return q.agg(
        F.count_if(F.col("accepted_answer_id").isNull()).alias("n_unaccepted"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("n_accepted"),
        F.count(F.lit(1)).alias("n_questions"),
    )


QUESTION_ACCEPTANCE_SQL = """
SELECT COUNT(*) FILTER (WHERE accepted_answer_id IS NULL) AS n_unaccepted,
       COUNT(*) FILTER (WHERE accepted_answer_id IS NOT NULL) AS n_accepted,
       COUNT(*) AS n_questions
FROM posts WHERE post_type_id = 1
"""


def _chosen(posts: DataFrame) -> DataFrame:
    return latest_versions(
        posts, ["id", "post_type_id", "parent_id", "accepted_answer_id", "creation_date", "answer_count"]
    )


def _first_answers(chosen: DataFrame) -> DataFrame:
    """Every current question with its earliest current answer (or NULLs)."""
    questions = chosen.where(F.col("post_type_id") == 1).select(
        F.col("id").alias("question_id"), F.col("creation_date").alias("asked")
    )
    first = (
        chosen.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.min(F.struct("creation_date", "id")).alias("first"))
    )
    return questions.join(first, "question_id", "left").select(
        "question_id",
        "asked",
        F.col("first.id").alias("first_answer_id"),
        seconds_between("asked", F.col("first.creation_date")).alias("seconds_to_first_answer"),
    )


def time_to_first_answer(posts: DataFrame) -> DataFrame:
    """Every current question with its earliest answer and the whole seconds to it.

    The earliest answer per question is found with one aggregate keyed by
    ``parent_id`` (the minimum of (creation_date, id)), then joined to the
    questions.
    """
    return _first_answers(_chosen(posts)).drop("asked")


TIME_TO_FIRST_ANSWER_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
a AS (
  SELECT parent_id, id, creation_date,
         row_number() OVER (PARTITION BY parent_id ORDER BY creation_date, id) AS r
  FROM c WHERE post_type_id = 2 AND parent_id IS NOT NULL)
SELECT q.id AS question_id, a.id AS first_answer_id,
       CAST(epoch(date_trunc('second', a.creation_date)) AS BIGINT)
         - CAST(epoch(date_trunc('second', q.creation_date)) AS BIGINT) AS seconds_to_first_answer
FROM c q LEFT JOIN a ON a.parent_id = q.id AND a.r = 1
WHERE q.post_type_id = 1
ORDER BY 1
"""


def time_to_accepted_answer(posts: DataFrame) -> DataFrame:
    """Questions whose accepted answer is a current post, with the seconds to it."""
    chosen = _chosen(posts)
    questions = chosen.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull()).select(
        F.col("id").alias("question_id"), "accepted_answer_id", F.col("creation_date").alias("asked")
    )
    targets = chosen.select(F.col("id").alias("accepted_answer_id"), F.col("creation_date").alias("answered"))
    return questions.join(targets, "accepted_answer_id").select(
        "question_id", "accepted_answer_id", seconds_between("asked", "answered").alias("seconds_to_accept")
    )


TIME_TO_ACCEPTED_ANSWER_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL}
SELECT q.id AS question_id, q.accepted_answer_id,
       CAST(epoch(date_trunc('second', a.creation_date)) AS BIGINT)
         - CAST(epoch(date_trunc('second', q.creation_date)) AS BIGINT) AS seconds_to_accept
FROM c q JOIN c a ON a.id = q.accepted_answer_id
WHERE q.post_type_id = 1
ORDER BY 1
"""


def answer_latency_by_year(posts: DataFrame) -> DataFrame:
    """Per year of asking, exact nearest-rank median and 90th percentile of
    the seconds from a question to its first answer."""
    answered = _first_answers(_chosen(posts)).where(F.col("first_answer_id").isNotNull())
    with_year = answered.select(utc_year("asked").cast("int").alias("year"), "seconds_to_first_answer")
    qs = exact_quantiles(with_year, ["year"], "seconds_to_first_answer", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return qs.withColumnRenamed("n", "n_answered").select(
        "year", "n_answered", "p50_seconds", "p90_seconds"
    ).orderBy("year")


ANSWER_LATENCY_BY_YEAR_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
a AS (
  SELECT parent_id, id, creation_date,
         row_number() OVER (PARTITION BY parent_id ORDER BY creation_date, id) AS r
  FROM c WHERE post_type_id = 2 AND parent_id IS NOT NULL),
s AS (
  SELECT CAST(year(timezone('UTC', q.creation_date)) AS INTEGER) AS year,
         CAST(epoch(date_trunc('second', a.creation_date)) AS BIGINT)
           - CAST(epoch(date_trunc('second', q.creation_date)) AS BIGINT) AS secs
  FROM c q JOIN a ON a.parent_id = q.id AND a.r = 1 WHERE q.post_type_id = 1),
r AS (SELECT year, secs, row_number() OVER (PARTITION BY year ORDER BY secs) AS pos,
             COUNT(*) OVER (PARTITION BY year) AS n FROM s)
SELECT year, MAX(n) AS n_answered,
       MAX(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN secs END) AS p50_seconds,
       MAX(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN secs END) AS p90_seconds
FROM r GROUP BY 1 ORDER BY 1
"""


def unanswered_questions_per_month(posts: DataFrame) -> DataFrame:
    """Per month of asking: questions, those with no answer, those with none accepted."""
    chosen = _chosen(posts)
    answered = (
        chosen.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("id"), F.lit(True).alias("answered"))
        .distinct()
    )
    q = chosen.where(F.col("post_type_id") == 1).join(answered, "id", "left")
    return (
        q.groupBy(utc_month("creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.count_if(F.col("answered").isNull()).alias("n_unanswered"),
            F.count_if(F.col("accepted_answer_id").isNull()).alias("n_unaccepted"),
        )
        .orderBy("month")
    )


UNANSWERED_QUESTIONS_PER_MONTH_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
ans AS (SELECT DISTINCT parent_id FROM c WHERE post_type_id = 2 AND parent_id IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', q.creation_date)) AS DATE) AS month,
       COUNT(*) AS n_questions,
       COUNT(*) FILTER (WHERE ans.parent_id IS NULL) AS n_unanswered,
       COUNT(*) FILTER (WHERE q.accepted_answer_id IS NULL) AS n_unaccepted
FROM c q LEFT JOIN ans ON ans.parent_id = q.id
WHERE q.post_type_id = 1 GROUP BY 1 ORDER BY 1
"""


def reconcile_answer_counts(posts: DataFrame) -> DataFrame:
    """Questions whose stored answer count differs from the answers present."""
    chosen = _chosen(posts)
    actual = (
        chosen.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    q = chosen.where(F.col("post_type_id") == 1).select(
        F.col("id").alias("question_id"), F.col("answer_count").alias("stored_answers")
    )
    joined = q.join(actual, "question_id", "left").withColumn(
        "actual_answers", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    )
    return (
        joined.where(F.col("stored_answers").isNull() | (F.col("stored_answers") != F.col("actual_answers")))
        .select(
            "question_id",
            "stored_answers",
            "actual_answers",
            (F.col("actual_answers") - F.col("stored_answers")).cast("bigint").alias("diff"),
        )
        .orderBy("question_id")
    )


RECONCILE_ANSWER_COUNTS_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
a AS (SELECT parent_id, COUNT(*) AS n FROM c WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY 1),
j AS (SELECT q.id AS question_id, q.answer_count AS stored_answers,
             CAST(COALESCE(a.n, 0) AS BIGINT) AS actual_answers
      FROM c q LEFT JOIN a ON a.parent_id = q.id WHERE q.post_type_id = 1)
SELECT question_id, stored_answers, actual_answers,
       CAST(actual_answers - stored_answers AS BIGINT) AS diff
FROM j WHERE stored_answers IS NULL OR stored_answers <> actual_answers
ORDER BY 1
"""


def closed_questions_per_month(posts: DataFrame) -> DataFrame:
    """Questions closed per UTC month of closing, with the mean seconds open."""
    q = _questions(posts, ["creation_date", "closed_date"]).where(F.col("closed_date").isNotNull())
    return (
        q.groupBy(utc_month("closed_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.avg(seconds_between("creation_date", "closed_date")).alias("avg_seconds_open"),
        )
        .orderBy("month")
    )


CLOSED_QUESTIONS_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', closed_date)) AS DATE) AS month,
       COUNT(*) AS n_closed,
       AVG(CAST(epoch(date_trunc('second', closed_date)) AS BIGINT)
           - CAST(epoch(date_trunc('second', creation_date)) AS BIGINT)) AS avg_seconds_open
FROM {_LATEST_POSTS_SQL} WHERE post_type_id = 1 AND closed_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def body_length_by_month(posts: DataFrame) -> DataFrame:
    """Per UTC month and post type: posts, posts without body, mean body length."""
    chosen = latest_versions(posts, ["id", "post_type_id", "creation_date", "body"])
    return (
        chosen.groupBy(utc_month("creation_date").alias("month"), "post_type_id")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("body").isNull()).alias("n_empty"),
            F.avg(F.char_length("body")).alias("avg_body_chars"),
        )
        .orderBy("month", "post_type_id")
    )


BODY_LENGTH_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month, post_type_id,
       COUNT(*) AS n_posts, COUNT(*) FILTER (WHERE body IS NULL) AS n_empty,
       AVG(length(body)) AS avg_body_chars
FROM {_LATEST_POSTS_SQL} GROUP BY 1, 2 ORDER BY 1, 2
"""


def top_answerers(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most accepted answers among current posts."""
    chosen = latest_versions(posts, ["id", "post_type_id", "owner_user_id", "accepted_answer_id"])
    accepted = (
        chosen.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull())
        .select(F.col("accepted_answer_id").alias("id"), F.lit(True).alias("is_accepted"))
        .distinct()
    )
    answers = chosen.where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull())
    per_owner = (
        answers.join(accepted, "id", "left")
        .groupBy("owner_user_id")
        .agg(F.count_if(F.col("is_accepted").isNotNull()).alias("n_accepted"), F.count(F.lit(1)).alias("n_answers"))
        .where(F.col("n_accepted") > 0)
    )
    return top_k(
        per_owner,
        [F.col("n_accepted").desc(), F.col("n_answers").desc(), F.col("owner_user_id").asc()],
        k,
    ).select("owner_user_id", "n_accepted", "n_answers")


TOP_ANSWERERS_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
acc AS (SELECT DISTINCT accepted_answer_id AS id FROM c
        WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL),
o AS (SELECT a.owner_user_id, COUNT(acc.id) AS n_accepted, COUNT(*) AS n_answers
      FROM c a LEFT JOIN acc ON acc.id = a.id
      WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL GROUP BY 1)
SELECT owner_user_id, n_accepted, n_answers FROM o WHERE n_accepted > 0
ORDER BY n_accepted DESC, n_answers DESC, owner_user_id ASC LIMIT 20
"""


def title_word_counts(posts: DataFrame) -> DataFrame:
    """Word frequencies over current question titles, case-folded.

    A title's words are sorted within its row, so that the first of equal
    ones counts the question.  Nothing is grouped by question: memory grows
    with the different words and not with the titles.
    """
    q = _questions(posts, ["title"]).where(F.col("title").isNotNull())
    listed = q.select(F.array_sort(words(casefold("title"))).alias("words"))
    each = listed.select("words", F.posexplode("words").alias("at", "word"))
    is_first = (F.col("at") == 0) | (F.get("words", F.col("at") - 1) != F.col("word"))
    return (
        each.select("word", is_first.alias("is_first"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_if("is_first").alias("n_questions"))
        .orderBy(F.col("n_occurrences").desc(), "word")
    )


def answer_score_vs_acceptance(posts: DataFrame) -> DataFrame:
    """Per UTC year of answering: accepted and other answers, their mean and
    exact nearest-rank median score.

    An answer is accepted when its id is the accepted_answer_id of a current
    question.  The median comes from the distributed radix select, so a
    year holding most answers is never sorted in one task.
    """
    chosen = latest_versions(posts, ["id", "post_type_id", "accepted_answer_id", "creation_date", "score"])
    accepted = (
        chosen.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull())
        .select(F.col("accepted_answer_id").alias("id"), F.lit(True).alias("acc"))
        .distinct()
    )
    answers = (
        chosen.where(F.col("post_type_id") == 2)
        .join(accepted, "id", "left")
        .select(
            utc_year("creation_date").cast("int").alias("year"),
            F.coalesce("acc", F.lit(False)).alias("accepted"),
            "score",
        )
    )
    counts = answers.groupBy("year", "accepted").agg(
        F.count(F.lit(1)).alias("n_answers"), F.avg("score").alias("mean_score")
    )
    medians = exact_quantiles(answers, ["year", "accepted"], "score", {"median_score": 0.5}).select(
        "year", "accepted", F.col("median_score").cast("bigint").alias("median_score")
    )
    return counts.join(medians, ["year", "accepted"], "left").orderBy("year", "accepted")


ANSWER_SCORE_VS_ACCEPTANCE_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
acc AS (SELECT DISTINCT accepted_answer_id AS id FROM c WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL),
a AS (SELECT CAST(year(timezone('UTC', c.creation_date)) AS INTEGER) AS year, acc.id IS NOT NULL AS accepted, c.score
      FROM c LEFT JOIN acc ON acc.id = c.id WHERE c.post_type_id = 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year, accepted ORDER BY score) AS pos,
             COUNT(score) OVER (PARTITION BY year, accepted) AS n_scored FROM a)
SELECT year, accepted, COUNT(*) AS n_answers, AVG(score) AS mean_score,
       CAST(MAX(CASE WHEN score IS NOT NULL AND pos = CAST(ceil(0.5 * n_scored) AS BIGINT) THEN score END) AS BIGINT)
         AS median_score
FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""
