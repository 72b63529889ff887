"""Tag analyses: stored tag counts, tag occurrences in posts, rankings.

Tag occurrences come from exploding each post's parsed tag list
(:func:`forumlake.functions.tags.split_tags`).  Aggregations on (day, tag)
or tag use partial aggregation, so a popular tag is summed per task before
the shuffle.  Wherever the set of tags is chosen from the ``tags`` table's
top k, that set has at most k rows and is broadcast into a semi-join that
runs before the aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.periods import utc_day, utc_year
from forumlake.functions.tags import distinct_tags, explode_tags, split_tags
from forumlake.operators.topk import top_k, top_tags_by_stored_count
from forumlake.operators.versions import latest_versions

# DuckDB form of the tag split, used by the reference SQL below.
TAG_LIST_SQL = "string_split(regexp_replace(regexp_replace(tags, '^<', ''), '>$', ''), '><')"


def top_tags(tags: DataFrame, k: int = 15) -> DataFrame:
    """The k tags with the largest stored count, returned in ascending count."""
    best = top_tags_by_stored_count(tags, k)
    return best.orderBy(F.col("count").asc(), F.col("rank").desc()).select("tag_name", "count")


TOP_TAGS_SQL = """
SELECT tag_name, count FROM (
  SELECT tag_name, count FROM tags
  ORDER BY count DESC, tag_name ASC NULLS LAST, id ASC LIMIT 15)
ORDER BY count ASC
"""


def post_tag_arrays(posts: DataFrame) -> DataFrame:
    """Each posts row's id, its stored tag string and the parsed tag list."""
    return posts.select("id", "tags", split_tags("tags").alias("tags_split"))


def _occurrences(posts: DataFrame) -> DataFrame:
    """(creation_date, tag) for every tag occurrence of every posts row."""
    return posts.select("creation_date", explode_tags("tags").alias("tag"))


def tag_counts_daily(posts: DataFrame) -> DataFrame:
    """Tag occurrences per UTC day; repeats within a post count."""
    return (
        _occurrences(posts)
        .groupBy(utc_day("creation_date").alias("day"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("day").desc(), "tag")
    )


TAG_COUNTS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', creation_date) AS DATE) AS day, tag, COUNT(*) AS n_posts
FROM (SELECT creation_date, unnest({TAG_LIST_SQL}) AS tag FROM posts WHERE tags IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

_TOP5_NAMES_SQL = """
(SELECT tag_name, row_number() OVER (ORDER BY count DESC, tag_name ASC NULLS LAST, id ASC) AS rank
 FROM tags ORDER BY count DESC, tag_name ASC NULLS LAST, id ASC LIMIT 5)
"""


def _top_tag_occurrences(posts: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    names = top_tags_by_stored_count(tags, k).where(F.col("tag_name").isNotNull()).select("tag_name").distinct()
    occ = _occurrences(posts)
    return occ.join(F.broadcast(names), occ["tag"] == names["tag_name"], "left_semi")


def top_tag_counts_daily(posts: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Daily occurrences of the k tags with the largest stored count."""
    return (
        _top_tag_occurrences(posts, tags, k)
        .groupBy(utc_day("creation_date").alias("day"), "tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("day").desc(), "tag")
    )


TOP_TAG_COUNTS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', creation_date) AS DATE) AS day, tag, COUNT(*) AS n_posts
FROM (SELECT creation_date, unnest({TAG_LIST_SQL}) AS tag FROM posts WHERE tags IS NOT NULL)
WHERE tag IN (SELECT tag_name FROM {_TOP5_NAMES_SQL} WHERE tag_name IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


def top_tag_totals(posts: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Total occurrences of each of the k tags with the largest stored count.

    Grouped straight to the tag, not summed again from daily counts, so the
    plan has a single aggregation.
    """
    return (
        _top_tag_occurrences(posts, tags, k)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("n_posts").desc(), "tag")
    )


TOP_TAG_TOTALS_SQL = f"""
SELECT tag, COUNT(*) AS n_posts
FROM (SELECT unnest({TAG_LIST_SQL}) AS tag FROM posts WHERE tags IS NOT NULL)
WHERE tag IN (SELECT tag_name FROM {_TOP5_NAMES_SQL} WHERE tag_name IS NOT NULL)
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_tags_by_year(posts: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Year-by-tag matrix of the k top stored-count tags, oldest year first.

    Column ``tag_i`` holds the tag ranked i.  The pivot values are the ranks
    1..k, passed explicitly, so no extra job discovers them and the schema
    does not depend on the data.  A cell with no occurrence is NULL.
    """
    ranked = top_tags_by_stored_count(tags, k).where(F.col("tag_name").isNotNull()).select("tag_name", "rank")
    occ = _occurrences(posts)
    joined = occ.join(F.broadcast(ranked), occ["tag"] == ranked["tag_name"])
    matrix = (
        joined.groupBy(utc_year("creation_date").alias("year"))
        .pivot("rank", list(range(1, k + 1)))
        .agg(F.sum(F.lit(1)).cast("bigint"))
    )
    return matrix.select(
        F.col("year").cast("int").alias("year"),
        *[F.col(str(i)).alias(f"tag_{i}") for i in range(1, k + 1)],
    ).orderBy("year")


TOP_TAGS_BY_YEAR_SQL = f"""
WITH occ AS (
  SELECT CAST(year(timezone('UTC', creation_date)) AS INTEGER) AS year, t.rank
  FROM (SELECT creation_date, unnest({TAG_LIST_SQL}) AS tag FROM posts WHERE tags IS NOT NULL) o
  JOIN {_TOP5_NAMES_SQL} t ON o.tag = t.tag_name)
SELECT year,
  CAST(SUM(CASE WHEN rank = 1 THEN 1 END) AS BIGINT) AS tag_1,
  CAST(SUM(CASE WHEN rank = 2 THEN 1 END) AS BIGINT) AS tag_2,
  CAST(SUM(CASE WHEN rank = 3 THEN 1 END) AS BIGINT) AS tag_3,
  CAST(SUM(CASE WHEN rank = 4 THEN 1 END) AS BIGINT) AS tag_4,
  CAST(SUM(CASE WHEN rank = 5 THEN 1 END) AS BIGINT) AS tag_5
FROM occ GROUP BY 1 ORDER BY 1
"""


def _day_range(start: str, end: str):
    """Half-open UTC timestamp bounds covering whole days start..end."""
    lo = dt.datetime.fromisoformat(start)
    hi = dt.datetime.fromisoformat(end) + dt.timedelta(days=1)
    return F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"), F.lit(hi.strftime("%Y-%m-%d %H:%M:%S")).cast(
        "timestamp"
    )


def tag_totals_in_period(posts: DataFrame, start: str = "2022-01-01", end: str = "2022-12-31") -> DataFrame:
    """Tag occurrences among posts created on UTC days start..end inclusive.

    The day range is written as a half-open timestamp range on the raw
    column, so it reaches the Parquet scan as a pushed filter.
    """
    lo, hi = _day_range(start, end)
    in_range = posts.where((F.col("creation_date") >= lo) & (F.col("creation_date") < hi))
    return (
        in_range.select(explode_tags("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .orderBy(F.col("n_posts").desc(), "tag")
    )


TAG_TOTALS_IN_PERIOD_SQL = f"""
SELECT tag, COUNT(*) AS n_posts
FROM (SELECT unnest({TAG_LIST_SQL}) AS tag FROM posts
      WHERE tags IS NOT NULL
        AND CAST(timezone('UTC', creation_date) AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31')
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_tags_in_period(
    posts: DataFrame, start: str = "2022-01-01", end: str = "2022-12-31", k: int = 15
) -> DataFrame:
    """The k most frequent tags of the period, returned in ascending frequency."""
    best = top_k(tag_totals_in_period(posts, start, end), [F.col("n_posts").desc(), F.col("tag").asc()], k)
    return best.orderBy(F.col("n_posts").asc(), F.col("tag").desc())


TOP_TAGS_IN_PERIOD_SQL = f"""
SELECT tag, n_posts FROM (
  SELECT tag, COUNT(*) AS n_posts
  FROM (SELECT unnest({TAG_LIST_SQL}) AS tag FROM posts
        WHERE tags IS NOT NULL
          AND CAST(timezone('UTC', creation_date) AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31')
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15)
ORDER BY n_posts ASC, tag DESC
"""


def reconcile_tag_counts(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Stored usage count beside the count recomputed from posts, per tag name.

    Both sides are reduced to one row per name before the full outer join.
    """
    recomputed = posts.select(explode_tags("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("post_count"))
    stored = tags.groupBy(F.col("tag_name").alias("tag")).agg(F.sum("count").cast("bigint").alias("stored_count"))
    joined = recomputed.join(stored, "tag", "full_outer")
    post_count = F.coalesce(F.col("post_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "tag",
        "stored_count",
        post_count.alias("post_count"),
        (post_count - F.col("stored_count")).alias("diff"),
    ).orderBy("tag")


RECONCILE_TAG_COUNTS_SQL = f"""
WITH r AS (
  SELECT tag, COUNT(*) AS post_count
  FROM (SELECT unnest({TAG_LIST_SQL}) AS tag FROM posts WHERE tags IS NOT NULL) GROUP BY 1),
s AS (SELECT tag_name AS tag, CAST(SUM(count) AS BIGINT) AS stored_count FROM tags GROUP BY 1)
SELECT COALESCE(r.tag, s.tag) AS tag, s.stored_count,
       CAST(COALESCE(r.post_count, 0) AS BIGINT) AS post_count,
       CAST(COALESCE(r.post_count, 0) AS BIGINT) - s.stored_count AS diff
FROM r FULL OUTER JOIN s ON r.tag = s.tag
ORDER BY 1
"""

_LATEST_POSTS_SQL = """
(SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY id
     ORDER BY last_activity_date DESC NULLS LAST, score DESC NULLS LAST, body DESC NULLS LAST) AS version_rank
   FROM posts) WHERE version_rank = 1)
"""


def _chosen_questions(posts: DataFrame, columns: list[str]) -> DataFrame:
    chosen = latest_versions(posts, list(dict.fromkeys(["id", "post_type_id"] + columns)))
    return chosen.where(F.col("post_type_id") == 1)


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Questions carrying each unordered pair of different tags.

    Pairs are built inside each question's own (sorted, de-duplicated) tag
    list with array functions, so nothing is paired across rows; the pair
    counts are then aggregated with a partial aggregate.
    """
    q = _chosen_questions(posts, ["tags"]).select(F.array_sort(distinct_tags("tags")).alias("t"))
    pairs = F.flatten(
        F.transform(
            "t",
            lambda x, i: F.transform(
                F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )
    return (
        q.where(F.size("t") > 1)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_questions"))
        .orderBy(F.col("n_questions").desc(), "tag_a", "tag_b")
    )


TAG_COOCCURRENCE_SQL = f"""
WITH q AS (
  SELECT id, list_distinct({TAG_LIST_SQL}) AS t FROM {_LATEST_POSTS_SQL}
  WHERE post_type_id = 1 AND tags IS NOT NULL),
e AS (SELECT DISTINCT id, unnest(t) AS tag FROM q)
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS n_questions
FROM e a JOIN e b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""


def acceptance_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: questions carrying it, those with an accepted answer, and the share."""
    q = _chosen_questions(posts, ["tags", "accepted_answer_id"])
    per_tag = (
        q.select(F.explode(distinct_tags("tags")).alias("tag"), F.col("accepted_answer_id").isNotNull().alias("acc"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_questions"), F.count_if("acc").alias("n_accepted"))
    )
    return per_tag.withColumn(
        "acceptance_rate", F.col("n_accepted").cast("double") / F.col("n_questions")
    ).orderBy(F.col("n_questions").desc(), "tag")


ACCEPTANCE_RATE_BY_TAG_SQL = f"""
WITH e AS (
  SELECT DISTINCT id, unnest({TAG_LIST_SQL}) AS tag, accepted_answer_id IS NOT NULL AS acc
  FROM {_LATEST_POSTS_SQL} WHERE post_type_id = 1 AND tags IS NOT NULL)
SELECT tag, COUNT(*) AS n_questions, CAST(SUM(CAST(acc AS INTEGER)) AS BIGINT) AS n_accepted,
       CAST(SUM(CAST(acc AS INTEGER)) AS DOUBLE) / COUNT(*) AS acceptance_rate
FROM e GROUP BY 1 ORDER BY 2 DESC, 1
"""


def approx_distinct_tags_per_year(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tags used per UTC year (HyperLogLog++ sketches)."""
    return (
        _occurrences(posts)
        .groupBy(utc_year("creation_date").cast("int").alias("year"))
        .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("n_tags_approx"))
        .orderBy("year")
    )


def approx_score_quantiles_by_tag(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of question score per tag.

    ``percentile_approx`` keeps a bounded quantile summary per tag and task,
    so a tag on a third of all questions costs no more memory than a rare
    one; the rank error is at most n / accuracy.
    """
    q = _chosen_questions(posts, ["tags", "score"]).where(F.col("score").isNotNull())
    per_tag = q.select(F.explode(distinct_tags("tags")).alias("tag"), "score")
    return (
        per_tag.groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_questions"),
            F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "tag",
            "n_questions",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
        .orderBy("tag")
    )


TAG_EXCERPT, TAG_WIKI = 4, 5  # post types of a tag's excerpt and its wiki


def tag_wiki_coverage(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tags row: whether its excerpt and wiki are current posts, and their length.

    ``wiki_post_id`` is stored as text, so only values that are whole
    numbers can point at a post.  The current excerpt and wiki posts are
    reduced to (id, type, body length) before the join, so the join moves
    three small columns of the posts side.
    """
    pages = (
        latest_versions(posts, ["id", "post_type_id", "body"])
        .where(F.col("post_type_id").isin(TAG_EXCERPT, TAG_WIKI))
        .select("id", "post_type_id", F.char_length("body").alias("chars"))
    )
    excerpt = pages.where(F.col("post_type_id") == TAG_EXCERPT).select(
        F.col("id").alias("excerpt_post_id"), F.lit(True).alias("e_found"), F.col("chars").alias("excerpt_chars")
    )
    wiki = pages.where(F.col("post_type_id") == TAG_WIKI).select(
        F.col("id").alias("wiki_id"), F.lit(True).alias("w_found"), F.col("chars").alias("wiki_chars")
    )
    wiki_id = F.when(F.col("wiki_post_id").rlike(r"^[+-]?[0-9]{1,18}$"), F.col("wiki_post_id").cast("bigint"))
    t = tags.select("id", "tag_name", "excerpt_post_id", wiki_id.alias("wiki_id"))
    return (
        t.join(excerpt, "excerpt_post_id", "left")
        .join(wiki, "wiki_id", "left")
        .select(
            F.col("id").alias("tag_id"),
            "tag_name",
            F.coalesce("e_found", F.lit(False)).alias("has_excerpt"),
            F.coalesce("w_found", F.lit(False)).alias("has_wiki"),
            "excerpt_chars",
            "wiki_chars",
        )
        .orderBy("tag_id")
    )


TAG_WIKI_COVERAGE_SQL = f"""
WITH c AS {_LATEST_POSTS_SQL},
e AS (SELECT id, length(body) AS chars FROM c WHERE post_type_id = 4),
w AS (SELECT id, length(body) AS chars FROM c WHERE post_type_id = 5)
SELECT t.id AS tag_id, t.tag_name, e.id IS NOT NULL AS has_excerpt, w.id IS NOT NULL AS has_wiki,
       CAST(e.chars AS INTEGER) AS excerpt_chars, CAST(w.chars AS INTEGER) AS wiki_chars
FROM tags t
LEFT JOIN e ON e.id = t.excerpt_post_id
LEFT JOIN w ON w.id = CASE WHEN regexp_full_match(t.wiki_post_id, '[+-]?[0-9]{{1,18}}')
                           THEN CAST(t.wiki_post_id AS BIGINT) END
ORDER BY 1
"""


def tag_experts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag the k accounts whose answers to its questions scored most in total.

    An answer counts once for each different tag of its question.  Answers
    meet their questions by id, and are summed up by tag and account before
    the ranking, whose limit also applies before its shuffle.
    """
    chosen = latest_versions(posts, ["id", "post_type_id", "parent_id", "accepted_answer_id", "owner_user_id", "score", "tags"])
    questions = chosen.where("post_type_id = 1 and tags is not null").select(F.col("id").alias("parent_id"), "accepted_answer_id", distinct_tags("tags").alias("tag_list"))
    answers = chosen.where("post_type_id = 2 and owner_user_id is not null").select("id", "parent_id", "owner_user_id", "score")
    totals = (
        answers.join(questions, "parent_id")
        .select(F.explode("tag_list").alias("tag"), "owner_user_id", "score", (F.col("id") == F.col("accepted_answer_id")).alias("accepted"))
        .groupBy("tag", "owner_user_id")
        .agg(F.sum("score").alias("total_score"), F.count_if("accepted").alias("n_accepted"), F.count(F.lit(1)).alias("n_answers"))
    )
    best = Window.partitionBy("tag").orderBy(F.desc("total_score"), F.desc("n_accepted"), F.desc("n_answers"), "owner_user_id")
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "owner_user_id", "total_score", "n_accepted", "n_answers")


TAG_EXPERTS_SQL = f"""
WITH p AS (FROM {_LATEST_POSTS_SQL}),
q AS (SELECT id, accepted_answer_id, unnest(list_distinct({TAG_LIST_SQL})) AS tag FROM p WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT q.tag, a.owner_user_id, SUM(a.score)::BIGINT AS total_score,
        COUNT(*) FILTER (WHERE a.id = q.accepted_answer_id) AS n_accepted, COUNT(*) AS n_answers
      FROM p a JOIN q ON a.parent_id = q.id WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL GROUP BY ALL)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, n_accepted DESC, n_answers DESC, owner_user_id) AS rank,
  owner_user_id, total_score, n_accepted, n_answers
FROM t QUALIFY rank <= 10
"""
