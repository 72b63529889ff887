import math
import os
import re

from pyspark.sql import functions as F

from forumlake import jobs
from forumlake.plans import questions, users
from tests.conftest import data_root
from tests.oracle import duck

ROOT = None


def _root():
    return os.path.join(data_root(), "odd")


def test_approx_active_users_within_five_percent(spark):
    exact = {r["month"]: r["n_active"] for r in jobs.monthly_active_users(spark, _root()).collect()}
    approx = {r["month"]: r["n_active_approx"] for r in jobs.approx_monthly_active_users(spark, _root()).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_approx_distinct_tags_within_five_percent(spark):
    con = duck(_root())
    exact = dict(
        con.sql(
            "SELECT CAST(year(timezone('UTC', creation_date)) AS INT), COUNT(DISTINCT t) FROM "
            "(SELECT creation_date, unnest(string_split(regexp_replace(regexp_replace(tags, '^<', ''), '>$', ''), '><')) AS t "
            "FROM posts WHERE tags IS NOT NULL) GROUP BY 1"
        ).fetchall()
    )
    approx = {r["year"]: r["n_tags_approx"] for r in jobs.approx_distinct_tags_per_year(spark, _root()).collect()}
    assert set(exact) == set(approx)
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_approx_score_quantiles_rank_bounds(spark):
    rows = jobs.approx_score_quantiles_by_tag(spark, _root()).collect()
    con = duck(_root())
    for r in rows[:40]:
        scores = sorted(
            s
            for (s,) in con.execute(
                "SELECT score FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC, "
                "score DESC, body DESC NULLS LAST) AS k FROM posts) WHERE k = 1 AND post_type_id = 1 AND score IS NOT NULL "
                "AND list_contains(string_split(regexp_replace(regexp_replace(tags, '^<', ''), '>$', ''), '><'), ?)",
                [r["tag"]],
            ).fetchall()
        )
        assert r["n_questions"] == len(scores)
        slack = max(1, math.floor(0.01 * len(scores)))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(scores))
            ok = [i + 1 for i, s in enumerate(scores) if s == v]
            assert any(abs(i - target) <= slack for i in ok)


def test_title_words_ignore_case(spark):
    posts = spark.createDataFrame(
        # made-up titles for the test
        [(1, 1, "Straße STRASSE it's", "x"), (2, 1, "straße, Ünïcode 42!", "y"), (3, 2, "answer words", "z"), (4, 1, None, "w")],
        "id bigint, post_type_id int, title string, body string",
    ).select("*", F.current_timestamp().alias("last_activity_date"), F.lit(0).alias("score"))
    got = {r["word"]: (r["n_occurrences"], r["n_questions"]) for r in questions.title_word_counts(posts).collect()}
    assert got == {"strasse": (3, 2), "it's": (1, 1), "ünïcode": (1, 1), "42": (1, 1)}


def test_title_words_are_not_grouped_by_question(spark, capsys):
    posts = spark.createDataFrame([(1, 1, "a b a", "x", 0)], "id long, post_type_id int, title string, body string, score int")
    found = questions.title_word_counts(posts.withColumn("last_activity_date", F.current_timestamp()))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1), ("b", 1, 1)}
    found.explain()
    plan = capsys.readouterr().out
    assert "keys=[word#" in plan and not re.search(r"keys=\[id#\w+, word#", plan)


def test_location_keys(spark):
    # made-up locations for the test
    rows = [(1, "  New   York "), (2, "new york"), (3, "ＮＥＷ YORK"), (4, "   "), (5, None), (6, "Köln")]
    df = spark.createDataFrame(rows, "id bigint, location string")
    got = {r["location_key"]: r["n_users"] for r in users.location_counts(df).collect()}
    assert got == {"new york": 3, "köln": 1}
