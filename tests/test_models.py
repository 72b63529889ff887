import os

from pyspark.sql import functions as F

from forumlake import jobs
from forumlake.operators.columns import rename_positional, retype
from forumlake.operators.versions import latest_versions
from tests.conftest import data_root

import pytest


def _root():
    return os.path.join(data_root(), "sf0.01")


def _open_questions(spark, predicate):
    posts = spark.read.parquet(os.path.join(_root(), "posts.parquet"))
    q = latest_versions(posts).where((F.col("post_type_id") == 1) & predicate)
    return {r["id"] for r in q.select("id").collect()}


def test_closure_scores_every_open_question(spark):
    rows = jobs.predict_question_closed(spark, _root()).collect()
    assert {r["question_id"] for r in rows} == _open_questions(spark, F.col("closed_date").isNull())
    assert all(0.0 <= r["p_closed"] <= 1.0 for r in rows)
    assert rows[0]["held_out_auc"] is None or 0.0 <= rows[0]["held_out_auc"] <= 1.0


def test_acceptance_scores_every_unresolved_question(spark):
    rows = jobs.predict_acceptance(spark, _root()).collect()
    assert {r["question_id"] for r in rows} == _open_questions(spark, F.col("accepted_answer_id").isNull())
    assert all(0.0 <= r["p_accepted"] <= 1.0 for r in rows)


def labeled(spark):
    """Questions whose words lean towards their tags, closure and acceptance, in the shape of posts."""
    questions = spark.read.parquet(os.path.join(data_root(), "sf0.1", "labeled_questions.parquet"))
    return questions.select(
        "*", F.lit(1).alias("post_type_id"), F.lit(0).alias("score"), F.col("creation_date").alias("last_activity_date"), F.when(F.col("accepted_date").isNotNull(), F.col("id")).alias("accepted_answer_id")
    )


def test_segments_cover_every_account(spark):
    rows = jobs.user_segments(spark, _root()).collect()
    users = spark.read.parquet(os.path.join(_root(), "users.parquet"))
    assert {r["user_id"] for r in rows} == {r["id"] for r in users.select("id").collect()}
    assert {r["segment"] for r in rows} <= set(range(5))


def test_positional_rename_and_retype(spark):
    df = spark.createDataFrame([("1", "x"), ("oops", "y")], "_Id string, _Name string")
    out = retype(rename_positional(df, ["id", "name"]), {"id": "bigint"})
    assert [tuple(r) for r in out.collect()] == [(1, "x"), (None, "y")]
    with pytest.raises(ValueError):
        rename_positional(df, ["only_one"])
