"""Whole discussions as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.versions import latest_versions, one_row_per_id
from forumlake.plans.tags import _LATEST_POSTS_SQL

ANSWERS = "array<struct<id:bigint,score:int,accepted:boolean,body:string>>"
COMMENTS = "array<struct<id:bigint,post_id:bigint,text:string>>"


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each current question with its answers and all their comments.

    The accepted answer comes first, then higher scores, then smaller ids;
    comments are in order of time, then id.  Both lists may be empty.
    Comments are gathered by post before they meet the posts, so that a post
    with very many of them is one row in that join.
    """
    current = latest_versions(posts, ["id", "post_type_id", "parent_id", "accepted_answer_id", "score", "title", "body", "tags"])
    questions = current.where("post_type_id = 1").select(F.col("id").alias("question_id"), "accepted_answer_id", "title", "body", "tags")
    answers = current.where("post_type_id = 2 and parent_id is not null")

    answer = F.struct((-F.col("score")).alias("rank"), "id", "score", "body")
    by_question = answers.groupBy(F.col("parent_id").alias("question_id")).agg(F.collect_list(answer).alias("answers"))

    comment = F.struct("creation_date", "id", "post_id", "text")
    by_post = one_row_per_id(comments).groupBy("post_id").agg(F.collect_list(comment).alias("some"))
    asked = current.where("post_type_id = 1").select(F.col("id").alias("post_id"), F.col("id").alias("question_id"))
    belongs = asked.unionByName(answers.select(F.col("id").alias("post_id"), F.col("parent_id").alias("question_id")))
    said = by_post.join(belongs, "post_id").groupBy("question_id").agg(F.flatten(F.collect_list("some")).alias("comments"))

    def accepted(a):
        return F.coalesce(a["id"] == F.col("accepted_answer_id"), F.lit(False))

    ranked = F.array_sort(F.transform("answers", lambda a: F.struct((~accepted(a)).alias("other"), a["rank"].alias("rank"), a["id"].alias("id"), a["score"].alias("score"), a["body"].alias("body"))))
    listed = F.transform(ranked, lambda a: F.struct(a["id"].alias("id"), a["score"].alias("score"), (~a["other"]).alias("accepted"), a["body"].alias("body")))
    spoken = F.transform(F.array_sort("comments"), lambda c: F.struct(c["id"].alias("id"), c["post_id"].alias("post_id"), c["text"].alias("text")))
    return (
        questions.join(by_question, "question_id", "left")
        .join(said, "question_id", "left")
        .select(
            "question_id",
            "title",
            "body",
            "tags",
            F.coalesce(listed, F.array()).cast(ANSWERS).alias("answers"),
            F.coalesce(spoken, F.array()).cast(COMMENTS).alias("comments"),
        )
    )


QUESTION_THREADS_SQL = f"""
WITH p AS (FROM {_LATEST_POSTS_SQL}),
q AS (SELECT * FROM p WHERE post_type_id = 1),
a AS (SELECT a.*, q.id AS question_id, COALESCE(a.id = q.accepted_answer_id, FALSE) AS accepted
      FROM p a JOIN q ON a.parent_id = q.id WHERE a.post_type_id = 2),
c AS (SELECT DISTINCT c.id, c.post_id, c.text, c.creation_date, COALESCE(a.question_id, q.id) AS question_id
      FROM comments c LEFT JOIN a ON c.post_id = a.id LEFT JOIN q ON c.post_id = q.id)
SELECT q.id AS question_id, q.title, q.body, q.tags,
  COALESCE((SELECT list({{'id': a.id, 'score': a.score, 'accepted': a.accepted, 'body': a.body}} ORDER BY accepted DESC, score DESC, id)
            FROM a WHERE a.question_id = q.id), []) AS answers,
  COALESCE((SELECT list({{'id': c.id, 'post_id': c.post_id, 'text': c.text}} ORDER BY creation_date, id)
            FROM c WHERE c.question_id = q.id), []) AS comments
FROM q
"""
