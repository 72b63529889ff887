"""Recommended posts on made-up saves and on the sample."""

import datetime as dt
import os
from collections import Counter

from forumlake import jobs
from forumlake.plans.recommend import favorites, latest_favorites, recommend_questions

DAY = dt.datetime(2020, 1, 1)
SCHEMA = "vote_type_id int, user_id long, post_id long, creation_date timestamp"


def saves(spark, by_account):
    return spark.createDataFrame([(5, u, p, DAY + dt.timedelta(i)) for u, posts in by_account.items() for i, p in enumerate(posts)], SCHEMA)


def lists(df):
    found = {}
    for r in df.orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.post_id)
        assert len(found[r.user_id]) == r["rank"]
    return found


def test_related_posts_come_before_popular_ones(spark):
    by_account = {u: [1, 2, 3, 90 + u] for u in range(20)} | {u: [50, 99] for u in range(100, 160)} | {200: [1, 2, 7], 201: [50]}
    found = lists(recommend_questions(saves(spark, by_account), 2))
    assert found[200] == [3, 50]  # 60 of 82 accounts saved post 50, but 20 of the 21 with post 1 saved post 3
    assert found[201] == [1, 2]
    assert set(found) == set(by_account)


def test_held_out_saves_repeats_and_nulls_change_nothing(spark):
    plain = {1: [10, 20, 30], 2: [10, 40], 3: [20]}
    votes = saves(spark, plain)
    found = lists(recommend_questions(votes))
    assert found == {1: [], 2: [20], 3: [10]} or found == {2: [20], 3: [10]}
    others = spark.createDataFrame([(5, None, 1, DAY), (5, 1, None, DAY), (2, 1, 77, DAY)], SCHEMA)
    assert lists(recommend_questions(votes.union(votes).union(others))) == found
    assert lists(recommend_questions(saves(spark, plain | {1: [10, 20, 99], 2: [10, 98]}))) == found
    assert recommend_questions(votes.limit(0)).isEmpty()


def test_lists_find_held_out_saves_as_often_as_popularity(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    saved = favorites(spark.read.parquet(f"{root}/votes.parquet"))
    held = {r.user_id: r.post_id for r in latest_favorites(saved).collect()}
    known = {}
    for r in saved.collect():
        if held.get(r.user_id) != r.post_id:
            known.setdefault(r.user_id, set()).add(r.post_id)
    found = lists(jobs.recommend_questions(spark, root))
    popular = [p for p, _ in sorted(Counter(p for posts in known.values() for p in posts).items(), key=lambda x: (-x[1], x[0]))]
    base = sum(held[u] in [p for p in popular if p not in known[u]][:10] for u in held)
    assert len(held) >= 500 and sum(held[u] in found[u] for u in held) >= 0.8 * base
    assert all(len(posts) == len(set(posts)) == 10 and not known[u] & set(posts) for u, posts in found.items())
    assert set(found) == set(known)
