import datetime as dt

from forumlake.plans.community import badge_latency_by_class, first_comment_latency


def _at(day, second=0, ms=0):
    return dt.datetime(2020, 1, day, 0, 0, second, ms * 1000)


def test_first_comment_latency(spark):
    posts = [(1, _at(1, 0, 900), _at(1), 1, "x"), (1, _at(2), _at(1), 0, "old"), (2, _at(3), _at(3), 0, None), (3, _at(4), _at(4), 0, "")]
    posts = spark.createDataFrame(posts, "id long, creation_date timestamp, last_activity_date timestamp, score int, body string")
    comments = [(1, 1, _at(1, 5, 100)), (1, 1, _at(1, 5, 100)), (2, 1, _at(1, 9)), (3, 2, _at(2)), (4, 99, _at(1))]
    comments = spark.createDataFrame(comments, "id long, post_id long, creation_date timestamp")
    assert [tuple(r) for r in first_comment_latency(posts, comments).collect()] == [(dt.date(2020, 1, 1), 2, -86400, 5)]


def test_badge_latency_by_class(spark):
    users = spark.createDataFrame([(1, _at(1)), (2, _at(1)), (3, _at(5))], "id long, creation_date timestamp")
    badges = [(1, 1, _at(3), 3), (2, 1, _at(2), 3), (3, 2, _at(5), 3), (4, 3, _at(4), 1), (5, 9, _at(4), 2)]
    badges = spark.createDataFrame(badges, "id long, user_id long, date timestamp, class int")
    assert [tuple(r) for r in badge_latency_by_class(badges, users).collect()] == [(1, 1, -1.0), (3, 2, 1.0)]
