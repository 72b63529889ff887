"""The physical plans have the shape the analyses rely on at scale."""

import os

from forumlake import jobs
from forumlake.catalog import CATALOG
from forumlake.sources.tables import read_table
from forumlake.sources.xml_lines import classify_lines, rejected_lines, typed_records
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_period_filter_reaches_the_scan(spark):
    plan = _plan(jobs.tag_totals_in_period(spark, _root()))
    assert "PushedFilters: [IsNotNull(creation_date), GreaterThanOrEqual(creation_date" in plan


def test_rankings_read_few_columns_and_use_top_k(spark):
    df = jobs.most_viewed_questions(spark, _root())
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "owner_display_name" not in scan and "view_count" in scan


def test_top_tags_are_broadcast(spark):
    df = jobs.top_tag_totals(spark, _root())
    df.collect()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastHashJoin" in df._jdf.queryExecution().toString()


def test_weekly_top_k_limits_before_the_shuffle(spark):
    plan = jobs.trending_questions_weekly(spark, _root())._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_in_tag_analyses(spark):
    for name in ("tag_counts_daily", "top_tags_by_year", "reconcile_tag_counts"):
        assert "Python" not in _plan(getattr(jobs, name)(spark, _root()))


def test_each_dump_line_is_parsed_once(spark):
    posts = CATALOG["posts"]
    classified = classify_lines(read_table(spark, _root(), "dump_lines"), posts)
    for df in (typed_records(classified, posts), rejected_lines(classified)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_xml") == 1
