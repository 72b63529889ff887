"""Every query with reference SQL returns the same rows as DuckDB."""

import os

import pytest

from forumlake import jobs
from forumlake.plans import activity, changes, community, links, quality, questions, tags, threads, users
from forumlake.sources import curation
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

MODULES = (activity, changes, community, curation, links, quality, questions, tags, threads, users)


def _cases():
    out = []
    for name in dir(jobs):
        for m in MODULES:
            sql = getattr(m, f"{name.upper()}_SQL", None)
            if isinstance(sql, str) and callable(getattr(jobs, name)):
                out.append((name, sql))
    return sorted(out)


CASES = _cases()


def test_most_queries_have_reference_sql():
    assert len(CASES) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    root = os.path.join(data_root(), folder)
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    assert_same_rows(got, rows_of_sql(duck(root), sql))
