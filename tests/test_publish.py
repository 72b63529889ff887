import os

from forumlake import jobs
from forumlake.plans import publish
from forumlake.sources import snapshots
from tests.conftest import data_root


def test_publishing_replaces_only_its_date(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    t = {n: jobs._t(spark, root, n) for n in ("posts", "users", "tags")}
    first = publish.publish_analysis_tables(spark, t["posts"], t["users"], t["tags"], scratch_dir, "2023-01-18")
    counts = {r["result_name"]: r["n_rows"] for r in first.collect()}
    assert len(counts) == 15 and counts["question_acceptance"] == 1 and counts["top_tags"] == 15
    again = publish.publish_analysis_tables(spark, t["posts"], t["users"], t["tags"], scratch_dir, "2023-01-19")
    assert {r["result_name"]: r["n_rows"] for r in again.collect()} == counts
    kept = snapshots.read_snapshot(spark, scratch_dir, "2023-01-18", "top_tags_by_year")
    assert kept.columns == ["year", "tag_1", "tag_2", "tag_3", "tag_4", "tag_5"]
