"""Job entry points: one function per named query, taking (spark, tables_dir).

``tables_dir`` is a folder holding the curated tables as
``<table>.parquet``.  Each function reads the tables it needs and returns
the lazy result DataFrame; the caller decides how to run or write it.
Functions that write (ingest, publishing, streams) take their output
location from the session (see :mod:`forumlake.session`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.catalog import CATALOG, TABLE_NAMES, TableSpec, catalog_json
from forumlake.operators.versions import latest_versions, one_row_per_id
from forumlake.plans import activity, changes, community, links, models, publish, quality, questions, recommend, synonyms, tags, threads, users
from forumlake.session import checkpoint_root, fresh_folder, output_root
from forumlake.sources import curated, curation, erasure, ingest, undeclared, xml_infer
from forumlake.sources.tables import read_table, table_path
from forumlake.sources.xml_lines import classify_lines, lines_of, typed_records
from forumlake.streaming import compaction, feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Activity over time


def posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.posts_per_day(_t(spark, root, "posts"))


def posts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.posts_per_month(_t(spark, root, "posts"))


def signups_per_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.signups_per_month(_t(spark, root, "users"))


def posts_vs_signups(spark: SparkSession, root: str) -> DataFrame:
    return activity.posts_vs_signups(_t(spark, root, "posts"), _t(spark, root, "users"))


def activity_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_by_weekday_hour(_t(spark, root, "posts"))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_users(_t(spark, root, "posts"), _t(spark, root, "comments"))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_monthly_active_users(_t(spark, root, "posts"), _t(spark, root, "comments"))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.signup_cohort_retention(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "comments")
    )


# Tags


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tags(_t(spark, root, "tags"))


def post_tag_arrays(spark: SparkSession, root: str) -> DataFrame:
    return tags.post_tag_arrays(_t(spark, root, "posts"))


def tag_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_counts_daily(_t(spark, root, "posts"))


def top_tag_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tag_counts_daily(_t(spark, root, "posts"), _t(spark, root, "tags"))


def top_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tag_totals(_t(spark, root, "posts"), _t(spark, root, "tags"))


def top_tags_by_year(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tags_by_year(_t(spark, root, "posts"), _t(spark, root, "tags"))


def tag_totals_in_period(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_totals_in_period(_t(spark, root, "posts"))


def top_tags_in_period(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tags_in_period(_t(spark, root, "posts"))


def reconcile_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return tags.reconcile_tag_counts(_t(spark, root, "posts"), _t(spark, root, "tags"))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_cooccurrence(_t(spark, root, "posts"))


def acceptance_rate_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return tags.acceptance_rate_by_tag(_t(spark, root, "posts"))


def approx_distinct_tags_per_year(spark: SparkSession, root: str) -> DataFrame:
    return tags.approx_distinct_tags_per_year(_t(spark, root, "posts"))


def approx_score_quantiles_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return tags.approx_score_quantiles_by_tag(_t(spark, root, "posts"))


# Questions


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the posts rows into the curated current-version posts table."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    target = f"{output_root(spark)}/curated/{digest}/posts"
    return curated.upsert_current_posts(spark, _t(spark, root, "posts"), target)


def highest_scored_questions(spark: SparkSession, root: str) -> DataFrame:
    return questions.highest_scored_questions(_t(spark, root, "posts"))


def lowest_scored_questions(spark: SparkSession, root: str) -> DataFrame:
    return questions.lowest_scored_questions(_t(spark, root, "posts"))


def most_viewed_questions(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_viewed_questions(_t(spark, root, "posts"))


def most_commented_questions(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_commented_questions(_t(spark, root, "posts"))


def question_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return questions.question_acceptance(_t(spark, root, "posts"))


def time_to_first_answer(spark: SparkSession, root: str) -> DataFrame:
    return questions.time_to_first_answer(_t(spark, root, "posts"))


def time_to_accepted_answer(spark: SparkSession, root: str) -> DataFrame:
    return questions.time_to_accepted_answer(_t(spark, root, "posts"))


def answer_latency_by_year(spark: SparkSession, root: str) -> DataFrame:
    return questions.answer_latency_by_year(_t(spark, root, "posts"))


def unanswered_questions_per_month(spark: SparkSession, root: str) -> DataFrame:
    return questions.unanswered_questions_per_month(_t(spark, root, "posts"))


def reconcile_answer_counts(spark: SparkSession, root: str) -> DataFrame:
    return questions.reconcile_answer_counts(_t(spark, root, "posts"))


def closed_questions_per_month(spark: SparkSession, root: str) -> DataFrame:
    return questions.closed_questions_per_month(_t(spark, root, "posts"))


def body_length_by_month(spark: SparkSession, root: str) -> DataFrame:
    return questions.body_length_by_month(_t(spark, root, "posts"))


def top_answerers(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_answerers(_t(spark, root, "posts"))


# Accounts


def longest_tenure_users(spark: SparkSession, root: str) -> DataFrame:
    return users.longest_tenure_users(_t(spark, root, "users"))


def tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    return users.tenure_distribution(_t(spark, root, "users"))


def reputation_distribution(spark: SparkSession, root: str) -> DataFrame:
    return users.reputation_distribution(_t(spark, root, "users"))


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    return users.location_counts(_t(spark, root, "users"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return users.user_activity_summary(
        _t(spark, root, "users"), _t(spark, root, "posts"), _t(spark, root, "comments"), _t(spark, root, "badges")
    )


# Comments, votes, badges, history


def comments_per_month(spark: SparkSession, root: str) -> DataFrame:
    return community.comments_per_month(_t(spark, root, "comments"))


def top_commenters(spark: SparkSession, root: str) -> DataFrame:
    return community.top_commenters(_t(spark, root, "comments"))


def reconcile_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    return community.reconcile_comment_counts(_t(spark, root, "posts"), _t(spark, root, "comments"))


def votes_per_month_by_type(spark: SparkSession, root: str) -> DataFrame:
    return community.votes_per_month_by_type(_t(spark, root, "votes"))


def bounty_totals_per_month(spark: SparkSession, root: str) -> DataFrame:
    return community.bounty_totals_per_month(_t(spark, root, "votes"))


def trending_questions_weekly(spark: SparkSession, root: str) -> DataFrame:
    return community.trending_questions_weekly(_t(spark, root, "votes"))


def vote_score_check(spark: SparkSession, root: str) -> DataFrame:
    return community.vote_score_check(_t(spark, root, "posts"), _t(spark, root, "votes"))


def badges_per_month_by_class(spark: SparkSession, root: str) -> DataFrame:
    return community.badges_per_month_by_class(_t(spark, root, "badges"))


def first_badge_per_user(spark: SparkSession, root: str) -> DataFrame:
    return community.first_badge_per_user(_t(spark, root, "badges"))


def badge_latency_by_class(spark: SparkSession, root: str) -> DataFrame:
    return community.badge_latency_by_class(_t(spark, root, "badges"), _t(spark, root, "users"))


def first_comment_latency(spark: SparkSession, root: str) -> DataFrame:
    return community.first_comment_latency(_t(spark, root, "posts"), _t(spark, root, "comments"))


def edits_per_post(spark: SparkSession, root: str) -> DataFrame:
    return community.edits_per_post(_t(spark, root, "post_history"))


def revisions_per_month_by_type(spark: SparkSession, root: str) -> DataFrame:
    return community.revisions_per_month_by_type(_t(spark, root, "post_history"))


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return questions.title_word_counts(_t(spark, root, "posts"))


# Data checks


def _forum_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in TABLE_NAMES}


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_tables(_forum_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_forum_tables(spark, root))


def check_round_trip(spark: SparkSession, root: str) -> DataFrame:
    scratch = fresh_folder(checkpoint_root(spark), "round-trip")
    return quality.check_round_trip(spark, _forum_tables(spark, root), scratch)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_report(_forum_tables(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_references(_forum_tables(spark, root))


# Ingest of raw dump lines

DEFAULT_RUN_DATE = "2023-01-19"


def snapshot_root(spark: SparkSession, root: str) -> str:
    """Snapshot folder for dumps read from ``root``, under the output root."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/snapshots/{digest}"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "dump_lines")


def ingest_dump(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_dump(spark, _lines(spark, root), snapshot_root(spark, root), DEFAULT_RUN_DATE)


def _ingest_one(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = snapshot_root(spark, root)
    ingest.ingest_table(spark, _lines(spark, root), CATALOG[table], out, DEFAULT_RUN_DATE)
    return ingest.typed_table(spark, out, DEFAULT_RUN_DATE, CATALOG[table])


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "posts")


def ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "users")


def ingest_tags(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "tags")


def ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "comments")


def ingest_votes(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "votes")


def ingest_badges(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "badges")


def ingest_post_history(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "post_history")


def ingest_post_links(spark: SparkSession, root: str) -> DataFrame:
    return _ingest_one(spark, root, "post_links")


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine(spark, _lines(spark, root), snapshot_root(spark, root), DEFAULT_RUN_DATE)


def infer_xml_schema(spark: SparkSession, root: str) -> DataFrame:
    return xml_infer.infer_xml_schema(_lines(spark, root))


def ingest_from_catalog(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Ingest the files that a JSON catalog describes; by default the eight forum tables."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    out = f"{output_root(spark)}/cataloged/{digest}"
    return ingest.ingest_from_catalog(spark, _lines(spark, root), catalog or catalog_json(CATALOG), out, DEFAULT_RUN_DATE)


def ingest_undeclared(spark: SparkSession, root: str, corrections: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Ingest every file of the raw dump by the types that its lines show, corrected where the source means another."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return undeclared.ingest_undeclared(spark, _lines(spark, root), f"{output_root(spark)}/undeclared/{digest}", DEFAULT_RUN_DATE, corrections)


def dump_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The typed records of a raw dump, by table."""
    lines = _lines(spark, root)
    return {name: typed_records(classify_lines(lines_of(lines, spec), spec), spec) for name, spec in CATALOG.items()}


# Snapshots


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """From the raw dump to the forum tables as they stand."""
    return changes.snapshot_changes(dump_tables(spark, root), _forum_tables(spark, root))


def curate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return curation.curate_snapshot(spark, _forum_tables(spark, root), f"{output_root(spark)}/clean/{digest}", DEFAULT_RUN_DATE)


def erase_accounts(spark: SparkSession, root: str, accounts: Sequence[int] = (3,)) -> DataFrame:
    """Write the forum tables without the given accounts."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return erasure.erase_accounts(spark, _forum_tables(spark, root), accounts, f"{output_root(spark)}/erased/{digest}", DEFAULT_RUN_DATE)


def post_content_as_of(spark: SparkSession, root: str) -> DataFrame:
    return changes.post_content_as_of(_t(spark, root, "post_history"))


def question_threads(spark: SparkSession, root: str) -> DataFrame:
    return threads.question_threads(_t(spark, root, "posts"), _t(spark, root, "comments"))


def apply_incremental_dump(spark: SparkSession, root: str) -> DataFrame:
    """Bring the forum tables up to date with the raw dump; only buckets with new or changed rows are rewritten."""
    lines, target = _lines(spark, root), fresh_folder(output_root(spark), "incremental")

    def apply(spec: TableSpec) -> DataFrame:
        table = _t(spark, root, spec.name).select(*spec.columns)
        current = latest_versions(table) if spec.name == "posts" else one_row_per_id(table)
        own = lines_of(lines, spec).repartition(4 * spark.sparkContext.defaultParallelism, "line_no")  # a file's lines lie together, and one task would parse them all
        records = classify_lines(own, spec).where("reason is null and id is not null")
        newest = records.groupBy("id").agg(F.max_by(F.struct(*spec.columns), "line_no").alias("row")).select("row.*")
        return curated.apply_increment(current, newest, f"{target}/{spec.name}").select(F.lit(spec.name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(apply, CATALOG.values()))  # one by one, as each takes several jobs


def merge_tag_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Questions per tag after renaming; the final name of every renamed tag is written to the output folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    path = f"{output_root(spark)}/tag_names/{digest}"
    synonyms.final_names(_t(spark, root, "tag_synonyms")).write.mode("overwrite").parquet(path)
    return synonyms.merge_tag_synonyms(_t(spark, root, "posts"), spark.read.parquet(path))


def reputation_history(spark: SparkSession, root: str) -> DataFrame:
    return users.reputation_history(_t(spark, root, "posts"), _t(spark, root, "votes"))


def compact_stream_tables(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "compacted")
    return compaction.compact_stream_tables(spark, table_path(root, "votes"), table_path(root, "posts"), out, ckpt)


def tag_experts(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_experts(_t(spark, root, "posts"))


# Streams over the feeds; each call starts from a fresh checkpoint


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(checkpoint_root(spark) + "/streams", name)
    return base + "/out", base + "/checkpoint"


def stream_posts_per_month(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "posts_per_month")
    return feeds.stream_posts_per_month(spark, table_path(root, "posts"), out, ckpt)


def stream_tag_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "tag_counts_daily")
    return feeds.stream_tag_counts_daily(spark, table_path(root, "posts"), out, ckpt)


def stream_votes_per_day(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "votes_per_day")
    return feeds.stream_votes_per_day(spark, table_path(root, "votes"), out, ckpt)


def stream_dedupe_votes(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "dedupe_votes")
    return feeds.stream_dedupe_votes(spark, table_path(root, "votes"), out, ckpt)


def stream_ingest_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "ingest_dump_lines")
    return feeds.stream_ingest_dump_lines(spark, table_path(root, "dump_lines"), out, ckpt)


# Link graph


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return links.duplicate_clusters(_t(spark, root, "post_links"))


def linked_question_rank(spark: SparkSession, root: str) -> DataFrame:
    return links.linked_question_rank(_t(spark, root, "post_links"))


# Publishing


def publish_analysis_tables(spark: SparkSession, root: str) -> DataFrame:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    out = f"{output_root(spark)}/published/{digest}"
    return publish.publish_analysis_tables(
        spark, _t(spark, root, "posts"), _t(spark, root, "users"), _t(spark, root, "tags"), out, DEFAULT_RUN_DATE
    )


# Learned models


def predict_question_closed(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_question_closed(_t(spark, root, "posts"), _t(spark, root, "users"), _t(spark, root, "comments"))


def predict_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_acceptance(_t(spark, root, "posts"), _t(spark, root, "users"))


def recommend_questions(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_questions(_t(spark, root, "votes"))


def suggest_tags(spark: SparkSession, root: str) -> DataFrame:
    return models.suggest_tags(_t(spark, root, "posts"), _t(spark, root, "tags"))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.user_segments(
        _t(spark, root, "users"),
        _t(spark, root, "posts"),
        _t(spark, root, "comments"),
        _t(spark, root, "votes"),
        _t(spark, root, "badges"),
    )


def tag_wiki_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_wiki_coverage(_t(spark, root, "tags"), _t(spark, root, "posts"))


def answer_score_vs_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return questions.answer_score_vs_acceptance(_t(spark, root, "posts"))


def editor_activity(spark: SparkSession, root: str) -> DataFrame:
    return community.editor_activity(_t(spark, root, "post_history"))


def linked_questions_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return links.linked_questions_per_tag(_t(spark, root, "post_links"), _t(spark, root, "posts"))
