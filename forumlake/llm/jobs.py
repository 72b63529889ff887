"""Jobs over the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import mixing, token_files, url_filter, warc
from forumlake.llm.common import scratch_path, span_digests
from forumlake.llm.decontaminate import find_benchmark_passages
from forumlake.llm.line_quality import judge_documents
from forumlake.llm.hard_negatives import mine_hard_negatives
from forumlake.llm.near_duplicates import duplicate_classes
from forumlake.llm.periodic_runs import find_runs
from forumlake.llm.personal_data import find_personal_data
from forumlake.llm.repeated_text import remove_repeats
from forumlake.llm.secret_scan import find_secrets
from forumlake.llm.similarity_join import similar_components
from forumlake.sources.tables import read_table

END_ID = 2
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(), END_ID)
    return token_files.token_index(spark, path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    found = warc.read_archives(spark, path, payloads=False).where("damage is null")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    found = mixing.mix_sources(read_table(spark, root, "documents"))
    taken = F.col("copies") * F.col("size") + F.col("part")
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents, as counts, digest and spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return span_digests(found, ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, as counts, digest and spans."""
    return span_digests(find_secrets(read_table(spark, root, "documents")), ("assign", "access", "hex"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in each document."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    found = judge_documents(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return duplicate_classes(read_table(spark, root, "documents")).select("doc_id", "class_id")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of each document."""
    found = remove_repeats(read_table(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    counts = [F.col("n_bytes").cast("long").alias("n_bytes"), removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans")]
    return found.select("doc_id", *counts, F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of similar texts that each document belongs to."""
    return similar_components(read_table(spark, root, "documents"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))), 1)
    found = find_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest))
    start, length, period = F.col("longest.start"), -F.col("longest.col1"), F.col("longest.period")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of an anchor's five positives; every 50th row is an anchor."""
    return mine_hard_negatives(vectors)
