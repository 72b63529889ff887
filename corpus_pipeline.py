"""From raw documents to token files for training.

Each stage takes (spark, docs, tables_dir) and works on all documents that
the one before it kept:

1. quality rules: reject short, repetitive and depleted documents, and
   remove lines that many documents of a source share;
2. near duplicates: keep one document of each class;
3. benchmark decontamination: drop documents with benchmark passages;
4. source mix: take each source's documents up to its share of words;
5. token files: encode and write the rest, and list what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.llm import token_files
from forumlake.llm.common import scratch_path, stored
from forumlake.llm.decontaminate import drop_contaminated
from forumlake.llm.jobs import END_ID, tokenizer_path
from forumlake.llm.line_quality import clean_documents
from forumlake.llm.mixing import apply_mix
from forumlake.llm.near_duplicates import drop_near_duplicates
from forumlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return apply_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), END_ID)
    return token_files.token_index(spark, path)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
