"""Quality rules for documents, with line frequencies across documents.

A line found in many documents of a host is boilerplate.  Such lines are
removed, and a document that keeps too little of its text is rejected, as
are very short and very repetitive documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import WORD, small_side, stored, text_version
from forumlake.operators.skew import attach_groups

WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents of a host that may share a line; copies of a document count once.
MAX_DOCUMENTS = 50
#: A document is depleted if less than this share of its words is left.
MIN_LEFT = 0.3
DIGITS = re.compile("[0-9]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<hash:long,words:int,at:int>>"
)


def repeated_words(words: list[str]) -> int:
    """Words within windows of WINDOW words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = ids[:n].copy()
    for i in range(1, WINDOW):
        windows *= MULTIPLIER
        windows ^= windows >> np.uint64(29)
        windows += ids[i : n + i]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    hit = np.zeros(n, bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    starts[:n] += hit
    starts[WINDOW:] -= hit
    return int(np.count_nonzero(np.cumsum(starts)[:-1]))


def profile(text: str) -> dict:
    """Counts of a text, and hash, length and place of each line with a word.

    Lines are compared across documents without regard to case, spacing and
    numbers.
    """
    words = WORDS.findall(text)
    seen, again, lines = set(), 0, []
    for at, line in enumerate(text.split("\n")):
        if parts := WORDS.findall(line):
            again += line in seen
            seen.add(line)
            lines.append({"hash": xxhash.xxh3_64_intdigest(DIGITS.sub("0", " ".join(parts).lower())) - (1 << 63), "words": len(parts), "at": at})
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": again,
        "n_repeat_words": repeated_words(words),
        "lines": lines,
    }


def common_lines(found: DataFrame, max_documents: int) -> DataFrame:
    """Lines to remove, as ``line`` (a hash with the host) and ``n``, the documents that have it.

    Documents with the same lines are copies and count once; those that
    share only some lines, however many, are different.
    """
    docs = found.select("host", F.array_sort(F.array_distinct("lines.hash")).alias("hashes"))
    lines = docs.select(F.xxhash64("hashes").alias("document"), "host", F.explode("hashes").alias("hash"))
    families = lines.select("document", F.xxhash64("host", "hash").alias("line")).groupBy("line", "document").agg(F.count("*").alias("n"))
    common = families.groupBy("line").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    return stored(common.where(F.col("different") > max_documents).select("line", "n"), "common-lines")


def judge_documents(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id``, ``text_version``, the counts of :func:`profile`,
    ``base_failed``, ``n_common_words`` (words of removed lines),
    ``common_lines`` (their places in the text) and ``kept``.  A line is
    removed if more than ``max_documents`` different documents of a host
    have it, however many copies there are of each.  A null
    host is a host of its own; a null or empty text fails.  Rows that repeat
    an id are judged each.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    keys = ["doc_id", "text_version", "host"]
    schema = pa.schema([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    schema = schema.append(pa.field("lines", pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32()), ("at", pa.int32())]))))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([profile(text.as_py() or "") for text in batch["text"]], schema)
            yield pa.RecordBatch.from_arrays([batch[c] for c in keys] + found.columns, keys + schema.names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    found = stored(rows.mapInArrow(profiles, f"{fields}, {PROFILE}").withColumn("row", F.monotonically_increasing_id()), "profiles")

    common = common_lines(found, max_documents)
    lines = found.select("row", "host", F.explode("lines").alias("line")).select("row", F.xxhash64("host", "line.hash").alias("line"), "line.words", "line.at")
    removed = attach_groups(lines, common, "line", found.count())
    removed = removed.groupBy("row").agg(F.sum("words").alias("n_common_words"), F.array_sort(F.collect_set("at")).alias("common_lines"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = found.drop("lines").join(removed, "row", "left").withColumns({"n_common_words": F.coalesce("n_common_words", F.lit(0)), "base_failed": failed})
    depleted = F.col("n_words") - F.col("n_common_words") < min_left * F.col("n_words")
    return judged.withColumn("kept", ~(F.col("base_failed") | depleted)).drop("row", "host")


def clean_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without rejected rows and without boilerplate lines; same columns.

    Takes the options of :func:`judge_documents`; expects ``doc_id`` and
    ``text``, and keeps ``n_chars`` true where there is one.
    """
    judged = judge_documents(docs, **options).where("not kept or common_lines is not null")
    verdict = [F.col(c).alias(f"__{c}") for c in ("doc_id", "text_version", "kept", "common_lines")]  # apart from any column of docs
    changes = stored(judged.select(*verdict).distinct(), "rejected")
    same = docs.doc_id.eqNullSafe(changes["__doc_id"]) & (text_version(docs.text) == changes["__text_version"])
    rows = docs.join(small_side(changes), same, "left").where("__kept is null or __kept")
    untouched = F.col("__common_lines").isNull()
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("__common_lines", at))
    rows = rows.withColumn("text", F.when(untouched, F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return rows.select(*docs.columns)
