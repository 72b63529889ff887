"""Filtering urls by rules and by a list of hosts held in a Bloom filter cascade.

The first filter holds the listed keys.  The second holds the other keys of
the corpus that the first lets through by mistake, the third the listed
keys that the second lets through, and so on until no mistake is left.
Since every key of the corpus took part, the answer is exact for each, and
looking it up needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import stored

BITS_PER_KEY, HASHES = 8, 5
#: Listed keys of one cascade, and so about as many bytes; more keys are split over several.
CASCADE_KEYS = 50_000_000
#: Hosts with more of their pages blocked by rules are listed.
LISTED_SHARE = 1 / 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path; both empty without ``://`` or for null."""
    pattern, url = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and the path's start; else null."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def positions(a: np.ndarray, b: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """The bits of each key, a row per hash."""
    with np.errstate(over="ignore"):
        mixed = (a.astype(np.uint64) + np.uint64(2 * level + 1) * b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        step = (mixed >> np.uint64(29) ^ b.astype(np.uint64)) | np.uint64(1)
        return np.stack([(mixed + np.uint64(i) * step) >> np.uint64(7) for i in range(HASHES)]) % np.uint64(n_bits)


def passes(bits: np.ndarray, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    at = positions(a, b, level, len(bits) * 64)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(0)


def build_filter(keys: DataFrame, level: int, n_keys: int) -> np.ndarray:
    """A Bloom filter of ``keys`` (columns a, b), as 64-bit words; executors set the bits."""
    words = max(1, -(-n_keys * BITS_PER_KEY // 64))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = positions(batch["a"].to_numpy(), batch["b"].to_numpy(), level, words * 64).ravel()
            yield pa.record_batch({"word": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    found = keys.select("a", "b").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(words, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def let_through(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    held = keys.sparkSession.sparkContext.broadcast(bits)
    test = F.pandas_udf(lambda a, b: pd.Series(passes(held.value, a.to_numpy(), b.to_numpy(), level)), "boolean")
    return keys.where(test("a", "b"))


def build_cascade(universe: DataFrame) -> list[np.ndarray]:
    """Filters over ``universe``: columns a, b (hashes of the key) and ``listed``."""
    levels: list[np.ndarray] = []
    held, other = universe.where("listed"), universe.where("not listed")
    while n := held.count():
        if len(levels) == 64:
            raise ValueError("two keys, one of them listed, have equal hashes")
        levels.append(build_filter(held, len(levels), n))
        held, other = let_through(other, levels[-1], len(levels) - 1), held
    return levels


def hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")


def mark_listed(rows: DataFrame, key: str, universe: DataFrame, out: str = "listed") -> DataFrame:
    """Add ``out``: whether ``key`` is listed, exact for every key of ``universe`` (key, listed).

    ``universe`` holds each key of ``rows`` once; an empty list marks
    nothing.  A null key is a key like any other.
    """
    keys = stored(universe.select(*hashes(F.col(key)), F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    shards = -(-keys.where("listed").count() // CASCADE_KEYS) or 1

    def marked(shard: int) -> DataFrame:
        levels = rows.sparkSession.sparkContext.broadcast(build_cascade(keys.where(F.pmod("a", F.lit(shards)) == shard)))

        def listed(a: pd.Series, b: pd.Series) -> pd.Series:
            a, b = a.to_numpy(), b.to_numpy()
            answer, open_ = np.zeros(len(a), bool), np.ones(len(a), bool)
            for level, bits in enumerate(levels.value):
                open_ &= passes(bits, a, b, level)
                answer[open_] = level % 2 == 0
            return pd.Series(answer)

        a, b = hashes(F.col(key))
        return rows.where(F.pmod(a, F.lit(shards)) == shard).withColumn(out, F.pandas_udf(listed, "boolean")(a, b))

    return reduce(DataFrame.unionByName, map(marked, range(shards)))


def judge_urls(pages: DataFrame, rules: dict[str, str], share: float = LISTED_SHARE, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every url.

    ``rules`` maps ``host/path`` to a verdict.  Urls without a rule go by
    their host: a host is blocked as a whole once the rules block more than
    ``share`` of its pages.  Null and malformed urls have an empty host and path
    and are allowed.  Rows that repeat an id are judged each.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("rule").isin([r for r, v in rules.items() if v == "block"]), F.lit(False))
    hosts = rows.groupBy("host").agg((F.count_if(blocked) > share * F.count("*")).alias("listed"))
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow")).when(F.col("listed"), "block").otherwise("allow")
    return mark_listed(rows, "host", hosts).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
