"""Joining similar sets of hashes to classes, without listing all pairs of a large group.

A group's sets are connected by the pairs that a cheap test allows, no more
than it takes to span them.  The hashes decide about those pairs.  Where
that leaves a group in several classes, its other pairs are decided too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import stored
from forumlake.llm.hashing import U64

#: Groups that the pairs of one set are dealt to.
DEALT = 256


def connect(classes: np.ndarray, blocks: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray], decide: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Pairs that join different ``classes`` (changed to the joined ones), no more than it takes.

    Pairs are those that ``near`` allows and, if given, ``decide`` confirms;
    with two blocks, only pairs between them.
    """
    pairs, two = [], len(blocks) > 0 and blocks.min() != blocks.max()
    for i in range(len(classes)):
        others = np.flatnonzero(classes != classes[i])
        others = others[(blocks[others] > blocks[i]) if two else (others > i)]
        for j in others[near(i, others)] if len(others) else ():
            if classes[j] != classes[i] and (decide is None or decide(i, j)):
                pairs.append((i, int(j)))
                classes[classes == classes[j]] = classes[i]
    return pairs


def similar(a: np.ndarray, b: np.ndarray, percent: float) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def parity_sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """One of ``bits`` parities (a power of two) flips for each hash; as 64-bit words."""
    odd = np.bincount((hashes & U64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(U64)


def sketches_allow(sizes: np.ndarray, sketches: np.ndarray, percent: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Rules out pairs whose sizes or sketches differ too much: sets differ in at least as many hashes as their sketches in bits."""

    def near(i: int, others: np.ndarray) -> np.ndarray:
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        fits = np.flatnonzero(100 * least >= percent * most)
        apart = np.bitwise_count(sketches[others[fits]] ^ sketches[i]).sum(1, dtype=np.int64)
        return fits[(100 + percent) * apart <= (100 - percent) * (least + most)[fits]]

    return near


def decided(pairs: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose ``sets`` (node, hashes) are similar.  Pairs that share their ``dst`` are dealt to several groups."""

    def deciding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similar(*(np.frombuffer(x.as_buffer(), U64) for x in two), percent) for two in zip(batch["one"], batch["other"])]
            yield batch.select(["src", "dst"]).filter(pa.array(near, pa.bool_()))

    dealt = pairs.withColumn("deal", F.pmod(F.xxhash64("src"), F.lit(DEALT)))
    others = dealt.select("dst", "deal").distinct().join(sets.toDF("dst", "other"), "dst")
    both = dealt.join(sets.toDF("src", "one"), "src").join(others, ["dst", "deal"])
    return both.select("src", "dst", "one", "other").mapInArrow(deciding, "src long, dst long")


def links_left(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Links (src, dst) between different ``classes`` (node, component) of one group of ``members`` (group, node)."""
    members = stored(members.join(classes, "node", "left").select("group", "node", F.coalesce("component", "node").alias("class")), "group-members")
    several = members.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("group")

    def linking(table: pa.Table) -> pa.Table:
        ids, own = table["node"].to_numpy(), [np.frombuffer(x.as_buffer(), U64) for x in table["hashes"]]
        sizes = np.array([len(x) for x in own])
        bits = max(64, 8 << int(sizes.max()).bit_length())
        near = sketches_allow(sizes, np.stack([parity_sketch(x, bits) for x in own]), percent)
        pairs = connect(table["class"].to_numpy().copy(), np.zeros(len(ids)), near, lambda i, j: similar(own[i], own[j], percent))
        at = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"src": ids[at[:, 0]], "dst": ids[at[:, 1]]})

    rows = members.join(several, "group", "left_semi").join(sets, "node")
    return rows.groupBy("group").applyInArrow(linking, "src long, dst long").distinct()
