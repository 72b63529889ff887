"""Hard negatives for contrastive training, from an inverted multi-index.

An anchor's positives are its best rows of the same label.  Hard negatives
are rows of other labels that score nearly as high as a positive, but not so
high that they may be positives themselves.

Both halves of the vectors have a codebook.  A pair of half codes is a cell,
and the index lists the rows of each.  How far rows lie from their half
codes bounds what they can score with an anchor, so an anchor visits cells
by the sum of two half-score bounds, highest first.  It stops once every
window of scores that it looks for is certified: no cell left can hold a
better row.  So results are exact.

The rows are dealt to shards, each with its own lists, and every anchor
searches all shards; only the best few rows of each leave it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.common import stored

#: Codes of each half.
CODES = 8
#: Rows that the codebooks are fitted to, and passes over them.
SAMPLE, PASSES = 4096, 8
#: Rows of a shard, and anchors that search it at once.
SHARD_ROWS, BLOCK_ANCHORS = 16384, 16384

Codebooks = tuple[np.ndarray, np.ndarray]


def nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(1) - 2 * points @ codes.T, 1)


def fit_codes(points: np.ndarray) -> np.ndarray:
    """K-means from rows spread over ``points``."""
    codes = points[np.linspace(0, len(points) - 1, min(CODES, len(points))).astype(int)].copy()
    for _ in range(PASSES):
        own = nearest(points, codes)
        for code in range(len(codes)):
            if (own == code).any():
                codes[code] = points[own == code].mean(0)
    return codes


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of places with the sum of their values, highest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    queue = [(-x[0] - y[0], 0, 0)]
    while queue:
        total, i, j = heappop(queue)
        yield -total, int(a[i]), int(b[j])
        if i + 1 < len(x):
            heappush(queue, (-x[i + 1] - y[j], i + 1, j))
        if i == 0 and j + 1 < len(y):
            heappush(queue, (-x[0] - y[j + 1], 0, j + 1))


class MultiIndex:
    """Rows of a shard, listed by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: Codebooks):
        half = codebooks[0].shape[1]
        self.codebooks, self.half = codebooks, half
        parts = (vectors[:, :half], vectors[:, half:])
        own = [nearest(x, codes) for x, codes in zip(parts, codebooks)]
        self.radii = [np.full(len(codes), -np.inf) for codes in codebooks]
        for radii, x, codes, code in zip(self.radii, parts, codebooks, own):
            np.maximum.at(radii, code, np.sqrt(((x - codes[code]) ** 2).sum(1)))
        cell = own[0] * len(codebooks[1]) + own[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.edges = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Most that rows of each half code can add to each anchor's score; slightly more, for rounding."""
        found = []
        for x, codes, radii in zip((anchors[:, : self.half], anchors[:, self.half :]), self.codebooks, self.radii):
            length = np.sqrt((x**2).sum(1))[:, None]
            used = np.isfinite(radii)
            reach = length * np.where(used, radii, 0)
            found.append(np.where(used, x @ codes.T + reach + 1e-9 * length * (reach + np.abs(codes).sum(1)) + 1e-6, -np.inf))
        return found

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int, same: bool) -> list[list[list[tuple[int, int]]]]:
        """For each anchor and window ``low`` to ``high`` the best (-score, id) of ``wanted`` rows of the same or of other labels."""
        first, second = self.bounds(anchors)
        walks = {a: multi_sequence(first[a], second[a]) for a in range(len(anchors))}
        best: list[list[list[tuple[int, int]]]] = [[[] for _ in row] for row in low]
        floor = low.astype(float)
        while walks:
            visitors = defaultdict(list)
            for a in list(walks):
                bound, i, j = next(walks[a], (-np.inf, 0, 0))
                if bound == -np.inf or bound < floor[a].min():
                    del walks[a]
                else:
                    visitors[i * len(self.codebooks[1]) + j].append(a)
            for cell, who in visitors.items():
                rows = slice(self.edges[cell], self.edges[cell + 1])
                scores = anchors[who] @ self.vectors[rows].T
                fits = ((self.labels[rows] == labels[who, None]) == same) & (self.ids[rows] != ids[who, None])
                for window in range(low.shape[1]):
                    found = fits & (scores >= floor[who, window, None]) & (scores <= high[who, window, None])
                    for at in np.flatnonzero(found.any(1)):
                        a, hits = who[at], np.flatnonzero(found[at])
                        hits = hits[np.argsort(-scores[at, hits], kind="stable")[:wanted]]  # equal scores stay in order of ids
                        some = sorted(best[a][window] + list(zip((-scores[at, hits]).astype(np.int64).tolist(), self.ids[rows][hits].tolist())))[:wanted]
                        best[a][window] = some
                        if len(some) == wanted:
                            floor[a, window] = -some[-1][0]
        return best


def usable(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and whole-number vector of rows that have them all."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & ~bad)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_shards(rows: DataFrame, anchors: DataFrame, codebooks: Codebooks, wanted: int, same: bool) -> DataFrame:
    """The best rows of all shards for each window of each of ``anchors``: anchor_id, window, rank, id, score.

    ``anchors`` has id, label, vector and the windows' ``low`` and ``high``.
    """
    width = codebooks[0].shape[1] + codebooks[1].shape[1]
    shards, blocks = -(-rows.count() // SHARD_ROWS) or 1, -(-anchors.count() // BLOCK_ANCHORS) or 1

    def dealt_to(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = rows.withColumn("shard", dealt_to(shards)).withColumn("block", all_of(blocks))
    asking = anchors.withColumn("block", dealt_to(blocks)).withColumn("shard", all_of(shards))
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def searching(table: pa.Table, asking: pa.Table) -> pa.Table:
        if not table.num_rows or not asking.num_rows:
            return schema.empty_table()
        index = MultiIndex(table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], width), codebooks)
        ids = asking["id"].to_numpy()
        low, high = (np.array(asking[c].to_pylist(), float).reshape(len(ids), -1) for c in ("low", "high"))
        found = index.search(ids, asking["label"].to_numpy(), matrix(asking["vector"], width), low, high, wanted, same)
        hits = [(anchor, window, row, -score) for anchor, windows in zip(ids.tolist(), found) for window, best in enumerate(windows) for score, row in best]
        return pa.table(list(zip(*hits)) or [[]] * 4, schema=schema)

    found = dealt.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(searching, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for every pair of an anchor and one of its positives.

    Anchors are the rows whose id is divisible by ``every``.  A score is the
    inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down; it is exact below 2^53.  Higher scores come
    first, equal ones by the smaller id.  An anchor's positives are its
    first rows of the same label; a positive's negatives are the anchor's
    first rows of other labels with at least ``low_percent`` and at most
    ``high_percent`` of the positive's score.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; no row for a positive without negatives.

    Rows take no part if id, label, vector or a component is null or a
    component is not finite.  Shorter vectors count as if they ended in
    zeros.  Of rows that repeat an id one stays, that with the smallest
    label and vector.
    """
    rows = usable(vectors, scale, id_col, vector_col, label_col).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stored(rows.select("id", "row.*"), "vectors")
    width = max(2, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    points = matrix(sample["vector"], width) if sample.num_rows else np.zeros((1, width))
    codebooks = fit_codes(points[:, : width // 2]), fit_codes(points[:, width // 2 :])

    anchors = rows.where(F.col("id") % every == 0)
    everything = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    best = search_shards(rows, everything, codebooks, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")
    best = stored(best, "positives")

    def limits(percent: int, rounded) -> Column:
        return F.transform("scores", lambda s: rounded(s["positive_score"] * percent / F.lit(100)).cast("double"))

    windows = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("scores"))
    filled = F.concat("scores", F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(None).cast("long").alias("positive_score")), F.lit(positives) - F.size("scores")))
    windows = windows.withColumn("scores", filled).select(F.col("anchor_id").alias("id"), limits(low_percent, F.ceil).alias("low"), limits(high_percent, F.floor).alias("high"))
    found = search_shards(rows, stored(anchors.join(windows, "id"), "windows"), codebooks, negatives, False)
    pairs = found.select("anchor_id", (F.col("window") + 1).alias("place"), F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = pairs.join(best.withColumnRenamed("rank", "place"), ["anchor_id", "place"])
    return pairs.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
