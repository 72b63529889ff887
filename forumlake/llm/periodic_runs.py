"""Stretches of words that repeat themselves: runs, found on a grammar.

Re-Pair compresses a text's words: it replaces the most frequent pair of
neighbours by a new symbol until no pair occurs twice.  The rest is halved
into a balanced tree, so that every symbol stands for two others.  A run
lies whole in some symbol and crosses the boundary between its two parts.
So each symbol's boundary is searched once, however often the symbol occurs,
and what is found there holds at all its places.  Runs cut off by a symbol's
ends lie within those of larger symbols and are merged into them.

Words that take part in no repeat of at least half a run's length are left
out beforehand, which leaves nothing of most texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import WORD
from forumlake.llm.hashing import GOLDEN, Powers, U64, mixed

WORDS = re.compile(WORD)
#: Words of the shortest run.
MIN_LENGTH = 12
#: Boundary and period pairs that are searched at once.
CHUNK = 1 << 20

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def repeating_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(start, end) of stretches covered by ``width`` words that occur again within them."""
    found, open_ = [], [(0, len(words))]
    while open_:
        start, end = open_.pop()
        n = end - start - width + 1
        if n < 2:
            continue
        windows = np.zeros(n, U64)
        for i in range(width):
            windows = windows * GOLDEN + words[start + i : start + i + n]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        change = np.zeros(end - start + 1, np.int64)
        change[:n] += times[which] > 1
        change[width:] -= times[which] > 1
        edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change)[:-1] > 0, False]))
        parts = [(start + int(a), start + int(b)) for a, b in edges.reshape(-1, 2)]
        (found if parts == [(start, end)] else open_).extend(parts)
    return found


def compress(words: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Re-Pair: the remaining symbols, and the pair that each new symbol stands for.

    Words are numbered from 0; the first new symbol follows the greatest.
    """
    n, first_new, pairs = len(words), max(words) + 1, []
    symbol = words + [-1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(n - 1):
        places[symbol[i], symbol[i + 1]].append(i)
    queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    while queue:
        expected, pair = heappop(queue)
        at, taken = [], -1
        for i in places.pop(pair, ()):
            if symbol[i] == pair[0] and symbol[after[i]] == pair[1] and i != taken:
                at.append(i)
                taken = after[i]
        if len(at) < 2:
            continue
        if len(at) < -expected:  # some places are gone since
            places[pair] = at
            heappush(queue, (-len(at), pair))
            continue
        new, touched = first_new + len(pairs), set()
        pairs.append(pair)
        for i in at:
            gone = after[i]
            left, right = before[i], after[gone]
            symbol[i], symbol[gone], after[i], before[right] = new, -2, right, i
            if left >= 0:
                places[symbol[left], new].append(left)
                touched.add((symbol[left], new))
            if right < n:
                places[new, symbol[right]].append(i)
                touched.add((new, symbol[right]))
        for pair in touched:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), pair))
    rest, i = [], 0
    while i < n:
        rest.append(symbol[i])
        i = after[i]
    return rest, pairs


def grammar(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Lengths of the left and right part of every symbol that stands for two, and all places of each."""
    names = np.unique(words, return_inverse=True)[1]
    rest, pairs = compress(names.tolist())
    first_new = int(names.max()) + 1
    while len(rest) > 1:
        halves = [(a, b) for a, b in zip(rest[::2], rest[1::2])]
        rest = list(range(first_new + len(pairs), first_new + len(pairs) + len(halves))) + rest[2 * len(halves) :]
        pairs += halves
    length = [1] * first_new
    for a, b in pairs:
        length.append(length[a] + length[b])
    places: list[list[np.ndarray]] = [[] for _ in length]
    places[rest[0]].append(np.zeros(1, np.int64))
    for new in range(len(pairs) - 1, -1, -1):
        at = np.concatenate(places[first_new + new])
        places[first_new + new] = [at]
        for part, shift in zip(pairs[new], (0, length[pairs[new][0]])):
            if length[part] > 1:
                places[part].append(at + shift)
    left, right = (np.array([length[p[k]] for p in pairs], np.int64) for k in (0, 1))
    return left, right, [at[0] for at in places[first_new:]]


class Alike:
    """How far equal words go on from two places, by hashes of stretches."""

    def __init__(self, words: np.ndarray):
        up, self.down = Powers.to(len(words) + 1)
        self.sums = np.r_[U64(0), np.cumsum(mixed(words) * up[: len(words)], dtype=U64)]

    def stretch(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """Greatest number up to ``limit`` of equal words from ``a`` and ``b`` on, or before them."""
        known = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            more = known + (1 << bit)
            fits = np.flatnonzero(more <= limit)
            shift, length = (more[fits] if back else 0), more[fits]
            known[fits] += (self.stretch(a[fits] - shift, length) == self.stretch(b[fits] - shift, length)) << bit
        return known


def crossing(words: np.ndarray, alike: Alike, start: np.ndarray, middle: np.ndarray, end: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Runs within [start, end) over each ``middle``: which, start, end and smallest period.

    Equal words one period apart form a stretch at least a period long, so
    it holds the last word before the middle or the one a period before it.
    """
    periods = (end - start) // 2
    which = np.repeat(np.arange(len(start)), periods)
    period = np.arange(len(which)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    found = []
    for at in (middle[which] - 1, middle[which] - period):
        inside = np.flatnonzero((at >= start[which]) & (at + period < end[which]))
        inside = inside[words[at[inside]] == words[at[inside] + period[inside]]]
        a, q, w = at[inside], period[inside], which[inside]
        low = a - alike.reach(a, a + q, a - start[w], True)
        high = a + q + alike.reach(a, a + q, end[w] - a - q, False)
        long = high - low >= np.maximum(min_length, 2 * q)
        found.append((w[long], low[long], high[long], q[long]))
    w, low, high, q = (np.concatenate(x) for x in zip(*found))
    return smallest_period(w, low, high, q)


def smallest_period(which: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once: multiples of a period span the same words."""
    order = np.lexsort((period, end, start, which))
    which, start, end, period = (x[order] for x in (which, start, end, period))
    new = np.r_[True, (np.diff(which) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)][: len(which)]
    return which[new], start[new], end[new], period[new]


def stretch_runs(words: np.ndarray, min_length: int) -> Runs:
    """Start, end and period of the runs of a stretch."""
    left, right, places = grammar(words)
    alike, found = Alike(words), []
    first = np.array([at[0] for at in places])
    size = left + right
    large = np.flatnonzero(size >= min_length)
    for some in np.split(large, np.flatnonzero(np.diff(np.cumsum(size[large]) // CHUNK)) + 1):
        begin = first[some]
        which, low, high, period = crossing(words, alike, begin, begin + left[some], begin + size[some], min_length)
        times = np.array([len(places[i]) for i in some[which]], np.int64)
        at = np.concatenate([places[i] for i in some[which]] or [first[:0]]) - np.repeat(begin[which], times)
        found.append((np.repeat(low, times) + at, np.repeat(high, times) + at, np.repeat(period, times)))
    start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = np.maximum.accumulate(end + period * (len(words) + 1)) - period * (len(words) + 1)
    whole = np.r_[True, (np.diff(period) != 0) | (end[1:] > reached[:-1])][: len(start)]
    return smallest_period(np.zeros(int(whole.sum()), np.int64), start[whole], end[whole], period[whole])[1:]


def word_runs(words: list[str], min_length: int = MIN_LENGTH) -> Runs:
    """Start, end and period of a text's runs, by start, then period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(U64)
    with np.errstate(over="ignore"):
        parts = repeating_stretches(hashes, (min_length + 1) // 2)
        found = [(a, stretch_runs(hashes[a:b], min_length)) for a, b in parts]
    none = np.zeros(0, np.int64)
    start, end, period = (np.concatenate(x) for x in zip((none, none, none), *[(s + a, e + a, q) for a, (s, e, q) in found]))
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def repeated_words(n: int, runs: Runs) -> np.ndarray:
    """Whether each of ``n`` words only repeats an earlier one of its run."""
    start, end, period = runs
    change = np.bincount(start + period, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    A run is a stretch of at least ``min_length`` words that repeats its
    first ``period`` words, the fewest that will do, at least once in full,
    and that no neighbouring word continues.  Returns for every row of
    ``docs``: ``doc_id``, ``runs`` (start, length and period in words, by
    start, then period) and ``collapsed``, the words that remain when each
    run keeps only its first period, joined by one space.  A null or empty
    text has no runs and collapses to an empty one.  Rows that repeat an id
    are searched each.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def searching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = WORDS.findall(text.as_py() or "")
                start, end, period = found = word_runs(words, min_length)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in zip(start.tolist(), (end - start).tolist(), period.tolist())])
                if len(start):
                    words = [w for w, again in zip(words, repeated_words(len(words), found).tolist()) if not again]
                collapsed.append(" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(runs, pa.list_(run)), "collapsed": pa.array(collapsed, pa.string())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(searching, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
