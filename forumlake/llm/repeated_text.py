"""Removing passages that repeat earlier text, with a distributed suffix sort.

A string of LENGTH bytes counts as repeated if it also starts earlier: in a
document with a smaller id, or further up in the same one.  All bytes of
repeated strings are found, exactly, in four steps:

1. Each string has an anchor, the place within it whose CORE bytes have the
   least hash.  Equal strings have equal anchors, so only suffixes that
   start at anchors need sorting, one in thirty or so.
2. Anchors whose core occurs once in the corpus drop out.  Only short
   hashes travel for that.
3. Each task sorts its remaining suffixes and sends them, cut into ranges,
   as front-coded runs: each suffix without the prefix it shares with the
   one before.  The order is by a hash of the core and then by bytes, which
   makes ranges even without sampling.  Of equal suffixes in a run only the
   earliest travels; the others are known to repeat it.
4. A loser tree merges the runs of a range.  It keeps the prefix lengths
   that suffixes share with the last one out and never compares those bytes
   again.  Within a group of equal cores, repeated strings are those that an
   earlier suffix of the group has as well.

A core with very many places, such as a licence line, would fill one range.
Its strings go another way: each task keeps the earliest place of every string
around such cores, and only those meet, dealt by the hash of the string.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import partitions, stored, text_version
from forumlake.llm.hashing import GOLDEN, U64, mixed, substring_hashes

LENGTH, CORE = 100, 32
#: Places within a string where its anchor can be.
PLACES = LENGTH - CORE + 1
BEFORE = PLACES - 1
#: Bytes of hash, suffix and reversed text before it.
TAG = 4
KEY = TAG + LENGTH + BEFORE
#: Texts are searched for anchors together up to this size.
CHUNK = 1 << 20
#: Bytes that UTF-8 never has stand for what lies beyond a text.
AFTER_END, BEFORE_START = 0xFF, 0xFE

#: A core with more places than this is frequent; at most so many, the most frequent ones, are told apart.
FREQUENT_PLACES, FREQUENT_CORES = 5000, 1_000_000

REF = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("at", "<i4")])
STRING = np.dtype([("first_half", "<u8"), ("second_half", "<u8"), ("doc_id", "<i8"), ("version", "<i8"), ("at", "<i4")])
SPANS = "doc_id long, text_version long, start int, end int"


def core_tags(cores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(cores + GOLDEN)


def core_names(tags: np.ndarray, buckets: int) -> np.ndarray:
    """What a bucket knows of its cores: its number and half of their hash."""
    return (tags % U64(buckets) << U64(32) | tags >> U64(32)).astype(np.int64)


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text's place in the list, byte, hash of the core) of every anchor."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    if len(data) < LENGTH:
        return np.empty(0, int), np.empty(0, int), np.empty(0, U64)
    at = np.arange(len(data) - CORE + 1)
    with np.errstate(over="ignore"):
        cores = substring_hashes(data, at, at + CORE)
    low = U64((1 << len(data).bit_length()) - 1)
    least = (cores & ~low) | at.astype(U64)  # of equal hashes the first place wins
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < PLACES:
        least = np.minimum(least[: width - PLACES], least[PLACES - width :])
    whole = np.zeros(len(data) + 1, np.int32)  # strings that lie within one text
    long = sizes >= LENGTH
    np.add.at(whole, (ends - sizes)[long], 1)
    np.add.at(whole, ends[long] - LENGTH + 1, -1)
    found = np.unique((least[np.cumsum(whole)[: len(least)] > 0] & low).astype(np.int64))
    text = np.searchsorted(ends, found, "right")
    return text, found - (ends - sizes)[text], cores[found]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    ids, versions, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, version, text in zip(batch["doc_id"], batch["text_version"], batch["text"]):
            ids.append(doc_id.as_py())
            versions.append(version.as_py())
            texts.append(text.as_buffer().to_pybytes())
            size += len(texts[-1])
            if size >= CHUNK:
                yield ids, versions, texts
                ids, versions, texts, size = [], [], [], 0
    if texts:
        yield ids, versions, texts


def repeated_anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """``places`` (packed bytes) of documents' anchors whose core occurs again somewhere.

    Places can repeat.  Rows without places tell the frequent cores: ``core`` and ``n``.
    A core that a chunk of texts has several times is known to repeat, so one
    of its places meets those of other chunks for all.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = -1 - TaskContext.get().partitionId()
        for ids, versions, texts in chunks(batches):
            text, at, cores = find_anchors(texts)
            tags = core_tags(cores)
            _, first, of_tag, counts = np.unique(tags, return_index=True, return_inverse=True, return_counts=True)
            first, times = np.sort(first), counts[of_tag]
            bucket = (tags[first] % U64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            dealt = [(b, first[order[cuts[b] : cuts[b + 1]]]) for b in np.flatnonzero(np.diff(cuts)).tolist()]
            dealt += [(own, again)] if len(again := np.flatnonzero(times > 1)) else []
            packs = []
            for _, here in dealt:
                docs, of = np.unique(text[here], return_inverse=True)
                names = np.array([(ids[d], versions[d]) for d in docs.tolist()], "<i8")
                parts = (names, (tags[here] >> U64(32)).astype("<u4"), of.astype("<u4"), at[here].astype("<i4"), times[here].astype("<u4"))
                packs.append(struct.pack("<II", len(docs), len(here)) + b"".join(p.tobytes() for p in parts))
            yield pa.record_batch({"bucket": pa.array([b for b, _ in dealt], pa.int32()), "pack": pa.array(packs, pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        names, columns, known = [], [], 0
        for pack in table["pack"].to_pylist():
            n_docs, n = struct.unpack_from("<II", pack)
            names.append(np.frombuffer(pack, "<i8", 2 * n_docs, 8).reshape(-1, 2))
            column = np.frombuffer(pack, "<u4", 4 * n, 8 + 16 * n_docs).reshape(4, n).astype(np.int64)
            column[1] += known
            columns.append(column)
            known += n_docs
        names, (tags, docs, places, times) = np.concatenate(names), np.concatenate(columns, 1)
        bucket, frequent, sums = table["bucket"][0].as_py(), np.empty(0, int), np.empty(0, int)
        if bucket >= 0:
            order = np.argsort(tags, kind="stable")
            starts = np.flatnonzero(np.r_[True, tags[order[1:]] != tags[order[:-1]]])
            sums = np.add.reduceat(times[order], starts)
            frequent = (bucket << 32 | tags[order[starts]])[sums > FREQUENT_PLACES]
            sums = sums[sums > FREQUENT_PLACES]
            again = np.sort(order[np.repeat(np.diff(np.r_[starts, len(order)]) > 1, np.diff(np.r_[starts, len(order)]))])
            docs, places = docs[again], places[again]
        cuts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.empty(0, int)
        found = names[docs[cuts]].reshape(-1, 2)
        packed = [p.astype("<i4").tobytes() for p in np.split(places, cuts[1:])] if len(cuts) else []
        anchors = pa.table({"doc_id": found[:, 0], "text_version": found[:, 1], "places": pa.array(packed, pa.binary())})
        return pa.concat_tables([anchors, pa.table({"core": frequent, "n": sums})], promote_options="default")

    packs = rows.mapInArrow(deal, "bucket int, pack binary")
    return packs.groupBy("bucket").applyInArrow(meet, "doc_id long, text_version long, places binary, core long, n long")


def strings_around(text: bytes, places: np.ndarray, doc_id: int, version: int) -> np.ndarray:
    """All strings of a text that hold one of the places' cores."""
    starts = np.unique(places[:, None] - np.arange(PLACES))
    starts = starts[(starts >= 0) & (starts <= len(text) - LENGTH)]
    found = np.empty(len(starts), STRING)
    data, middle = np.frombuffer(text, np.uint8), starts + LENGTH // 2
    with np.errstate(over="ignore"):
        found["first_half"], found["second_half"] = substring_hashes(data, starts, middle), substring_hashes(data, middle, starts + LENGTH)
    found["doc_id"], found["version"], found["at"] = doc_id, version, starts
    return found


def earliest_and_later(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest place of each string, and the spans (document, version, start, end) that the others cover."""
    strings = strings[np.lexsort([strings[c] for c in ("at", "version", "doc_id", "second_half", "first_half")])]
    later = np.zeros(len(strings), bool)
    later[1:] = (strings["first_half"][1:] == strings["first_half"][:-1]) & (strings["second_half"][1:] == strings["second_half"][:-1])
    old = np.stack([strings[c][later].astype(np.int64) for c in ("doc_id", "version", "at")], 1)
    old = old[np.lexsort(old.T[::-1])]
    apart = (old[1:, :2] != old[:-1, :2]).any(1) | (old[1:, 2] - old[:-1, 2] > LENGTH)
    starts, ends = (np.r_[True, apart], np.r_[apart, True]) if len(old) else (np.empty(0, bool),) * 2
    return strings[~later], np.column_stack((old[starts], old[ends, 2] + LENGTH))


def suffix_keys(text: bytes, places: np.ndarray) -> np.ndarray:
    """A row per place: tag of the core, the suffix, and the text before it backwards."""
    padded = np.concatenate((np.full(BEFORE, BEFORE_START, np.uint8), np.frombuffer(text, np.uint8), np.full(LENGTH, AFTER_END, np.uint8)))
    keys = np.empty((len(places), KEY), np.uint8)
    at = places[:, None] + BEFORE
    keys[:, TAG : TAG + LENGTH] = padded[at + np.arange(LENGTH)]
    keys[:, TAG + LENGTH :] = padded[at - 1 - np.arange(BEFORE)]
    core = np.ascontiguousarray(keys[:, TAG : TAG + CORE]).view("<u8").reshape(len(places), CORE // 8)
    with np.errstate(over="ignore"):
        tag = np.zeros(len(places), U64)
        for column in core.T:
            tag = mixed((tag ^ column) * GOLDEN)
    keys[:, :TAG] = (tag >> U64(32)).astype(">u4").view(np.uint8).reshape(-1, TAG)
    return keys


def shared_with_last(keys: np.ndarray) -> np.ndarray:
    """How many bytes each key shares with the one before it."""
    if len(keys) < 2:
        return np.zeros(len(keys), np.uint8)
    differs = keys[1:] != keys[:-1]
    return np.r_[0, np.where(differs.any(1), differs.argmax(1), KEY)].astype(np.uint8)


def room(key: bytes) -> tuple[int, int]:
    """Bytes of text before and from an anchor on that the key holds."""
    suffix, before = key[TAG : TAG + LENGTH], key[TAG + LENGTH :]
    return (before.find(BEFORE_START) if before[-1] == BEFORE_START else BEFORE), (suffix.find(AFTER_END) if suffix[-1] == AFTER_END else LENGTH)


def pack_run(keys: np.ndarray, shared: np.ndarray, refs: np.ndarray) -> bytes:
    """A sorted run, front-coded."""
    rest = keys[np.arange(KEY) >= shared[:, None]]
    return struct.pack("<I", len(keys)) + shared.tobytes() + refs.tobytes() + rest.tobytes()


def unpack_run(run: bytes) -> Iterator[tuple[int, bytes, tuple[int, int, int]]]:
    """(bytes shared with the last key, key, reference) in order."""
    (n,) = struct.unpack_from("<I", run)
    refs = np.frombuffer(run, REF, n, 4 + n).tolist()
    at, key = 4 + n + n * REF.itemsize, b""
    for shared, ref in zip(run[4 : 4 + n], refs):
        end = at + KEY - shared
        key, at = key[:shared] + run[at:end], end
        yield shared, key, ref


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs with a loser tree; each key comes with the bytes it shares with the one before.

    A contender is (shared, run): of two that share different lengths with
    the last key out, the one that shares more is smaller.  Only equal
    lengths need a comparison, from there on; it gives the loser's new one.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list = [next(r, None) for r in runs] + [None] * (size - len(runs))
    losers: list = [None] * size

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        if heads[b[1]] is None or heads[a[1]] is None:
            return (a, b) if heads[b[1]] is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        known = a[0]
        x, y = int.from_bytes(heads[a[1]][1][known:]), int.from_bytes(heads[b[1]][1][known:])
        shared = KEY - ((x ^ y).bit_length() + 7) // 8
        return (a, (shared, b[1])) if x <= y else (b, (shared, a[1]))

    level = [(0, i) for i in range(size)]
    while len(level) > 1:
        half = len(level) // 2
        for i in range(half):
            level[i], losers[half + i] = play(level[2 * i], level[2 * i + 1])
        level = level[:half]
    winner = level[0]
    while (head := heads[winner[1]]) is not None:
        yield winner[0], head[1], head[2]
        run = winner[1]
        heads[run] = next(runs[run], None)
        winner, node = (heads[run][0] if heads[run] else 0, run), (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeats_in_group(firsts: list[tuple[tuple, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """Spans of strings that start earlier too; ``firsts``: earliest reference of each different key of the group.

    Strings count by where they start, as neighbouring anchors see the same ones.
    """
    earliest: dict[int, tuple[int, int, int]] = {}
    found = []
    for (doc_id, version, at), key in firsts:
        before, after = room(key)
        text = key[TAG + LENGTH : TAG + LENGTH + before][::-1] + key[TAG : TAG + after]
        strings = [hash(text[i : i + LENGTH]) for i in range(min(before, len(text) - LENGTH) + 1)]
        found.append((doc_id, version, at - before, strings))
        for start, string in enumerate(strings, at - before):
            here = (doc_id, version, start)
            if earliest.setdefault(string, here) > here:
                earliest[string] = here
    for doc_id, version, first, strings in found:
        old = [start for start, string in enumerate(strings, first) if earliest[string] < (doc_id, version, start)]
        if old:
            yield doc_id, version, old[0], old[-1] + LENGTH


def repeats_in_range(merged: Iterator[tuple[int, bytes, tuple]]) -> Iterator[tuple[int, int, int, int]]:
    firsts: list[tuple[tuple, bytes]] = []
    for shared, key, ref in merged:
        if shared == KEY:  # the same text around: all but the earliest are repeats as a whole
            first = firsts[-1][0]
            later, firsts[-1] = max(ref, first), (min(ref, first), key)
            before, after = room(key)
            if before + after >= LENGTH:
                yield later[0], later[1], later[2] - before, later[2] + after
            continue
        if shared < TAG + CORE:
            if len(firsts) > 1:
                yield from repeats_in_group(firsts)
            firsts = []
        firsts.append((ref, key))
    if len(firsts) > 1:
        yield from repeats_in_group(firsts)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` (start, end in UTF-8 bytes, merged and sorted) to remove from each document that has any.

    Documents are told apart by ``doc_id`` and ``text_version`` and ordered
    by both, null ids first; rows that repeat both are one document.  Null
    and short texts have no spans.
    """
    lowest = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(lowest.alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)
    ranges = partitions(docs.sparkSession)
    key = ["doc_id", "text_version"]
    anchors = stored(repeated_anchors(rows, ranges), "anchors")
    places = anchors.where("places is not null").groupBy(*key).agg(F.collect_list("places").alias("places"))
    cores = anchors.where("core is not null").orderBy(F.desc("n"), "core").limit(FREQUENT_CORES).select("core").toPandas()
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(cores["core"].to_numpy(np.int64)))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, refs, strings = [np.empty((0, KEY), np.uint8)], [np.empty(0, REF)], [np.empty(0, STRING)]
        for batch in batches:
            for doc_id, version, text, packed in zip(*(batch[c] for c in ("doc_id", "text_version", "text", "places"))):
                text = text.as_buffer().to_pybytes()
                at = np.unique(np.frombuffer(b"".join(packed.as_py()), "<i4"))
                if len(frequent.value):
                    names = core_names(core_tags(substring_hashes(np.frombuffer(text, np.uint8), at, at + CORE)), ranges)
                    often = np.isin(names, frequent.value)
                    if often.any():
                        strings.append(strings_around(text, at[often], doc_id.as_py(), version.as_py()))
                        at = at[~often]
                keys.append(suffix_keys(text, at))
                of = np.empty(len(at), REF)
                of["doc_id"], of["version"], of["at"] = doc_id.as_py(), version.as_py(), at
                refs.append(of)
        keys, refs = np.concatenate(keys), np.concatenate(refs)
        by_place = np.lexsort((refs["at"], refs["version"], refs["doc_id"]))
        order = by_place[np.argsort(np.ascontiguousarray(keys[by_place]).view(f"V{KEY}").ravel().view(f"S{KEY}"), kind="stable")]
        keys, refs = keys[order], refs[order]
        again = shared_with_last(keys) == KEY
        spans = [(r[0], r[1], r[2] - b, r[2] + a) for k, r in zip(keys[again], refs[again].tolist()) for b, a in [room(k.tobytes())] if a + b >= LENGTH]
        strings, covered = earliest_and_later(np.concatenate(strings))
        spans = np.array(spans, "<i8").tobytes() + covered.astype("<i8").tobytes()
        yield pa.record_batch({"range": pa.array([-1 - TaskContext.get().partitionId()], pa.int32()), "run": pa.array([spans], pa.binary())})
        of = (strings["first_half"] % U64(ranges)).astype(np.int64)
        for r in np.unique(of).tolist():
            yield pa.record_batch({"range": pa.array([ranges + r], pa.int32()), "run": pa.array([strings[of == r].tobytes()], pa.binary())})
        keys, refs = keys[~again], refs[~again]
        tags = np.ascontiguousarray(keys[:, :TAG]).view(">u4").ravel().astype(np.int64)
        cuts = np.searchsorted(tags * ranges >> 32, np.arange(ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)).tolist():
            some = keys[cuts[r] : cuts[r + 1]]
            run = pack_run(some, shared_with_last(some), refs[cuts[r] : cuts[r + 1]])
            yield pa.record_batch({"range": pa.array([r], pa.int32()), "run": pa.array([run], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        runs = table["run"].to_pylist()
        if table["range"][0].as_py() < 0:
            found = np.concatenate([np.frombuffer(r, "<i8").reshape(-1, 4) for r in runs])
        elif table["range"][0].as_py() >= ranges:
            _, found = earliest_and_later(np.concatenate([np.frombuffer(r, STRING) for r in runs]))
        else:
            found = np.array(list(repeats_in_range(merge_runs([unpack_run(r) for r in runs]))), np.int64).reshape(-1, 4)
        return pa.table({"doc_id": found[:, 0], "text_version": found[:, 1], "start": found[:, 2].astype(np.int32), "end": found[:, 3].astype(np.int32)})

    runs = rows.join(places.hint("shuffle_hash"), key).select(*key, "text", "places").mapInArrow(sort_runs, "range int, run binary")
    spans = runs.groupBy("range").applyInArrow(merge, SPANS)
    joined = F.expr(
        """aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start:int,end:int>>),
            (a, s) -> if(size(a) > 0 and s.start <= element_at(a, -1).end,
                concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', greatest(s.end, element_at(a, -1).end)))),
                concat(a, array(s))))"""
    )
    return spans.groupBy(*key).agg(joined.alias("spans")).withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every row of ``docs``: ``doc_id``, ``kept`` (bytes), ``n_bytes`` and the removed ``spans``.

    Cuts may fall within a character, so the rest is bytes and not text.
    """
    found = stored(repeated_spans(docs, id_col, text_col), "repeats").select(F.col("doc_id").alias("id"), F.col("text_version").alias("version"), "spans")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    joined = rows.join(found.hint("shuffle_hash"), rows.doc_id.eqNullSafe(found.id) & (rows.text_version == found.version), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, parts, at = text.as_buffer().to_pybytes(), [], 0
                for s in spans.as_py():
                    parts.append(text[at : s["start"]])
                    at = s["end"]
                kept.append(b"".join((*parts, text[at:])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), batch["n_bytes"], batch["spans"]], ["doc_id", "kept", "n_bytes", "spans"])

    whole = joined.where("spans is null").select("doc_id", F.col("text").alias("kept"), F.octet_length("text").alias("n_bytes"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    some = joined.where("spans is not null").select("doc_id", "text", F.octet_length("text").alias("n_bytes"), "spans")
    return whole.unionByName(some.mapInArrow(cut, "doc_id long, kept binary, n_bytes int, spans array<struct<start:int,end:int>>"))
