"""Near-duplicate documents from DartMinHash signatures.

A text's elements are its five-word shingles, weighted by how often they
occur.  Each unit of an element's weight is a region at which hashed darts
are thrown: a Poisson process over ranks that depends on the element alone.
A text keeps the darts below a rank that suits its size, and of each
coordinate the earliest.  Texts agree on a coordinate with a probability
equal to their weighted Jaccard similarity (after Christiani, "DartMinHash:
Fast Sketching for Weighted Sets", 2020).

Exact copies are merged first.  Texts that agree on a band of coordinates
are first compared with the smallest id of their bucket; larger buckets are
also cut by longer bands, each part with a smallest id of its own.  Where a
bucket's texts are then still in several classes, those of different classes
are compared with each other, which yields no more pairs than span them
(:mod:`forumlake.llm.links`).  Where the signatures leave open whether two
texts are similar enough, their shingles decide.  Classes are the connected
components of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.common import small_side, stored, text_version, without
from forumlake.llm.hashing import GOLDEN, MIX_2, U64, mixed, substring_hashes
from forumlake.llm.links import connect, decided, links_left
from forumlake.operators.graph import connected_components
from forumlake.operators.skew import attach_groups

SHINGLE = 5
SIMILARITY = 0.8
#: Coordinates: the standard error of a similarity of 0.8 is 0.018.
COORDINATES = 512
#: Estimates this close to the wanted similarity, 4.5 standard errors, are settled by the shingles.
MARGIN = 0.08
#: Texts of a bucket that one task compares with as many others.
BLOCK = 512
#: Two texts with similarity 0.8 share no band of BAND coordinates with probability 5e-5.
BANDS, BAND = 25, 5
#: Coordinates added to a band to cut its bucket.
FINER = 6

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

#: The coordinates of each band, and of each longer band, which takes the rest from beyond all bands.
COARSE_AT = np.arange(BANDS * BAND).reshape(BANDS, BAND)
FINE_AT = np.c_[COARSE_AT, BANDS * BAND + np.arange(BANDS * FINER).reshape(BANDS, FINER)]


def word_hashes(text: str) -> np.ndarray:
    """A hash per word."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    space = np.r_[True, SPACES[data], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return substring_hashes(data, starts, ends)


def unit_elements(text: str) -> np.ndarray:
    """A hash for each unit of weight: the n-th occurrence of a shingle is the same element in every text."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    shingles = np.zeros(len(words) - width + 1, U64)
    for i in range(width):
        shingles = shingles * GOLDEN + words[i : i + len(shingles)]
    shingles = np.sort(mixed(shingles))
    new = np.r_[True, shingles[1:] != shingles[:-1]]
    place = np.arange(len(shingles))
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(shingles + nth.astype(U64) * GOLDEN)


def signature(elements: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate."""
    wanted = COORDINATES * (np.log(COORDINATES) + 2)
    limit = wanted / len(elements)
    while True:
        seeds, reached, found, step = elements, np.zeros(len(elements)), [], 0
        width = int(limit) + 2
        while len(seeds):
            darts = mixed(seeds[:, None] + (np.arange(step, step + width, dtype=U64) + U64(1)) * MIX_2)
            ranks = reached[:, None] + np.cumsum(-np.log1p(-((darts >> U64(11)) * 2.0**-53)), 1)
            inside = ranks <= limit
            found.append((darts[inside], ranks[inside]))
            more = inside[:, -1]
            seeds, reached, step = seeds[more], ranks[more, -1], step + width
        darts, ranks = (np.concatenate(x) for x in zip(*found))
        last_first = np.argsort(-ranks, kind="stable")
        darts = mixed(darts[last_first] + GOLDEN)
        out, filled = np.zeros(COORDINATES, U64), np.zeros(COORDINATES, bool)
        at = (darts % U64(COORDINATES)).astype(np.int64)
        out[at], filled[at] = darts, True  # of equal places the last one stays: the earliest dart
        if filled.all():
            return out
        limit *= 2


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key per band and per longer band."""
    keys = []
    for k, places in enumerate((COARSE_AT, FINE_AT)):
        key = np.arange(BANDS, dtype=U64) + U64(BANDS * k)
        for column in values[places].T:
            key = mixed((key ^ column) * GOLDEN)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def describe(text: str) -> dict:
    """A hash that exact copies share, band keys, and a byte per coordinate."""
    with np.errstate(over="ignore"):
        elements = unit_elements(text)
        if not len(elements):
            return {"content": b"", "bands": [], "signature": b""}
        values = signature(elements)
        content = np.array([elements.sum(dtype=U64), mixed(elements + GOLDEN).sum(dtype=U64)])
        return {"content": content.tobytes(), "bands": band_keys(values), "signature": (values >> U64(20)).astype(np.uint8).tobytes()}


def signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarities from signatures; different coordinates share a byte by chance once in 256."""
    return ((a == b).mean(1) - 1 / 256) / (1 - 1 / 256)


def shingle_sets(ids: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """(node, hashes) of the texts with the given ``ids``.  ``rows`` has the texts themselves."""
    wanted = stored(ids.join(texts.select("id", "version"), "id"), "unclear-texts")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                found = [np.sort(unit_elements(text.as_py() or "")).tobytes() for text in batch["text"]]
            yield pa.record_batch({"node": batch["id"], "hashes": pa.array(found, pa.binary())})

    needed = rows.join(small_side(wanted), (F.col("doc_id") == F.col("id")) & (F.col("text_version") == F.col("version"))).select("id", "text")
    return stored(needed.mapInArrow(shingles, "node long, hashes binary").dropDuplicates(["node"]), "shingles")


def exact_links(pairs: DataFrame, texts: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose shingles are similar enough."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return decided(pairs, shingle_sets(ids, texts, rows), 100 * similarity)


def links(texts: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) of texts that agree on a band and are similar enough.  ``texts``: id, version, bands and signature of each."""
    keyed = stored(texts.select("id", F.explode("bands").alias("band")), "bands")
    buckets = keyed.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1")
    pairs = attach_groups(keyed, buckets, "band", keyed.count()).where("id != center").select("id", "center").distinct()
    pairs = stored(pairs.join(texts.select("id", "signature"), "id"), "pairs")
    centers = pairs.groupBy("center").agg(F.count("*").alias("n")).join(texts.select(F.col("id").alias("center"), F.col("signature").alias("other")), "center")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimate = estimated(*(signatures(batch[c]) for c in ("signature", "other")))
            found = pa.RecordBatch.from_arrays([batch["id"], batch["center"], pa.array(estimate >= similarity + MARGIN)], ["src", "dst", "sure"])
            yield found.filter(pa.array(estimate >= similarity - MARGIN))

    compared = attach_groups(pairs, centers, "center", pairs.count()).select("id", "center", "signature", "other")
    found = stored(compared.mapInArrow(close, "src long, dst long, sure boolean"), "estimates")
    return found.where("sure").drop("sure").unionByName(exact_links(found.where("not sure").drop("sure"), texts, rows, similarity))


def near_groups(texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Texts that may link different ``classes`` (node, component) of a bucket.

    Returns pairs (src, dst) that the signatures allow, as many as it takes
    to span each ``group`` of classes that they connect, and each member of
    such a group paired with itself.
    """
    named = texts.select("id", F.slice("bands", 1, BANDS).alias("bands")).join(classes.withColumnRenamed("node", "id"), "id", "left")
    keyed = stored(named.select("id", F.coalesce("component", "id").alias("class"), F.explode("bands").alias("band")), "class-bands")
    buckets = keyed.groupBy("band").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    buckets = stored(buckets.where("n > 2 and low != high").select("band", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "mixed-buckets")
    members = attach_groups(keyed, buckets, "band", keyed.count()).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("id", "class", "band", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))

    def spanning(table: pa.Table) -> pa.Table:
        ids, own, values = table["id"].to_numpy(), table["class"].to_numpy(), signatures(table["signature"])
        joined = own.copy()
        pairs = connect(joined, table["block"].to_numpy(), lambda i, others: np.flatnonzero(estimated(values[others], values[i]) >= similarity - MARGIN))
        found = np.flatnonzero(np.isin(joined, joined[[i for i, _ in pairs]]))
        at = np.r_[np.array(pairs, np.int64).reshape(-1, 2)[:, ::-1], np.c_[found, found]]
        return pa.table({"band": table["band"].to_numpy()[at[:, 0]], "top": joined[at[:, 0]], "src": ids[at[:, 0]], "dst": ids[at[:, 1]]})

    compared = members.join(texts.select("id", "signature"), "id").groupBy("band", "first", "second").applyInArrow(spanning, "band long, top long, src long, dst long")
    return compared.select(F.xxhash64("band", "top").alias("group"), "src", "dst")


def linked_texts(texts: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of all texts that have a link."""
    found = stored(links(texts, rows, similarity), "links")
    classes = connected_components(found)
    groups = stored(near_groups(texts, classes, similarity), "near-groups")
    if groups.isEmpty():
        return classes
    sets = shingle_sets(groups.select(F.col("dst").alias("id")).distinct(), texts, rows)
    pairs = groups.where("src != dst").select("src", "dst").distinct()
    found = stored(found.unionByName(decided(pairs, sets, 100 * similarity)), "links-between")
    classes = stored(connected_components(found), "classes-between")
    more = stored(links_left(groups.select("group", F.col("dst").alias("node")).distinct(), classes, sets, 100 * similarity), "links-left")
    return classes if more.isEmpty() else connected_components(found.unionByName(more))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every row of ``docs``: texts joined by chains of near-duplicate links.

    Returns ``doc_id``, ``text_version`` and ``class_id``, the smallest
    ``doc_id`` of the class.  A text of fewer than five words is one
    shingle; texts without words, null ones included, are copies of each
    other.  Rows that share an id belong to one class, whatever their texts;
    rows without an id get a null class.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), F.col(text_col).alias("text"))
    schema = pa.schema([("content", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    def describing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                some = batch.slice(i, 512)
                found = pa.RecordBatch.from_pylist([describe(text.as_py() or "") for text in some["text"]], schema)
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["text_version"], *found.columns], ["doc_id", "text_version", *schema.names])

    found = stored(rows.mapInArrow(describing, "doc_id long, text_version long, content binary, bands array<long>, signature binary"), "signatures")
    one = F.min_by(F.struct(F.col("text_version").alias("version"), "bands", "signature"), "doc_id").alias("one")
    texts = found.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"), one)
    texts = stored(texts.select("content", "id", "n", "one.*"), "texts")
    classes = linked_texts(texts.where("size(bands) > 0"), rows, similarity)
    named = texts.select("content", "id", "n").join(classes.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("content", "n", F.coalesce("component", "id").alias("class_id"))
    members = attach_groups(found.select("doc_id", "text_version", "content"), named, "content", found.count())
    return members.select("doc_id", "text_version", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, that with the smallest ``doc_id``; same columns.

    Rows without an id stay.  Of rows that repeat both id and text one stays.
    """
    classes = stored(duplicate_classes(docs, similarity), "classes").where("doc_id is not null")
    others = stored(classes.where("doc_id != class_id").select("doc_id", "text_version").distinct(), "near-copies")
    repeated = stored(classes.groupBy("doc_id", "text_version").count().where("count > 1").drop("count"), "repeated-rows")
    left = without(docs, others)
    if not repeated.isEmpty():
        again = left.withColumn("_version", text_version(F.col("text"))).join(repeated.withColumnRenamed("text_version", "_version"), ["doc_id", "_version"], "left_semi")
        left = without(left, repeated).unionByName(again.dropDuplicates(["doc_id", "_version"]).select(*docs.columns))
    return left
