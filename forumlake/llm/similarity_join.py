"""All texts whose shingles are similar enough, joined by their rarest shingles.

A text's set is its distinct five-word shingles.  Hashing every shingle to
one bit and flipping it gives a sketch: two sets differ in at least as many
shingles as their sketches differ in bits.

1. Shingles are counted, many to a counter, which tells rare from common ones.
   With all shingles in one order, rare before common, each set keeps its
   first ones: one more than a similar set may lack.  Of two similar sets,
   both keep the first shingle that they have in common.
2. Sets of similar size that keep the same shingle meet in a bucket, where sketches rule out
   nearly all pairs.  What is left connects the bucket's sets to groups; only
   enough pairs to span each group leave it.
3. The shingles themselves decide about those pairs.
4. Where that leaves a group in several components, its other pairs are
   decided too.

Every similar pair shares a bucket and is either decided or within one
component, so components are exact, up to equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.common import small_side, stored, text_version
from forumlake.llm.hashing import GOLDEN, U64, mixed
from forumlake.llm.links import connect, decided, links_left, parity_sketch, sketches_allow
from forumlake.llm.near_duplicates import word_hashes
from forumlake.operators.graph import connected_components
from forumlake.operators.skew import HOT_SHARE, attach_groups

SHINGLE = 5
#: Link texts when their shingles in common are at least this percentage of all they have.
PERCENT = 80
#: Counters of shingles, and how many of them travel in a row.
COUNTERS, COUNTER_ROW = 1 << 20, 1 << 12
#: Bits of a kept shingle's hash; the bits above say how common it is.
VALUE_BITS = 56
#: Sets of a bucket that one task compares with as many others.
BLOCK = 4096
#: Kept shingles that are looked up as frequent ones, at most; no more can exceed HOT_SHARE.
MOST_FREQUENT = 10_000


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    with np.errstate(over="ignore"):
        words = word_hashes(text.encode("utf-8", "replace").lower().decode())  # of bytes, lower() changes A-Z only
        width = min(SHINGLE, len(words))
        shingles = np.full(len(words) - width + 1 if width else 0, U64(width))
        for i in range(width):
            shingles = shingles * GOLDEN + words[i : i + len(shingles)]
        return np.unique(mixed(shingles))


def may_lack(size: int, percent: int) -> int:
    """Shingles of a set of this size that a similar one can lack."""
    return size * (100 - percent) // 100


def commonness(rows: DataFrame) -> np.ndarray:
    """For each counter, on a logarithmic scale, how many texts have its shingles."""

    def counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                hashes = np.concatenate([shingle_set(text.as_py() or "") for text in batch["text"].slice(start, 1000)])
                counts += np.bincount(counter(hashes), minlength=COUNTERS).astype(np.int32)
        if counts.any():
            yield pa.record_batch({"at": pa.array(range(0, COUNTERS, COUNTER_ROW), pa.int32()), "counts": pa.array([x.tobytes() for x in counts.reshape(-1, COUNTER_ROW)], pa.binary())})

    def adding(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in table["counts"])
        scale = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"at": table["at"].slice(0, 1), "scale": pa.array([scale.tobytes()], pa.binary())})

    found = rows.select("text").mapInArrow(counting, "at int, counts binary").groupBy("at").applyInArrow(adding, "at int, scale binary")
    common = np.zeros(COUNTERS, np.uint8)
    for row in found.collect():
        common[row["at"] : row["at"] + COUNTER_ROW] = np.frombuffer(row["scale"], np.uint8)
    return common


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(40)).astype(np.int64) & (COUNTERS - 1)


def describe(hashes: np.ndarray, percent: int, common: np.ndarray) -> dict:
    """Sketch of a set, and the shingles that it keeps."""
    size = len(hashes)
    if size * (100 - percent) < percent:
        return {}  # similar sets are equal
    order = common[counter(hashes)].astype(U64) << U64(VALUE_BITS) | hashes & U64((1 << VALUE_BITS) - 1)
    last = may_lack(size, percent)
    return {"sketch": parity_sketch(hashes, max(64, 4 << size.bit_length())).tobytes(), "parts": np.partition(order, last)[: last + 1].view(np.int64)}


def set_id(hashes: np.ndarray) -> int:
    return int(mixed(hashes + GOLDEN).sum(dtype=U64).view(np.int64))


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of different lengths, brought to the shortest by adding up their parts; a row each."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, U64).reshape(-1, width), 0) for s in sketches])


def describe_texts(rows: DataFrame, percent: int) -> DataFrame:
    """doc_id, text_version, set_id and size of every row; sketch and parts (kept shingles) for one of a task's equal sets."""
    common = commonness(rows)
    schema = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary()), ("parts", pa.list_(pa.int64()))])

    def describing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some, found = batch.slice(start, 1000), []
                for text in some["text"]:
                    with np.errstate(over="ignore"):
                        hashes = shingle_set(text.as_py() or "")
                        key = set_id(hashes)
                        found.append({"set_id": key, "size": len(hashes)} | ({} if key in seen else describe(hashes, percent, common)))
                    seen.add(key)
                described = pa.RecordBatch.from_pylist(found, schema)
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["text_version"], *described.columns], ["doc_id", "text_version", *schema.names])

    return rows.mapInArrow(describing, "doc_id long, text_version long, set_id long, size long, sketch binary, parts array<long>")


def shared_values(found: DataFrame) -> DataFrame:
    """Shingles that different sets keep: set_id, size and part.

    Nearly all kept shingles belong to one set only, so all of them travel
    once, to meet their like.  Those that many sets keep would burden one
    task; they are broadcast, and their rows stay where they are.  A shingle
    missing from that list changes no result.
    """
    keyed = found.select("set_id", F.col("size").cast("int").alias("size"), F.explode("parts").alias("part"))
    n_keyed = found.agg(F.sum(F.size("parts"))).first()[0] or 0
    top = keyed.agg(F.expr(f"approx_top_k(part, {MOST_FREQUENT}, {2 * MOST_FREQUENT})").alias("top")).select(F.inline("top").alias("part", "times"))
    frequent = F.broadcast(stored(top.where(F.col("times") > n_keyed * HOT_SHARE).select("part"), "frequent-parts"))
    same = Window.partitionBy("part")
    rare = keyed.join(frequent, "part", "left_anti").withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)})
    columns = ["set_id", "size", "part"]
    return rare.where("low != high").select(*columns).distinct().unionByName(keyed.join(frequent, "part").select(*columns).distinct())


def size_bands(percent: int) -> Column:
    """Bands of factor two, from that of the set's own size to that of the largest similar set."""
    return F.sequence(F.length(F.bin("size")), F.length(F.bin(F.expr(f"size * 100L div {percent}"))))


def bucket_members(found: DataFrame, percent: int) -> DataFrame:
    """Sets of a size band that keep an equal shingle: part, set_id and the pair of blocks to compare; of buckets with the same sets one stays."""
    kept = shared_values(found).withColumn("band", F.explode(size_bands(percent))).select("set_id", F.xxhash64("part", "band").alias("part"))
    kept = stored(kept, "kept-parts")
    sets = kept.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("sets")).where("n > 1")
    different = sets.groupBy("sets", "n").agg(F.min("part").alias("part")).select("part", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = attach_groups(kept, stored(different, "buckets"), "part", kept.count()).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("part", "set_id", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))


def candidates(found: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) that sketches allow, enough to span each ``group`` of a bucket's sets that such pairs connect."""
    members = stored(bucket_members(found, percent), "members")
    sketches = found.where("sketch is not null").select("set_id", "size", "sketch").join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])

    def spanning(table: pa.Table) -> pa.Table:
        ids, classes = table["set_id"].to_numpy(), np.arange(table.num_rows)
        near = sketches_allow(table["size"].to_numpy(), folded(table["sketch"].to_pylist()), percent)
        pairs = connect(classes, table["block"].to_numpy(), near)
        at = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"part": table["part"].to_numpy()[at[:, 0] * 0], "top": ids[classes[at[:, 0]]], "src": ids[at[:, 1]], "dst": ids[at[:, 0]]})

    pairs = members.join(sketches, "set_id").groupBy("part", "first", "second").applyInArrow(spanning, "part long, top long, src long, dst long")
    return pairs.select(F.xxhash64("part", "top").alias("group"), "src", "dst")


def shingle_sets(rows: DataFrame, found: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, hashes) of the ``wanted`` sets, made again from one text each."""
    one = found.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_version")).alias("one"))
    one = stored(one.select(F.col("one.doc_id").alias("id"), F.col("one.text_version").alias("version")), "wanted-texts")
    texts = rows.join(small_side(one), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_version") == F.col("version"))).select("text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shingle_set(text.as_py() or "") for text in batch["text"]]
            with np.errstate(over="ignore"):
                yield pa.record_batch({"node": pa.array([set_id(x) for x in made], pa.int64()), "hashes": pa.array([x.tobytes() for x in made], pa.binary())})

    return stored(texts.mapInArrow(sets, "node long, hashes binary").dropDuplicates(["node"]), "shingle-sets")


def similar_components(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents joined by chains of similar texts.

    Returns for every row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest ``doc_id`` of its component.
    Two texts are linked when they have ``percent`` of all their distinct
    shingles in common.  Words are compared without regard to the case of
    A-Z.  A text of fewer than five words is one shingle; a text without
    words, a null one included, is linked with nothing.  Rows that repeat an
    id count by their own texts; a component of rows without an id has a
    null ``component_id``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), F.col(text_col).alias("text"))
    found = stored(describe_texts(rows, percent), "sets")
    grouped = stored(candidates(found.where("sketch is not null"), percent), "candidates")
    pairs = grouped.select("src", "dst").distinct()
    sets = shingle_sets(rows, found, pairs.select(F.col("src").alias("set_id")).union(pairs.select("dst")).distinct())
    links = stored(decided(pairs, sets, percent), "links")
    classes = stored(connected_components(links), "classes")
    members = grouped.select("group", F.explode(F.array("src", "dst")).alias("node")).distinct()
    more = stored(links_left(members, classes, sets, percent), "more-links")
    if not more.isEmpty():
        classes = stored(connected_components(links.unionByName(more)), "all-classes")

    equal = found.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    equal = stored(equal.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left"), "equal-sets")
    linked = equal.where("component is not null")
    lowest = stored(linked.groupBy("component").agg(F.min("low").alias("component_id"), F.count("*").alias("n")), "components")
    named = attach_groups(linked.select("set_id", "component", F.col("n").alias("rows")), lowest, "component", linked.count()).select("set_id", F.col("rows").alias("n"), "component_id")
    named = stored(named.unionByName(equal.where("component is null").select("set_id", "n", F.col("low").alias("component_id"))), "named-sets")
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    linked = attach_groups(found.where("size > 0").select("doc_id", "size", "set_id"), named, "set_id", found.count()).select(*columns)
    return linked.unionByName(found.where("size = 0").withColumn("component_id", F.col("doc_id")).select(*columns))
