"""Compact binary token files.

A text becomes token ids followed by an end id.  Files hold the documents in
ascending id order, as blocks that are complete in themselves:

    8 bytes   magic ``TOKBLK1\\n``
    8 x u64   part, tokens of the part before this block, documents, tokens,
              distinct ids, control bytes, data bytes, flags (0)
    u32 each  distinct ids, most frequent first: rank -> id
    i64 each  document ids, then one byte each: 1 where the id is null
    u32 each  tokens per document
    control   two bits per token: bytes of its rank, less one
    data      the ranks, little-endian, without leading zero bytes
    1 byte    line feed

Frequent ids get small ranks, so most tokens take one byte and two bits.
Ranks are per block: writing needs one pass and no global count, and any
block can be decoded alone.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.llm.common import stored

MAGIC = b"TOKBLK1\n"
HEADER = np.dtype([(n, "<u8") for n in ("part", "before", "docs", "tokens", "ranks", "control", "data", "flags")])
#: A block is closed once it holds this many tokens.
BLOCK_TOKENS = 2_000_000
#: Blocks of a file, which is read whole: under a gigabyte.
FILE_BLOCKS = 128
#: Text pieces whose ids a worker remembers.
CACHED_PIECES = 500_000
#: At a space after a non-space a token of a byte-level BPE always begins; it takes in only what follows.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: A space within longer white space, whose tokens depend on what surrounds it.
UNSURE = re.compile(r" (?=\s|$)(?:(?<=\s )|(?<=^ ))")
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:;=?@\[-`{}~"
#: Words, marks and single line feeds, each of which a byte-level BPE keeps apart.  Apostrophes and ``<|`` can join them.
PLAIN = re.compile(rf"(?: ?[{LETTERS}]++|[{MARKS}]++|\n(?!\n))++")
PART = re.compile(rf" ?[{LETTERS}]+|[{MARKS}]+|\n")
LENGTHS = np.array([[1 + (c >> 2 * i & 3) for i in range(4)] for c in range(256)], np.uint8)

READ_SCHEMA = "part long, start_in_part long, doc_id long, n_tokens long, ids_crc32 long"


class Symbols(dict):
    """Code point -> the model's symbols for the character's bytes."""

    def __init__(self, tokenizer):
        super().__init__()
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.cut(chr(code))[0][0]
        return self[code]


class Pieces(dict):
    """Text piece -> its ids as bytes; a piece follows a space that belongs to it.

    Remembers the first CACHED_PIECES pieces, the frequent ones among them,
    and works the rest out each time.  Plain pieces are cut into words here
    and only their words go through the model; the tokenizer cuts the rest.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize, self.words, self.symbols = tokenizer, tokenizer.model.tokenize, {}, Symbols(tokenizer)

    def encode(self, text: str) -> bytes:
        if not PLAIN.fullmatch(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        out = []
        for word in PART.findall(text):
            if (ids := self.words.get(word)) is None:
                ids = array("I", [t.id for t in self.tokenize(word.translate(self.symbols))]).tobytes()
                if len(self.words) < CACHED_PIECES:
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids


@lru_cache(1)
def piece_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes a text piece by piece with the byte-level BPE of a tokenizer file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known = Pieces(tokenizer)

    def encode(text: str) -> np.ndarray:
        if UNSURE.search(text):
            first, *rest = BREAK.split(text)
        else:
            first, *rest = text.split(" ")
        return np.frombuffer(known.encode(first) + b"".join(map(known.__getitem__, rest)), "<u4")

    return encode


def pack_block(part: int, before: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> bytes:
    """One block without its closing line feed."""
    ids = np.concatenate(docs) if docs else np.empty(0, "<u4")
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[: len(ids)] = extra
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    ends = np.cumsum(extra + np.uint8(1), dtype=np.int64)
    data = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    at = ends - extra - 1
    data[at] = ranks & 0xFF
    for k in (1, 2, 3):
        long = np.flatnonzero(extra >= k)
        data[at[long] + k] = ranks[long] >> 8 * k & 0xFF
    head = np.array([(part, before, len(docs), len(ids), len(order), len(control), len(data), 0)], HEADER)
    return b"".join(
        (
            MAGIC,
            head.tobytes(),
            order.astype("<u4").tobytes(),
            np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
            bytes(x is None for x in doc_ids),
            np.array([len(x) for x in docs], "<u4").tobytes(),
            control.tobytes(),
            data.tobytes(),
        )
    )


def unpack_blocks(content: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """(part, tokens before, document ids, tokens per document, all ids) of each block of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    while at < len(content):
        if content[at : at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += len(MAGIC)
        part, before, n_docs, n_tokens, n_ranks, n_control, n_data, _ = map(int, take(HEADER, 1)[0])
        id_of, doc_ids, nulls, sizes = take("<u4", n_ranks), take("<i8", n_docs), take("u1", n_docs), take("<u4", n_docs)
        lengths = LENGTHS[take("u1", n_control)].ravel()[:n_tokens]
        data = take("u1", n_data)
        first = np.cumsum(lengths, dtype=np.int64) - lengths
        ranks = data[first].astype(np.uint32)
        for k in (1, 2, 3):
            long = np.flatnonzero(lengths > k)
            ranks[long] |= data[first[long] + k].astype(np.uint32) << 8 * k
        at += 1
        yield part, before, [None if x else int(d) for d, x in zip(doc_ids, nulls)], sizes, id_of[ranks] if n_tokens else id_of[:0]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    A null text is an empty one: it has the end id alone.  Null ids come
    first; rows that repeat an id are ordered by text and all kept.  An
    empty table gives no blocks.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before, held = piece_encoder(tokenizer_path), TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        found: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            return pa.record_batch({"value": pa.array([pack_block(part, before, ids, found)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                tokens = encode(text.as_py())
                ids.append(doc_id.as_py())
                found.append(np.concatenate((tokens, end)))
                held += len(tokens) + 1
                if held >= BLOCK_TOKENS:
                    yield closed()
                    before, held, ids, found = before + held, 0, [], []
        if ids:
            yield closed()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    blocks = ordered.mapInArrow(pack, "value binary")
    blocks.select(F.col("value").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: one row per document with its place, length and checksum.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for part, before, doc_ids, sizes, ids in unpack_blocks(content.as_buffer().to_pybytes()):
                    ends = np.cumsum(sizes, dtype=np.int64)
                    yield pa.record_batch(
                        {
                            "part": np.full(len(sizes), part, np.int64),
                            "start_in_part": before + ends - sizes,
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "n_tokens": sizes.astype(np.int64),
                            "ids_crc32": np.array([zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), sizes.tolist())], np.int64),
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, READ_SCHEMA)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``.

    Only one total per file meets in a single task.
    """
    found = stored(read_token_files(spark, path), "token-index")
    totals = found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
