"""Web archives: writing one record per page, and reading damaged files.

A record is a gzip member of its own.  Pages with equal payloads store it
once: the page with the smallest id is a ``response``, the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.common import small_side, stored
from forumlake.operators.skew import attach_groups

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"
GZIP_START = b"\x1f\x8b\x08"
#: Where a record can begin: a gzip member or a plain version line.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
CHUNK = 1 << 16
LEVEL = 3

SCHEMA = (
    "file string, offset long, length long, record_type string, page_id long, url string, payload_bytes long, "
    "payload_digest string, refers_to long, payload binary, damage string"
)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(data: bytes) -> bytes:
    """``data`` as gzip members that end in a zero byte, without that byte."""
    packed = zlib.compress(data, LEVEL, wbits=31)
    if packed[-1]:  # the size field of 16 MB and more: an empty member follows
        packed += zlib.compress(b"", wbits=31)
    return packed[:-1]


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def first_holders(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages that repeat a payload: ``page_id``, ``digest`` and ``first_id``, the smallest id that has it."""
    found = stored(pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest"), "payloads")
    groups = found.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    repeats = attach_groups(found, groups, "digest", found.count())
    return repeats.where(~F.col("page_id").eqNullSafe(F.col("first_id"))).distinct()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per row of ``pages`` to ``path``.

    A null payload is an empty one; a null url is an empty one.  Payloads
    shorter than ``min_bytes`` are always stored in full.  Rows that repeat
    the smallest id of a payload are all responses; a row without an id
    refers to a page that has one, if any.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = stored(first_holders(rows, min_bytes), "revisits").select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "first_id", F.lit(True).alias("revisit"))
    rows = rows.join(small_side(firsts), rows.page_id.eqNullSafe(firsts.id) & (rows.digest == firsts.of), "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                some = batch.slice(i, 64).to_pylist()
                packed = [member(record(r["page_id"], r["url"], r["payload"], r["first_id"], bool(r["revisit"]), date)) for r in some]
                yield pa.record_batch({"value": pa.array(packed, pa.binary())})

    members = rows.select("page_id", "url", "payload", "first_id", "revisit").mapInArrow(pack, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\x00").text(path)


def inflate(content: memoryview, at: int) -> tuple[bytes, int, str]:
    """What can be inflated of the gzip member at ``at``, where that ends, and the damage there, if any."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    while not unzip.eof:
        if end >= len(content):
            return b"".join(parts), end, "the member is cut off"
        some, before = content[end : end + CHUNK], unzip.copy()
        try:
            parts.append(unzip.decompress(some))
        except zlib.error as error:
            try:
                for i in range(len(some)):  # what comes before the damage
                    parts.append(before.decompress(some[i : i + 1]))
            except zlib.error:
                end += i
            return b"".join(parts), end, str(error)
        end += len(some)
    return b"".join(parts), end - len(unzip.unused_data), ""


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; raises if a check fails."""
    stop = data.find(b"\r\n\r\n", at) if VERSION.match(data, at) else -1
    if stop < 0:
        raise ValueError("no version line or header end")
    head = data[at:stop]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    start, size = stop + 4, int(fields["content-length"])
    block, after = data[start : start + size], data[start + size : start + size + 4]
    if size < 0 or len(block) < size or after != b"\r\n\r\n":
        raise ValueError("the block has another length than stated")
    kind, payload = fields.get("warc-type"), block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    stated = fields.get("warc-payload-digest", "").rpartition(":")[2]
    if kind != "revisit" and stated and digest_of(payload) != stated:
        raise ValueError("the payload has another digest than stated")
    number = lambda x: int(m[1]) if (m := re.search(r":(-?\d+)>?$", x)) else None
    return {
        "record_type": kind,
        "page_id": number(fields.get("warc-record-id", "")),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(fields.get("payload-length", 0)) if kind == "revisit" else len(payload),
        "payload_digest": stated or digest_of(payload),
        "refers_to": number(fields.get("warc-refers-to", "")),
        "payload": None if kind == "revisit" else payload,
    }, start + size + 4


def sound_records(data: bytes) -> tuple[list[dict], str]:
    """The sound records of a member's data, and the first failed check, if any."""
    found, why, at = [], "", 0
    while at < len(data):
        try:
            one, at = parse(data, at)
            found.append(one)
        except (ValueError, KeyError) as error:
            why = why or str(error)
            after = VERSION.search(data, at + 1)
            at = after.start() if after else len(data)
    return found, why


def salvage(content: bytes) -> Iterator[dict]:
    """Every sound record of a file, and a row for each run of bytes with damage.

    After a failed check the search goes on at the next member or version
    line; the bytes up to the next sound record are one gap.  A member that
    is damaged in part gives its sound records and a gap over the same bytes.
    """
    view, at, gap, why = memoryview(content), 0, None, ""
    while at < len(content):
        found, damage, failed, end = [], "", "", at + 1
        if content.startswith(GZIP_START, at):
            data, end, damage = inflate(view, at)
            found, failed = sound_records(data)
        else:
            try:
                one, end = parse(content, at)
                found = [one]
            except (ValueError, KeyError) as error:
                damage = str(error)
        if damage or (failed and not found):  # where the member ends is not certain
            member_at = content.find(GZIP_START, at + 1, end + 2) if found else -1
            after = None if member_at >= 0 else START.search(content, end if found else at + 1)
            end = member_at if member_at >= 0 else after.start() if after else len(content)
        if gap is not None and (found or not (damage or failed)):
            yield {"offset": gap, "length": at - gap, "damage": why}
            gap = None
        for one in found:
            yield one | {"offset": at, "length": end - at}
        if (damage or failed) and gap is None:
            gap, why = at, damage or failed
        if found and failed and not damage:
            yield {"offset": gap, "length": end - gap, "damage": why}
            gap = None
        at = end
    if gap is not None:
        yield {"offset": gap, "length": at - gap, "damage": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path``, and quarantined gaps.

    Gaps have ``damage`` set and no record type.  With ``payloads`` false the
    payload stays null, which spares moving it.
    """
    schema = pa.schema(
        [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("damage", pa.string())]
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for one in salvage(content.as_buffer().to_pybytes()):
                    rows.append(one | {"file": file} | ({} if payloads else {"payload": None}))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(unpack, SCHEMA)
