"""Finding benchmark passages in documents by a prefix-filtered set join.

Benchmark items are cut into windows of words.  A document that contains a
window contains each of its shingles, so it is enough to look for one: the
window's rarest in the corpus.  Where a document has it, the window's place
follows; it must lie within the text (length and position bounds) and agree
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.common import stored, text_version, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, digits and everything beyond ASCII, after lower-casing.
ITEM_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
WINDOW = 10
SHINGLE = 3
#: Windows held by each executor at a time, about 40 MB; a larger benchmark is matched in several blocks.
BLOCK_WINDOWS = 100_000


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(ITEM_WORD), F.lit(1))


def shingle(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def benchmark_windows(items: DataFrame, window: int, item_id: str, text_col: str) -> DataFrame:
    """``item``, ``window`` and ``window_id`` for each window of each item, once."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window))
    cut = rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("window"))
    return cut.distinct().withColumn("window_id", F.xxhash64("window"))


def at_each_word(docs: DataFrame, widths: list[int]) -> DataFrame:
    """A row per word of each document and width, with the hash of the shingle that begins there.

    The outer generator keeps documents without words, and keeps Spark from
    cutting each text into words a second time for a filter.
    """
    placed = docs.select("*", F.posexplode_outer("words").alias("at", "word"))
    hashes = [shingle(F.col("words"), F.col("at"), w) for w in widths]
    return placed.withColumn("shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))).drop("word")


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with the benchmark words and items in it.

    Returns ``doc_id``, ``text_version``, ``n_words``, ``n_hit`` (words within an occurrence of
    a window) and ``item_ids`` (sorted as strings).  An item shorter than
    ``window`` is one window; null and empty items have none.  A null text
    has no words.  Rows that repeat an id are judged each; other columns are
    ignored.
    """
    owners = stored(benchmark_windows(items, window, item_id, item_text), "item-windows")
    windows = stored(owners.select("window_id", "window").distinct(), "windows")
    n_windows = windows.count()
    blocks = max(1, -(-n_windows // BLOCK_WINDOWS))
    widths = [r[0] for r in windows.select(F.least(F.lit(SHINGLE), F.size("window"))).distinct().collect()] or [SHINGLE]
    rows = docs.select(F.col(id_col).alias("doc_id"), text_version(F.col(text_col)).alias("text_version"), words_of(F.col(text_col)).alias("words"))

    def block(df: DataFrame, i: int) -> DataFrame:
        return df if blocks == 1 else df.where(F.pmod("window_id", F.lit(blocks)) == i)

    width = F.least(F.lit(SHINGLE), F.size("window"))
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset")
    shingles = windows.select("window_id", "window", offsets)
    hashed = F.coalesce(*[F.when(F.least(F.lit(SHINGLE), F.size("window")) == w, shingle(F.col("window"), F.col("offset"), w)) for w in widths])
    shingles = stored(shingles.withColumn("shingle", hashed), "window-shingles")

    def frequency(i: int) -> DataFrame:
        wanted = F.broadcast(block(shingles, i).select("shingle").distinct())
        return at_each_word(rows, widths).select("shingle").join(wanted, "shingle").groupBy("shingle").agg(F.count("*").alias("n"))

    rarity = reduce(DataFrame.unionByName, map(frequency, range(blocks))).groupBy("shingle").agg(F.max("n").alias("n"))
    first = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("n", F.lit(0)), "offset"))
    rarest = shingles.join(rarity, "shingle", "left").groupBy("window_id", "window").agg(first.alias("first"), F.min(F.coalesce("n", F.lit(0))).alias("n"))
    prefixes = stored(rarest.where("n > 0").select("window_id", "window", F.col("first.shingle").alias("prefix"), F.col("first.offset").alias("offset")), "prefixes")

    placed = at_each_word(rows.withColumn("row", F.monotonically_increasing_id()), widths)
    start, length = F.col("at") - F.col("offset"), F.size("window")

    def hits(i: int) -> DataFrame:
        fits = (F.col("shingle") == F.col("prefix")) & (start >= 0) & (start + length <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
        found = placed.join(F.broadcast(block(prefixes, i)), fits, "left").where("window is not null or at is null or at = 0")
        return found.select("row", "doc_id", "text_version", F.size("words").alias("n_words"), start.alias("start"), (start + length).alias("end"), "window_id")

    found = reduce(DataFrame.unionByName, map(hits, range(blocks)))
    in_order = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(in_order), F.lit(0))))
    per_doc = found.withColumn("new", F.coalesce(covered, F.lit(0))).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_version").alias("text_version"), F.max("n_words").cast("long").alias("n_words"), F.sum("new").alias("n_hit"), F.collect_set("window_id").alias("window_ids")
    )
    per_doc = stored(per_doc, "hits")  # item ids join only what has windows, however many items share one
    hit = per_doc.where("size(window_ids) > 0").select("row", F.explode("window_ids").alias("window_id"))
    named = hit.join(owners.select("window_id", "item"), "window_id").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    none = F.array().cast("array<string>")
    return per_doc.join(named, "row", "left").select("doc_id", "text_version", "n_words", "n_hit", F.coalesce("item_ids", none).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark item; same columns.  Expects ``doc_id`` and ``text``."""
    found = find_benchmark_passages(docs, items, window).where("n_hit > 0").select("doc_id", "text_version")
    return without(docs, stored(found, "contaminated"))
