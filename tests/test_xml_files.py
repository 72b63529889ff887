"""XML files on storage: raw lines, document mode and inference agree with line mode."""

import os

from pyspark.sql import functions as F

from forumlake.catalog import POSTS, VOTES
from forumlake.sources.ingest import all_rejects
from forumlake.sources.xml_files import infer_xml_document, raw_lines, read_xml_document
from forumlake.sources.xml_lines import classify_lines, typed_records
from tests.conftest import data_root


def _write_file(spark, root, file_name, folder):
    lines = spark.read.parquet(os.path.join(root, "dump_lines.parquet")).where(F.col("file_name") == file_name)
    text = "\n".join(r["line"] for r in lines.orderBy("line_no").collect()) + "\n"
    path = os.path.join(folder, file_name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path, lines


def test_raw_lines_round_trip(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path, lines = _write_file(spark, root, "Posts.xml", scratch_dir)
    back = raw_lines(spark, [path])
    # Line numbers of the source need not be dense, and the text reader drops
    # a leading byte-order mark, so compare the ordered line texts.
    want = [r["line"].lstrip("\ufeff") for r in lines.orderBy("line_no").collect()]
    got = [r["line"] for r in back.orderBy("line_no").collect()]
    assert got == want
    numbers = [r["line_no"] for r in back.orderBy("line_no").collect()]
    assert len(set(numbers)) == len(numbers)
    assert {r["file_name"] for r in back.collect()} == {"Posts.xml"}


def test_document_mode_matches_line_mode_on_a_clean_file(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path, lines = _write_file(spark, root, "Posts.xml", scratch_dir)
    assert all_rejects(lines).count() == 0
    doc = read_xml_document(spark, path, POSTS)
    line_mode = typed_records(classify_lines(lines, POSTS), POSTS)
    assert doc.exceptAll(line_mode).count() == 0 and line_mode.exceptAll(doc).count() == 0


def test_inference_reads_every_record(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path, lines = _write_file(spark, root, "Votes.xml", scratch_dir)
    path2 = os.path.join(scratch_dir, "clean-votes.xml")
    good = classify_lines(lines, VOTES).where("reason IS NULL").orderBy("line_no")
    body = "\n".join(r["line"] for r in good.select("line").collect())
    with open(path2, "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="utf-8"?>\n<votes>\n' + body + "\n</votes>\n")
    inferred = infer_xml_document(spark, path2)
    assert inferred.count() == good.count()
    assert "_Id" in inferred.columns and dict(inferred.dtypes)["_Id"] == "bigint"


def test_line_order_survives_many_splits(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path, lines = _write_file(spark, root, "Posts.xml", scratch_dir)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        back = raw_lines(spark, [path])
        assert back.rdd.getNumPartitions() > 4
        got = [r["line"] for r in back.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [r["line"].lstrip("\ufeff") for r in lines.orderBy("line_no").collect()]
