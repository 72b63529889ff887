"""Dated snapshots of curated tables.

A snapshot is one folder per run date under a root::

    <root>/<run_date>/<table>/            one Parquet dataset per table
    <root>/<run_date>/_rejects/<table>/   quarantined raw lines of that table
    <root>/<run_date>/_manifest/          row counts, written last

Writing a table replaces that table of that date only; other dates are
never touched.  The manifest is written after every table, so a date
without one is known to be incomplete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"
REJECTS = "_rejects"


def check_run_date(run_date: str) -> str:
    dt.date.fromisoformat(run_date)
    return run_date


def snapshot_path(root: str, run_date: str, name: str) -> str:
    return f"{root.rstrip('/')}/{check_run_date(run_date)}/{name}"


def rejects_path(root: str, run_date: str, name: str | None = None) -> str:
    base = snapshot_path(root, run_date, REJECTS)
    return base if name is None else f"{base}/{name}"


def write_snapshot(df: DataFrame, root: str, run_date: str, name: str) -> str:
    """Write ``df`` as table ``name`` of ``run_date``, replacing only it.

    Timestamps are written as INT64 microseconds so that readers can skip
    row groups on timestamp filters.
    """
    path = snapshot_path(root, run_date, name)
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, run_date: str, name: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(root, run_date, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, root: str, run_date: str) -> bool:
    """True when the date's manifest was committed and lists its tables."""
    path = snapshot_path(root, run_date, MANIFEST)
    return path_exists(spark, path + "/_SUCCESS") and not spark.read.parquet(path).isEmpty()
