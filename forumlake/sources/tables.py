"""Reading curated forum tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through the Parquet source so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
