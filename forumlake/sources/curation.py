"""From a snapshot as exported to clean tables.

Each table keeps one current row per id.  Records that point at no post or
account, though the export requires them to, go to a quarantine beside the
clean tables::

    <root>/<run_date>/<table>/               rows kept
    <root>/<run_date>/_quarantine/<table>/   other rows, with the references that failed

Every row read is a repeat, quarantined or kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.versions import latest_versions, one_row_per_id
from forumlake.sources import snapshots
from forumlake.sources.ingest import for_each_table

QUARANTINE = "_quarantine"
#: Columns that must name a row of another table, by table.
REQUIRED_REFERENCES = {
    "comments": {"post_id": "posts"},
    "votes": {"post_id": "posts"},
    "post_history": {"post_id": "posts"},
    "post_links": {"post_id": "posts", "related_post_id": "posts"},
    "badges": {"user_id": "users"},
}


def failed_references(rows: DataFrame, references: dict[str, str], tables: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``, an array of the columns that name no row of the table they refer to.

    A NULL reference names none.  Only ids of the other tables are joined.
    """
    marks = []
    for column, other in references.items():
        ids = tables[other].select(F.col("id").alias(f"_{column}")).distinct()
        rows = rows.join(ids, F.col(column) == F.col(f"_{column}"), "left")
        marks.append(F.when(F.col(f"_{column}").isNull(), F.lit(column)))
    failed = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")
    return rows.withColumn("failed", failed).drop(*[f"_{column}" for column in references])


def curate_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_date: str) -> DataFrame:
    """Write the clean tables and the quarantine of ``run_date``, replacing only it.

    Posts keep each id's current version; in other tables rows that share an
    id are copies.  Returns one row per table: ``n_rows`` read, and how many
    of them were repeats, quarantined and kept.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    def curate(name: str) -> DataFrame:
        rows = tables[name]
        kept_path = snapshots.snapshot_path(root, run_date, name)
        bad_path = snapshots.snapshot_path(root, run_date, f"{QUARANTINE}/{name}")
        # Copies agree on their references, so bad rows are found before repeats are dropped, and only they are shuffled for it.
        checked = failed_references(rows, REQUIRED_REFERENCES.get(name, {}), tables)
        good = checked.where(F.size("failed") == 0).select(*rows.columns)
        (latest_versions(good) if name == "posts" else one_row_per_id(good)).write.mode("overwrite").parquet(kept_path)
        one_row_per_id(checked.where(F.size("failed") > 0)).write.mode("overwrite").parquet(bad_path)
        counts = [df.agg(F.count(F.lit(1)).alias(n)) for n, df in (("n_rows", rows), ("n_quarantined", spark.read.parquet(bad_path)), ("n_kept", spark.read.parquet(kept_path)))]
        one = reduce(lambda a, b: a.join(b), counts)  # single rows
        repeats = F.col("n_rows") - F.col("n_quarantined") - F.col("n_kept")
        return one.select(F.lit(name).alias("table_name"), "n_rows", repeats.alias("n_repeats"), "n_quarantined", "n_kept")

    return reduce(DataFrame.unionByName, for_each_table(list(tables), curate))


CURATE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(DISTINCT id) AS n_repeats,
  COUNT(DISTINCT id) FILTER (WHERE {bad}) AS n_quarantined, COUNT(DISTINCT id) FILTER (WHERE NOT ({bad})) AS n_kept
FROM {t}"""
    for t in ("badges", "comments", "post_history", "post_links", "posts", "tags", "users", "votes")
    for bad in [" OR ".join(f"{c} NOT IN (SELECT id FROM {o})" for c, o in REQUIRED_REFERENCES.get(t, {}).items()) or "FALSE"]
)
