"""Ingest of a raw dump into a dated snapshot of typed tables.

The unit of work is one file of the dump: its lines are classified once
(:func:`forumlake.sources.xml_lines.classify_lines`) for the typed table and
once for the quarantined lines, and both are counted from what was written.  No step shuffles: a table's ingest is a scan, a
per-line parse and two writes, so it scales with the number of tasks.

``ingest_dump`` runs every file of the catalog and writes the row-count
manifest last; ``finish_run_date`` completes a date whose ingest stopped
before its manifest was written by redoing the whole date, which gives the
same snapshot as an uninterrupted run because every write replaces its
target.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.catalog import CATALOG, TableSpec, load_catalog
from forumlake.sources import snapshots
from forumlake.sources.xml_lines import classify_lines, lines_of, rejected_lines, typed_records, union_all

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("n_rejected", T.LongType(), False),
    ]
)


class RejectedLines(ValueError):
    """Raised by a strict ingest when a file has lines it cannot convert."""


def write_table_and_rejects(
    lines: DataFrame, spec: TableSpec, table_path: str, rejects_path: str, strict: bool = False
) -> tuple[int, int]:
    """Parse one file's lines; write typed rows and rejects, replacing both.

    Returns (typed rows written, lines rejected).  With ``strict`` a file
    with any rejected line raises before anything is written.
    """
    classified = classify_lines(lines_of(lines, spec), spec)
    if strict:
        bad = rejected_lines(classified).limit(3).collect()
        if bad:
            shown = "; ".join(f"line {r['line_no']}: {r['reason']}" for r in bad)
            raise RejectedLines(f"{spec.file_name} has lines that do not convert ({shown})")
    spark = lines.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    typed_records(classified, spec).write.mode("overwrite").parquet(table_path)
    rejected_lines(classified).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(table_path).count(), spark.read.parquet(rejects_path).count()


def ingest_table(
    spark: SparkSession, lines: DataFrame, spec: TableSpec, out_root: str, run_date: str, strict: bool = False
) -> tuple[int, int]:
    """Ingest one file of the dump into the date's snapshot and quarantine."""
    return write_table_and_rejects(
        lines,
        spec,
        snapshots.snapshot_path(out_root, run_date, spec.name),
        snapshots.rejects_path(out_root, run_date, spec.name),
        strict,
    )


def for_each_table(specs: list[TableSpec], work) -> list:
    """Run ``work(spec)`` for every table, submitting the Spark jobs together.

    The tables are independent jobs; running them side by side lets small
    tables share the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        return list(pool.map(work, specs))


def files_present(lines: DataFrame, catalog: dict[str, TableSpec] = CATALOG) -> list[TableSpec]:
    """Tables of the catalog whose file has at least one line (a handful)."""
    names = {r[0] for r in lines.select("file_name").distinct().collect()}
    return [s for s in catalog.values() if s.file_name in names]


def ingest_dump(
    spark: SparkSession, lines: DataFrame, out_root: str, run_date: str, strict: bool = False, catalog: dict[str, TableSpec] = CATALOG
) -> DataFrame:
    """Convert every file of a dump that ``catalog`` lists into the date's typed tables.

    Writes each table and its rejects, then the manifest (one row per file
    present: table name, typed rows, rejected lines) and returns it.  With
    ``strict`` any rejected line stops the run and no manifest is written.
    """
    snapshots.check_run_date(run_date)
    path = snapshots.snapshot_path(out_root, run_date, snapshots.MANIFEST)
    # An empty manifest marks the date incomplete until the last write.
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").parquet(path)
    specs = files_present(lines, catalog)
    for spec in catalog.values():
        table = snapshots.snapshot_path(out_root, run_date, spec.name)
        if spec not in specs and snapshots.path_exists(spark, table):  # left by an earlier run of another dump
            write_table_and_rejects(lines, spec, table, snapshots.rejects_path(out_root, run_date, spec.name))

    def run(spec: TableSpec) -> tuple[str, int, int]:
        return (spec.name, *ingest_table(spark, lines, spec, out_root, run_date, strict))

    counts = for_each_table(specs, run)
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_from_catalog(spark: SparkSession, lines: DataFrame, catalog_text: str, out_root: str, run_date: str) -> DataFrame:
    """Ingest the files that a JSON catalog describes (:func:`forumlake.catalog.load_catalog`) and list their columns.

    Returns one row per column of each table whose file has lines: its place,
    name and type, the table's rows and how many of them have a value there.
    """
    catalog = load_catalog(catalog_text)
    written = {row.table_name for row in ingest_dump(spark, lines, out_root, run_date, catalog=catalog).collect()}

    def columns(spec: TableSpec) -> DataFrame:
        counts = typed_table(spark, out_root, run_date, spec).agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(spec.columns)])
        rows = [
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.column).alias("column_name"), F.lit(f.sql_type).alias("data_type"), "n_rows", F.col(f"n{i}").alias("n_values"))
            for i, f in enumerate(spec.fields)
        ]
        return counts.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*rows)))

    schema = "table_name string, position int, column_name string, data_type string, n_rows bigint, n_values bigint"
    return reduce(DataFrame.unionByName, [columns(s) for s in catalog.values() if s.name in written], spark.createDataFrame([], schema))


def finish_run_date(spark: SparkSession, lines: DataFrame, out_root: str, run_date: str) -> DataFrame:
    """Return the date's manifest, first redoing the date if it has none."""
    if snapshots.is_complete(spark, out_root, run_date):
        return spark.read.parquet(snapshots.snapshot_path(out_root, run_date, snapshots.MANIFEST))
    return ingest_dump(spark, lines, out_root, run_date)


def all_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of every catalog file, without writing anything."""
    return union_all([rejected_lines(classify_lines(lines_of(lines, s), s)) for s in CATALOG.values()])


def quarantine(spark: SparkSession, lines: DataFrame, out_root: str, run_date: str) -> DataFrame:
    """Write every catalog file's rejected lines to the date's quarantine."""

    def write(spec: TableSpec) -> None:
        path = snapshots.rejects_path(out_root, run_date, spec.name)
        rejected_lines(classify_lines(lines_of(lines, spec), spec)).write.mode("overwrite").parquet(path)

    for_each_table(list(CATALOG.values()), write)
    return read_rejects(spark, out_root, run_date)


def read_rejects(spark: SparkSession, out_root: str, run_date: str) -> DataFrame:
    paths = [snapshots.rejects_path(out_root, run_date, s.name) for s in CATALOG.values()]
    present = [p for p in paths if snapshots.path_exists(spark, p)]
    schema = "file_name string, line_no bigint, line string, reason string"
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)


def typed_table(spark: SparkSession, out_root: str, run_date: str, spec: TableSpec) -> DataFrame:
    return snapshots.read_snapshot(spark, out_root, run_date, spec.name).select(
        *[F.col(c) for c in spec.columns]
    )
