"""Loading raw XML files that no catalog describes.

The lines themselves tell each file's attributes and their types.  Where the
source means another type than its values suggest, a correction names it.  Each
file becomes a typed table and gets a catalog entry, with which later dumps can
be ingested strictly::

    <root>/<run_date>/<table>/            the file's records
    <root>/<run_date>/_catalog/<table>/   its entry, for ``forumlake.catalog.load_catalog``
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.catalog import Field, TableSpec, catalog_json
from forumlake.sources.snapshots import read_snapshot, snapshot_path, write_snapshot
from forumlake.sources.xml_infer import infer_xml_schema
from forumlake.sources.xml_lines import LINE_COLUMNS, convertible_records

CATALOG_FOLDER = "_catalog"
#: The forum's tag file writes some references as text and its count as a small number.
CORRECTIONS = {"Tags.xml": {"Count": "int", "Id": "string", "TagName": "string", "ExcerptPostId": "string", "WikiPostId": "string"}}
RESULT = "file_name string, attribute string, data_type string, n_rows bigint, n_values bigint, n_failed bigint"


def _snake(name: str) -> str:
    words = re.sub(r"([a-z0-9])([A-Z])|([A-Z])([A-Z][a-z])", r"\1\3_\2\4", name)
    return re.sub(r"\W", "_", words).lower()


def _distinct(names: list[str]) -> list[str]:
    """The names in snake case; those that would then repeat get a number."""
    found: list[str] = []
    for name in map(_snake, names):
        number, free = 2, name
        while free in found:
            free, number = f"{name}_{number}", number + 1
        found.append(free)
    return found


def discovered_specs(lines: DataFrame, corrections: dict[str, dict[str, str]]) -> tuple[list[TableSpec], dict[tuple[str, str], int]]:
    """A spec for every file, and how many records have each attribute."""
    found = infer_xml_schema(lines).collect()  # one row per attribute of a file, not per record
    files: dict[str, list] = {}
    for row in found:
        files.setdefault(row.file_name, []).append(row)
    specs = []
    for (file_name, rows), table in zip(files.items(), _distinct([f.removesuffix(".xml") for f in files])):
        types = corrections.get(file_name, {})
        columns = _distinct([r.attribute for r in rows])
        fields = [Field(r.attribute, c, types.get(r.attribute, r.inferred_type), False) for r, c in zip(rows, columns)]
        specs.append(TableSpec(table, file_name, tuple(fields)))
    return specs, {(r.file_name, r.attribute): r.n_present for r in found}


def ingest_undeclared(spark: SparkSession, lines: DataFrame, root: str, run_date: str, corrections: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Write a table and a catalog entry for every file in ``lines``.

    ``corrections`` gives types by file and attribute.  A value that does not
    convert becomes NULL and its record stays.  Returns one row per file and
    attribute: its column's type, the file's records, and how many values
    converted and how many did not.
    """
    specs, present = discovered_specs(lines, CORRECTIONS if corrections is None else corrections)
    found = []
    for spec in specs:
        write_snapshot(convertible_records(lines.where(F.col("file_name") == spec.file_name).select(*LINE_COLUMNS), spec), root, run_date, spec.name)
        entry = spark.createDataFrame([(catalog_json({spec.name: spec}),)], "entry string")
        entry.coalesce(1).write.mode("overwrite").text(f"{snapshot_path(root, run_date, CATALOG_FOLDER)}/{spec.name}")
        table = read_snapshot(spark, root, run_date, spec.name)
        n_rows, *filled = table.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in spec.columns]).first()
        for field, n in zip(spec.fields, filled):
            found.append((spec.file_name, field.attribute, field.sql_type, n_rows, n, present[spec.file_name, field.attribute] - n))
    return spark.createDataFrame(found, RESULT)
