"""Profiling and integrity checks of the curated forum tables.

Each check reads every table once with a single aggregate (all columns'
NULL counts, moments and extremes in one pass) and reshapes the one-row
result into one row per column with ``inline``; nothing is collected to
the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.catalog import CATALOG, TABLE_NAMES
from forumlake.operators.columns import row_digest

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

PROFILE_SCHEMA = (
    "table_name string, column_name string, data_type string, n_rows bigint, n_nulls bigint, "
    "mean double, stddev double, min_value string, max_value string"
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _text_expr(expr: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampType):
        return f"date_format({expr}, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"CAST({expr} AS STRING)"


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, rows, NULLs, mean, deviation, extremes.

    The aggregate and the reshaping are written as SQL expressions, which
    the JVM parses once; building thousands of column objects from Python
    would cost more than running the query on a small table.
    """
    fields = df.schema.fields
    aggs = ["count(1) AS __rows"]
    rows = []
    for i, f in enumerate(fields):
        c = f"`{f.name.replace('`', '``')}`"
        numeric = isinstance(f.dataType, NUMERIC)
        aggs += [
            f"count_if({c} IS NULL) AS __nulls{i}",
            (f"CAST(avg({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)") + f" AS __mean{i}",
            (f"CAST(stddev_samp({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)") + f" AS __sd{i}",
            _text_expr(f"min({c})", f.dataType) + f" AS __lo{i}",
            _text_expr(f"max({c})", f.dataType) + f" AS __hi{i}",
        ]
        rows.append(
            f"struct({_lit(table_name)} AS table_name, {_lit(f.name)} AS column_name, "
            f"{_lit(f.dataType.simpleString())} AS data_type, __rows AS n_rows, __nulls{i} AS n_nulls, "
            f"__mean{i} AS mean, __sd{i} AS stddev, __lo{i} AS min_value, __hi{i} AS max_value)"
        )
    return df.agg(*[F.expr(a) for a in aggs]).selectExpr(f"inline(array({', '.join(rows)}))")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [profile_table(df, name) for name, df in tables.items()])


def _profile_sql() -> str:
    parts = []
    for t in TABLE_NAMES:
        for f in CATALOG[t].fields:
            c = f'"{f.column}"'
            numeric = f.sql_type in ("bigint", "int")
            mean = f"AVG({c})" if numeric else "CAST(NULL AS DOUBLE)"
            sd = f"STDDEV_SAMP({c})" if numeric else "CAST(NULL AS DOUBLE)"
            if f.sql_type == "timestamp":
                lo = f"strftime(timezone('UTC', MIN({c})), '%Y-%m-%d %H:%M:%S.%f')"
                hi = f"strftime(timezone('UTC', MAX({c})), '%Y-%m-%d %H:%M:%S.%f')"
            else:
                lo, hi = f"CAST(MIN({c}) AS VARCHAR)", f"CAST(MAX({c}) AS VARCHAR)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.column}' AS column_name, '{f.sql_type}' AS data_type, "
                f"COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_nulls, CAST({mean} AS DOUBLE) AS mean, "
                f"CAST({sd} AS DOUBLE) AS stddev, {lo} AS min_value, {hi} AS max_value FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile_sql()


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column the catalog declares required."""
    frames = []
    for name, df in tables.items():
        required = CATALOG[name].required_columns
        aggs = ["count(1) AS __rows"] + [f"count_if(`{c}` IS NULL) AS __n{i}" for i, c in enumerate(required)]
        rows = [
            f"struct({_lit(name)} AS table_name, {_lit(c)} AS column_name, __rows AS n_rows, "
            f"__n{i} AS n_nulls, __n{i} = 0 AS passed)"
            for i, c in enumerate(required)
        ]
        frames.append(df.agg(*[F.expr(a) for a in aggs]).selectExpr(f"inline(array({', '.join(rows)}))"))
    return reduce(lambda a, b: a.unionByName(b), frames)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"COUNT(*) - COUNT(\"{c}\") AS n_nulls, COUNT(*) = COUNT(\"{c}\") AS passed FROM {t}"
    for t in TABLE_NAMES
    for c in CATALOG[t].required_columns
)


def _hash_sums(df: DataFrame) -> DataFrame:
    """Per column, the exact sum of its values' 64-bit hashes."""
    sums = df.agg(*[F.sum(F.xxhash64(_q(c)).cast("decimal(20,0)")).alias(f"__h{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__h{i}").alias("hash_sum")) for i, c in enumerate(df.columns)])
    return sums.select(F.inline(pairs))


def check_round_trip(spark: SparkSession, tables: dict[str, DataFrame], scratch: str) -> DataFrame:
    """Write each table under ``scratch``, read it back, compare per column.

    ``same_type``: the column keeps its name, position and type.
    ``same_stats``: rows, NULLs and extremes are equal before and after, and
    so is an exact sum over the values' hashes, which does not depend on how
    files are split.  Equal values have an equal mean and deviation.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    def write(name: str) -> str:
        path = f"{scratch.rstrip('/')}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        return path

    # The writes are independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        paths = dict(zip(tables, pool.map(write, list(tables))))
    frames = []
    for name, df in tables.items():
        back = spark.read.parquet(paths[name])
        after = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(back.schema.fields)}
        same_type = {f.name: after.get(f.name) == (i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}
        stats = ["n_rows", "n_nulls", "min_value", "max_value", "hash_sum"]
        p1 = profile_table(df, name).join(_hash_sums(df), "column_name").alias("a")
        p2 = profile_table(back, name).join(_hash_sums(back), "column_name").alias("b")
        same = reduce(lambda x, y: x & y, [F.col(f"a.{s}").eqNullSafe(F.col(f"b.{s}")) for s in stats])
        typed = F.create_map(*[x for c, ok in same_type.items() for x in (F.lit(c), F.lit(ok))])
        frames.append(
            p1.join(p2, ["table_name", "column_name"], "left").select(
                "table_name",
                "column_name",
                F.coalesce(typed[F.col("column_name")], F.lit(False)).alias("same_type"),
                F.coalesce(same, F.lit(False)).alias("same_stats"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, distinct ids, ids carried by 2+ distinct rows.

    Rows are first grouped on the first column and a digest of the whole row
    (copies collapse map-side, and no text is shuffled), then the distinct
    rows are grouped on the first column.
    """
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        rows = df.groupBy(_q(key).alias("__id"), row_digest(df).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
        per_id = rows.groupBy("__id").agg(
            F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions")
        )
        frames.append(
            per_id.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
                F.count("__id").alias("n_distinct_ids"),
                F.count_if(F.col("__id").isNotNull() & (F.col("__versions") >= 2)).alias("n_conflicting_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
  (SELECT COUNT(*) FROM {t}) AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
  (SELECT COUNT(DISTINCT "{CATALOG[t].columns[0]}") FROM {t}) AS n_distinct_ids,
  (SELECT COUNT(*) FROM (SELECT "{CATALOG[t].columns[0]}" FROM (SELECT DISTINCT * FROM {t})
     WHERE "{CATALOG[t].columns[0]}" IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)) AS n_conflicting_ids"""
    for t in TABLE_NAMES
)

# Reference columns and the table whose ids they point at.
REFERENCES = (
    ("posts", "parent_id", "posts"),
    ("posts", "accepted_answer_id", "posts"),
    ("posts", "owner_user_id", "users"),
    ("posts", "last_editor_user_id", "users"),
    ("comments", "post_id", "posts"),
    ("comments", "user_id", "users"),
    ("votes", "post_id", "posts"),
    ("votes", "user_id", "users"),
    ("badges", "user_id", "users"),
    ("post_history", "post_id", "posts"),
    ("post_history", "user_id", "users"),
    ("post_links", "post_id", "posts"),
    ("post_links", "related_post_id", "posts"),
    ("tags", "excerpt_post_id", "posts"),
)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """For each reference column: non-NULL references and those to no row.

    References are counted per distinct value first, so a value used by a
    tenth of a table (one hot post) is a single row in the anti-join.
    """
    targets = {t: tables[t].select(F.col("id").alias("__target")).distinct() for t in ("posts", "users")}
    frames = []
    for table, column, target in REFERENCES:
        refs = (
            tables[table]
            .where(_q(column).isNotNull())
            .groupBy(_q(column).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        matched = refs.join(targets[target], refs["__v"] == targets[target]["__target"], "left")
        frames.append(
            matched.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_refs"),
                F.coalesce(F.sum(F.when(F.col("__target").isNull(), F.col("__n"))), F.lit(0))
                .cast("bigint")
                .alias("n_dangling"),
            ).select(F.lit(f"{table}.{column}").alias("reference"), "n_refs", "n_dangling")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS reference,
  (SELECT COUNT({c}) FROM {t}) AS n_refs,
  (SELECT COUNT(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {g} WHERE id IS NOT NULL))
    AS n_dangling"""
    for t, c, g in REFERENCES
)
