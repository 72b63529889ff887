"""Column-level reshaping used when tables come from untyped sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace all column names in order; the count must match.

    Only safe after a read with a declared schema, where the column order
    is known; a wrong count raises instead of mislabelling columns.
    """
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def retype(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place; a value that does not fit becomes NULL."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()})


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values, each led by its length so that different rows give different texts."""
    values = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)
