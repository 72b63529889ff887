"""Text helpers that need Python's Unicode support.

Unicode NFKC normalization and full case folding (``str.casefold``, which
maps for example 'ß' to 'ss') have no JVM built-in in Spark, so these run
as vectorized pandas UDFs over one string column; everything around them
stays in Spark's JVM operators.

The module registers itself with cloudpickle to be shipped by value, so
Python workers can run these functions without the package being
installed on every executor.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words are maximal runs of Unicode letters, decimal digits and apostrophes.
WORD_PATTERN = r"[\p{L}\p{Nd}']+"


def _casefold(values: pd.Series) -> pd.Series:
    return values.map(str.casefold, na_action="ignore")


def _location_key(values: pd.Series) -> pd.Series:
    def key(v: str):
        k = " ".join(unicodedata.normalize("NFKC", v).casefold().split())
        return k or None

    return values.map(key, na_action="ignore")


def casefold(col: Column | str) -> Column:
    """Full Unicode case folding of a string column (NULL stays NULL)."""
    return F.pandas_udf(_casefold, T.StringType())(col)


def location_key(col: Column | str) -> Column:
    """NFKC form, case-folded, trimmed, inner white space collapsed; '' gives NULL."""
    return F.pandas_udf(_location_key, T.StringType())(col)


def words(col: Column | str) -> Column:
    """Array of the words of a (case-folded) string; NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)
