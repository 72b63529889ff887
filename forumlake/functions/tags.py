"""Parsing of the stored tag string.

A post stores its tags as one string such as ``<a><b-c>``.  The list is
obtained by removing one leading ``<`` and one trailing ``>`` and splitting
at every ``><``.  This keeps every quirk of the stored value visible:
``''`` and ``<>`` give one empty tag, ``<a><a>`` gives ``a`` twice, text in
any other shape stays one tag as written, and NULL gives NULL (no tags).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor at the very start and end of the value, so a trailing
# line break is never mistaken for the end of the string.
_EDGE_BRACKETS = r"\A<|>\z"


def split_tags(tags: Column | str) -> Column:
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.split(F.regexp_replace(col, _EDGE_BRACKETS, ""), "><", -1)


def explode_tags(tags: Column | str) -> Column:
    """One row per tag occurrence; NULL tag strings give no row."""
    return F.explode(split_tags(tags))


def distinct_tags(tags: Column | str) -> Column:
    """The post's tag list with repeats removed (order of first occurrence)."""
    return F.array_distinct(split_tags(tags))
