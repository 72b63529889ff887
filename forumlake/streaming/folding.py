"""Folding the updates of a counting stream into one current row per key.

A stream in update mode stores, batch by batch, new values of the counts that
changed.  Without folding, those updates pile up::

    <root>/updates/batch=12/     counts changed by batch 12
    <root>/folded/through=9/     newest count of every key, as of batch 9

Readers take the newest complete fold and the updates after it, so they see
each key once whether or not a fold is being written.  What a fold replaces is
removed after the next one, when no reader that listed it should be left.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.streaming.feeds import latest_rows

_NUMBER = re.compile(r"(?:batch|through)=(\d+)$")


class UpdateStore:
    """The stored updates of one stream.  ``schema`` names ``keys`` and counts."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, fold_every: int = 10):
        self.spark, self.root, self.keys, self.schema, self.fold_every = spark, root.rstrip("/"), keys, schema, fold_every
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _fs_path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, part: str) -> dict[int, str]:
        """Complete folders of ``part`` by number."""
        base, fs = self._fs_path(f"{self.root}/{part}")
        names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
        found = {int(m.group(1)): f"{self.root}/{part}/{name}" for name in names if (m := _NUMBER.search(name))}
        return {n: p for n, p in found.items() if fs.exists(self._fs_path(p + "/_SUCCESS")[0])}

    def _current(self) -> tuple[int, list[str], list[str]]:
        """Last batch folded, and the folders of the fold and of later updates."""
        folds = self._complete("folded")
        last = max(folds, default=-1)
        return last, [folds[last]] if folds else [], [p for n, p in sorted(self._complete("updates").items()) if n > last]

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)
        self._made.add(path)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; a replayed one replaces itself.  For ``foreachBatch``."""
        self._write(batch.withColumn("batch", F.lit(batch_id)), f"{self.root}/updates/batch={batch_id}")
        if len(self._current()[2]) >= self.fold_every:
            self.fold()

    def read(self) -> DataFrame:
        """Each key with its newest counts."""
        _, folded, updates = self._current()
        if not folded + updates:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch int").parquet(*folded, *updates)
        return latest_rows(rows, self.keys, "batch").drop("batch")

    def fold(self) -> None:
        """Replace all updates stored so far by one row per key."""
        last, folded, updates = self._current()
        if updates:
            through = max(int(_NUMBER.search(p).group(1)) for p in updates)
            self._write(self.read().withColumn("batch", F.lit(through)), f"{self.root}/folded/through={through}")
            self.remove_replaced()
            self._replaced = folded + updates

    def remove_replaced(self) -> None:
        """Delete what earlier folds replaced, as far as this store wrote it itself."""
        for path in self._replaced:
            if path in self._made:
                folder, fs = self._fs_path(path)
                fs.delete(folder, True)
                self._made.discard(path)
        self._replaced = []
