"""Session settings the library relies on.

Day, month and year keys are UTC calendar periods, so every job pins the
session time zone to UTC before it builds a plan.  Jobs that persist
intermediate results or stream state do so under the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "spark.forumlake.output"


def use_utc(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    Reads ``spark.checkpoint.dir`` from the session.  When a local session
    names none, a folder in the warehouse is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works.  On a cluster that
    could be one machine's disk, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_forumlake_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where job entry points write their tables when no path is given.

    ``spark.forumlake.output`` when set, else a folder under the checkpoint
    root.
    """
    root = spark.conf.get(OUTPUT_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/forumlake_output"


def fresh_folder(parent: str, label: str) -> str:
    """A new, unused folder name under ``parent`` for one run."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
