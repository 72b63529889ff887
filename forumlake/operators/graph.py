"""Iterative graph algorithms on edge DataFrames.

Both algorithms are rounds of joins and aggregates over an edge list; no
vertex's neighbourhood is ever collected into one row or task: a hub's
edges are reduced with partial aggregates, and its minimum is broadcast to
them (:mod:`forumlake.operators.skew`).  Each round's result is written to
the shared checkpoint folder, which cuts the lineage so that a lost
executor recomputes at most one round; tables of earlier rounds are
deleted once they are superseded.

* :func:`connected_components` alternates the large-star and small-star
  operations (Kiveris et al., "Connected Components in MapReduce and
  Beyond", 2014), which converge in O(log^2 n) rounds and end with every
  vertex pointing at the smallest vertex of its component.
* :func:`pagerank` is the power iteration with uniform teleport and the
  rank of vertices without out-edges spread evenly over all vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.skew import attach_groups
from forumlake.session import checkpoint_root, fresh_folder


def _store(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written to a new folder of shared storage and read back, and the folder."""
    path = fresh_folder(checkpoint_root(df.sparkSession), "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _drop(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`_store`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return attach_groups(edges, low, "u", edges.count())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _lowest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    j = _lowest(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    members = j.select(F.col("v").alias("u"), "m").unionByName(j.select("u", "m"))
    return members.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether the edges form stars: every vertex points at one other, which points nowhere."""
    repeated = edges.groupBy("u").count().where("count > 1").select("u")
    chained = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u")
    return repeated.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of the undirected edge list.

    ``edges`` has columns ``src`` and ``dst``.  The component id is the
    smallest node id of the component; a node with only self-loops is its
    own component.
    """
    spark = edges.sparkSession
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    e, path = _store(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        large, large_path = _store(_large_star(e))
        small, small_path = _store(_small_star(large))
        _drop(spark, path)
        _drop(spark, large_path)
        e, path = small, small_path
        if _settled(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return nodes.join(e.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """(node, rank) for the directed graph of ``edges`` (``src``, ``dst``).

    Nodes are every id in either column.  Repeated edges count once and
    self-loops are dropped.  Iterates until the L1 change of a round is
    below ``tolerance`` and raises if that takes more than
    ``max_iterations`` rounds; ranks sum to 1.  Each round's ranks are
    stored (a round reads the previous ranks twice, so an uncut plan
    would double in size every round), and one small action over the
    table measures the change and the rank held by nodes without
    out-edges.
    """
    spark = edges.sparkSession
    nodes, _ = _store(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    out_links, _ = _store(links.join(degree, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("share")))
    has_out = degree.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks, path = _store(nodes.join(has_out, "node", "left").select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    teleport = (1.0 - damping) / n
    for _ in range(max_iterations):
        inflow = (
            out_links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        base = teleport + damping * dangling / n
        new = (
            ranks.join(inflow, "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        new, new_path = _store(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))).alias("dangling"),
        ).first()
        _drop(spark, path)
        ranks, path = new.select("node", "has_out", "rank"), new_path
        dangling = stats["dangling"] or 0.0
        if (stats["delta"] or 0.0) < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iterations} rounds")
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
