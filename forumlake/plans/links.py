"""Analyses of the post link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.tags import distinct_tags
from forumlake.operators.graph import connected_components, pagerank
from forumlake.operators.versions import latest_versions
from forumlake.plans.tags import _LATEST_POSTS_SQL, TAG_LIST_SQL

DUPLICATE_LINK = 3


def duplicate_clusters(post_links: DataFrame) -> DataFrame:
    """Posts joined by chains of duplicate links, as clusters.

    Links are undirected and may repeat; ``cluster_id`` is the smallest
    post id of the connected component, ``cluster_size`` its number of ids.
    """
    edges = post_links.where(F.col("link_type_id") == DUPLICATE_LINK).select(
        F.col("post_id").alias("src"), F.col("related_post_id").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .select(F.col("node").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size")
        .orderBy("post_id")
    )


DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE
e AS (SELECT post_id AS a, related_post_id AS b FROM post_links WHERE link_type_id = 3
      UNION SELECT related_post_id, post_id FROM post_links WHERE link_type_id = 3),
r(node, comp) AS (SELECT a, a FROM e UNION SELECT e.b, r.comp FROM r JOIN e ON e.a = r.node),
c AS (SELECT node, MIN(comp) AS cluster_id FROM r GROUP BY 1)
SELECT node AS post_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM c ORDER BY 1
"""


def linked_question_rank(post_links: DataFrame) -> DataFrame:
    """Link centrality: PageRank (damping 0.85) over all links between posts."""
    edges = post_links.select(F.col("post_id").alias("src"), F.col("related_post_id").alias("dst"))
    return pagerank(edges).select(F.col("node").alias("post_id"), "rank").orderBy(F.col("rank").desc(), "post_id")


def linked_questions_per_tag(post_links: DataFrame, posts: DataFrame) -> DataFrame:
    """How often a question of one tag links to a question of another tag.

    Each link id counts once.  Both ends must be current questions; each
    pairs every distinct tag of the linking question with every distinct
    tag of the linked one (a handful per link), per link type.  Links are
    de-duplicated on a narrow projection and tags are exploded per
    question before the joins, so a much-linked question adds one row per
    tag and link.
    """
    links = post_links.select("id", "post_id", "related_post_id", "link_type_id").dropDuplicates(["id"])
    q = latest_versions(posts, ["id", "post_type_id", "tags"]).where(F.col("post_type_id") == 1)
    tagged = q.select(F.col("id").alias("qid"), F.explode(distinct_tags("tags")).alias("tag"))
    src = tagged.select(F.col("qid").alias("post_id"), F.col("tag").alias("from_tag"))
    dst = tagged.select(F.col("qid").alias("related_post_id"), F.col("tag").alias("to_tag"))
    return (
        links.join(src, "post_id")
        .join(dst, "related_post_id")
        .groupBy("from_tag", "to_tag", "link_type_id")
        .agg(F.count(F.lit(1)).alias("n_links"))
        .orderBy(F.col("n_links").desc(), "from_tag", "to_tag", "link_type_id")
    )


LINKED_QUESTIONS_PER_TAG_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) id, post_id, related_post_id, link_type_id FROM post_links),
c AS {_LATEST_POSTS_SQL},
t AS (SELECT DISTINCT id AS qid, unnest({TAG_LIST_SQL}) AS tag FROM c WHERE post_type_id = 1 AND tags IS NOT NULL)
SELECT a.tag AS from_tag, b.tag AS to_tag, l.link_type_id, COUNT(*) AS n_links
FROM l JOIN t a ON a.qid = l.post_id JOIN t b ON b.qid = l.related_post_id
GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3
"""
