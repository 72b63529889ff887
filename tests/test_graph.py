import random

import numpy as np
import pytest

from forumlake.operators.graph import connected_components, pagerank
from forumlake.plans.links import duplicate_clusters


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges += [(500, 500), (7, 7), (1000, 1001), (1001, 1000)]
    nodes = {x for e in edges for x in e}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _components(edges, nodes)


def test_a_vertex_between_two_roots_joins_them(spark):
    edges = [(0, 6), (2, 9), (5, 9), (6, 8), (7, 8), (7, 9)]
    got = sorted(tuple(r) for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect())
    assert got == [(n, 0) for n in (0, 2, 5, 6, 7, 8, 9)]


def test_many_small_random_graphs_match_union_find(spark):
    rng = random.Random(8)
    edges = []
    for graph in range(400):  # side by side in one edge list, each with its own ids
        n, at = rng.randint(3, 12), 100 * graph
        edges += [(at + rng.randrange(n), at + rng.randrange(n)) for _ in range(rng.randint(2, 14))]
    found = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == _components(edges, {x for e in edges for x in e})


def test_a_hub_is_one_component(spark):
    edges = spark.range(1, 5000).selectExpr("id as src", "0L as dst")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_ranks_that_do_not_converge_raise(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=2)


def test_duplicate_clusters_use_duplicate_links_only(spark):
    rows = [(1, 10, 11, 3), (2, 11, 12, 3), (3, 12, 13, 1), (4, 20, 20, 3), (5, 12, 10, 3)]
    links = spark.createDataFrame(rows, "id bigint, post_id bigint, related_post_id bigint, link_type_id int")
    got = sorted(tuple(r) for r in duplicate_clusters(links).collect())
    assert got == [(10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 1)]


def _pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    links = {(a, b) for a, b in edges if a != b}
    out = {}
    for a, b in links:
        out.setdefault(a, []).append(b)
    m = np.zeros((n, n))
    dangling = np.zeros(n)
    for a in nodes:
        if a in out:
            for b in out[a]:
                m[idx[b], idx[a]] = 1.0 / len(out[a])
        else:
            dangling[idx[a]] = 1.0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + dangling @ r / n)
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(120)] + [(41, 41), (1, 2), (1, 2), (50, 1)]
    nodes = {x for e in edges for x in e}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _pagerank(edges, nodes)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
