"""Similarity join, periodic runs and hard negatives against brute-force versions on made-up rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from forumlake.llm import jobs
from forumlake.llm.common import stored
from forumlake.llm.hard_negatives import mine_hard_negatives
from forumlake.llm.periodic_runs import find_runs, word_runs
from forumlake.llm.similarity_join import similar_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, set_id string, label int"


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, root = [shingles(text) for _, text in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return sorted(((d, len(s), lowest.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def families():
    """Texts from one template around a similarity of 0.8, copies, a line that most texts share, and odd rows."""
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(3000)]
    shared = " ".join(words[:15])
    texts = [None, "", " \n", "one", "ONE", "one two three four", "a b c d e", "a b c d e f", "x " * 3000, "x " * 2999]
    for size in (8, 30, 60, 200):
        base = rng.sample(words, size)
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, size // 20 + 1)):
                text[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(text[rng.randint(0, size // 10) :]))
    texts += [f"{shared}\n{' '.join(rng.sample(words, rng.randint(5, 60)))}" for _ in range(60)]
    texts += texts[20:24] * 3
    rows = [(i * 3 % 1009, text) for i, text in enumerate(texts)]
    return rows + [(None, texts[12]), (5, texts[30]), (5, "repeated id with a text of its own")]


def test_components_match_brute_force(spark):
    rows = families()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(5)
    assert sorted(map(tuple, similar_components(docs).collect()), key=repr) == components(rows)


def test_components_when_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("forumlake.llm.similarity_join.BLOCK", 7)
    rows = families()[:110]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    assert sorted(map(tuple, similar_components(docs).collect()), key=repr) == components(rows)


@pytest.mark.parametrize("share", [0.002, 1])
def test_components_however_many_values_count_as_frequent(spark, monkeypatch, share):
    monkeypatch.setattr("forumlake.llm.similarity_join.HOT_SHARE", share)
    rows = families()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(5)
    assert sorted(map(tuple, similar_components(docs).collect()), key=repr) == components(rows)


def test_values_of_all_sets_are_shuffled_once(spark, monkeypatch):
    plans = {}

    def recorded(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr("forumlake.llm.similarity_join.stored", recorded)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if no table were small
    try:
        similar_components(spark.createDataFrame([(*r, "x", 1) for r in families()[:60]], DOCS)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    before_buckets = list(plans.values())[: list(plans).index("kept-parts") + 1]
    assert sum(plan.count("Exchange hashpartitioning(part#") for plan in before_buckets) == 1


def test_sets_keep_their_rarest_shingles_and_do_not_meet_by_a_common_line(spark, monkeypatch):
    tables = {}

    def recorded(df, label):
        tables[label] = stored(df, label)
        return tables[label]

    monkeypatch.setattr("forumlake.llm.similarity_join.stored", recorded)
    line = " ".join(f"common{i}" for i in range(40))
    rows = [(i, f"{line}\n{' '.join(f'w{i}x{j}' for j in range(40))}") for i in range(200)]
    found = similar_components(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i) for i in range(200)]
    assert tables["sets"].where("size(parts) > size / 5 + 1").isEmpty()
    assert tables["members"].isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "no partner at all for this text", "x", 1)]])
def test_components_without_links(spark, rows):
    found = similar_components(spark.createDataFrame(rows, DOCS)).collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(r[0], r[0]) for r in rows]


def runs_of(words, min_length=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in found.items())


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(500):
        kinds, n = rng.choice([1, 2, 3, 50]), rng.randint(0, 120)
        words = [str(rng.randrange(kinds)) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n else 0):
            start, period = rng.randrange(n), rng.randint(1, 20)
            for i in range(start + period, min(n, start + 60)):
                words[i] = words[i - period]
        start, end, period = word_runs(words)
        assert list(zip(start.tolist(), period.tolist(), end.tolist())) == runs_of(words)


def test_runs_and_collapsed_texts(spark):
    verse = "row row row your boat gently down the stream"
    long = " ".join(f"w{i % 7000}" for i in range(20000))
    rows = [(1, f"{verse}\n{verse} the end", "x", 1), (1, "ha " * 30 + "stop", "x", 1), (None, None, None, None), (2, "", "x", 1), (3, long, "x", 1)]
    found = {r.collapsed: (r.doc_id, [tuple(x) for x in r.runs]) for r in find_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[f"{verse} the end"] == (1, [(0, 18, 9)])
    assert found["ha stop"] == (1, [(0, 30, 1)])
    assert found[" ".join(f"w{i}" for i in range(7000))] == (3, [(0, 20000, 7000)])
    assert found[""][1] == []
    assert find_runs(spark.createDataFrame([], DOCS)).collect() == []


def test_run_summary_names_the_longest_run(spark):
    rows = [(1, "a b " * 6 + "c d " * 9, "x", 1), (2, None, "x", 1)]
    first, second = sorted(jobs.run_summary(spark.createDataFrame(rows, DOCS)).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 12, 18, 2, 9000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256


def negatives_of(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float))
    found = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            found += [(ids[a], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(hard, 1)]
    return sorted(tuple(map(int, r)) for r in found)


VECTORS = "vec_id long, embedding array<float>, label int, anchor_id long"


@pytest.mark.parametrize("shard_rows,block", [(100, 3), (10_000, 10_000)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, shard_rows, block):
    monkeypatch.setattr("forumlake.llm.hard_negatives.SHARD_ROWS", shard_rows)
    monkeypatch.setattr("forumlake.llm.hard_negatives.BLOCK_ANCHORS", block)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 5))
    rows = [(i, (centers[i % 6] + rng.normal(size=5) * 0.3).round(1).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(60)]  # ties
    odd = [(None, [0.0] * 5, 1), (2000, None, 1), (2050, [0.0] * 5, None), (2100, [1.0, None, 0.0, 0.0, 0.0], 1), (2150, [float("nan")] * 5, 1), (2200, [float("inf")] * 5, 1)]
    found = mine_hard_negatives(spark.createDataFrame([(*r, 7) for r in rows + odd + rows[:9]], VECTORS))
    assert sorted(map(tuple, found.collect())) == negatives_of(rows)


def test_hard_negatives_of_few_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS)).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1, 1)], VECTORS)).collect() == []
    rows = [(0, [1.0, 0.0], 1, 1), (1, [1.0, 0.0], 1, 1), (2, [0.9, 0.0], 2, 1), (3, [0.99, 0.0], 2, 1)]
    [found] = mine_hard_negatives(spark.createDataFrame(rows, VECTORS)).collect()
    assert tuple(found) == (0, 1, 1, 2, 65536, 58880)
