"""Benchmark items found in documents, against a plain search; the texts are made up."""

import random
import re

from forumlake.llm.decontaminate import find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_items_match_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["Ab", "c", "d", "é", "F7"]) for _ in range(n))
    shared = text(12)
    items = [(i, shared + " " + text(i % 4)) for i in range(300)] + [(1000 + i, text(rng.randrange(16))) for i in range(30)] + [(2000, None), (2001, "-"), (2001, text(3))]
    docs = [text(rng.randrange(60)) + rng.choice(["", " " + shared, ", " + (rng.choice(items)[1] or "")]) + " " + text(5) for _ in range(60)] + ["", None, shared, shared]
    windows = {}
    for item, content in items:
        w = words(content)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found) == len(docs)
    for i, content in enumerate(docs):
        w, hit, ids = words(content), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(w), len(hit), sorted(ids)), i
