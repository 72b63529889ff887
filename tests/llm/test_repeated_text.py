"""Repeated passages around cores that very many documents share; the texts are made up."""

import random

import pytest

from forumlake.llm import repeated_text


def brute_kept(texts):
    seen, kept = set(), []
    for text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept.append(bytes(c for c, g in zip(data, gone) if not g))
    return kept


@pytest.mark.parametrize("limit", [5, 100, 5000])
def test_a_line_in_every_document(spark, monkeypatch, limit):
    rng = random.Random(limit)
    line = "All rights to this invented text are reserved by nobody at all."
    long_line = line + " It may be copied, changed and given away without asking anyone first."
    texts = []
    for i in range(400):
        around = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(120))) for _ in range(3)]
        texts.append(around[0] + line + around[1] + (long_line if i % 3 else line * 3) + around[2] + (texts[rng.randrange(i)][:90] if i % 7 == 6 else ""))
    texts += texts[:30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    monkeypatch.setattr(repeated_text, "FREQUENT_PLACES", limit)
    found = {r.doc_id: r.kept for r in repeated_text.remove_repeats(rows).collect()}
    assert [bytes(found[i]) for i in range(len(texts))] == brute_kept(texts)
