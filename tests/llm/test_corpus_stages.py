"""Pipeline stages on made-up documents: families of near copies, boilerplate among copies, and clashing columns."""

import random
from collections import Counter

from pyspark.sql import functions as F

from forumlake.llm.line_quality import clean_documents, judge_documents
from forumlake.llm.mixing import apply_mix
from forumlake.llm.near_duplicates import drop_near_duplicates, duplicate_classes, unit_elements

DOCS = "doc_id long, text string, source string, kept string, common_lines int, times int, id int, version int, n long"


def documents(spark, texts):
    """Columns besides id, text and source have names that the stages might use themselves."""
    return spark.createDataFrame([(i, text, "host", "clash", i, i, i, i, i) for i, text in enumerate(texts)], DOCS).repartition(4)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))  # digits would not count


def test_line_over_the_limit_goes_however_many_copies_there_are(spark):
    rng = random.Random(1)
    texts = [f"{prose(rng, 60)}\nall rights reserved by the host" for _ in range(60)]
    texts += [texts[0]] * 200
    found = clean_documents(documents(spark, texts))
    assert found.columns == DOCS.replace(",", "").split()[::2]
    assert found.count() == 260 and found.where(F.col("text").contains("rights")).isEmpty()
    few = judge_documents(documents(spark, texts[:40] + [texts[0]] * 200))
    assert few.where("common_lines is not null").isEmpty()


def test_mix_keeps_clashing_columns(spark):
    found = apply_mix(documents(spark, ["one two three", "four five", None]))
    assert found.where("kept = 'clash' and times = doc_id").count() == found.count() > 0


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for size, changes in ((150, 12), (150, 3), (40, 2)):
        base = prose(rng, size).split()
        for _ in range(120):
            text = list(base)
            for _ in range(rng.randint(0, changes)):
                text[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(text))
    sets, root = [set(unit_elements(t).tolist()) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    docs = documents(spark, texts)
    found = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    wrong = sum(found[i] != find(i) for i in range(len(texts)))
    assert wrong <= 0.02 * len(texts), Counter(found.values()).most_common(5)
    assert drop_near_duplicates(docs).count() == len(set(found.values()))
