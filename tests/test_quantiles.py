import math
import random

from forumlake.operators.quantiles import exact_quantiles


def _nearest_rank(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = 3000 if g == 0 else rng.randint(1, 40)
        for _ in range(n):
            rows.append((g, rng.choice([rng.randint(-50, 50), rng.randint(-(10**12), 10**12)])))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in range(6):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        assert got[g]["p50"] == _nearest_rank(vals, 0.5)
        assert got[g]["p90"] == _nearest_rank(vals, 0.9)
    assert 9 not in got, "a group with only NULL values has no row"


def test_single_value_and_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (2, 3), (2, 3), (2, 4)], "g int, v bigint")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got == {1: (1, 5, 5), 2: (4, 3, 4)}
