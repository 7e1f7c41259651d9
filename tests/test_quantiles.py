"""The distributed exact quantile against a brute-force ranking, and the approximate bound."""

import math
import random

import pytest

from ledgerline.operators.quantiles import approx_quantile, discrete_quantile


def brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(round(q * len(vals), 9)))
    return vals[k - 1]


def _groups(seed, n_groups, sizes):
    rng = random.Random(seed)
    rows = []
    for g in range(n_groups):
        n = rng.choice(sizes)
        for _ in range(n):
            kind = rng.random()
            if kind < 0.05:
                v = None
            elif kind < 0.35:
                v = float(rng.randint(0, 20))
            else:
                v = rng.lognormvariate(0, 2)
            rows.append((f"g{g}", v))
    rows.append(("ties", 7.0))
    rows += [("ties", 7.0)] * 500
    rows.append(("single", 3.5))
    rows.append(("nulls", None))
    return rows


@pytest.mark.parametrize("max_exact_rows", [100_000, 50])
@pytest.mark.parametrize("q", [0.999, 0.5, 0.9])
def test_grouped_exact_quantile_matches_brute_force(spark, q, max_exact_rows):
    rows = _groups(7, 6, [1, 3, 999, 1000, 1001, 4000])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.threshold for r in discrete_quantile(df, "v", ["g"], q=q, max_exact_rows=max_exact_rows, grid=8).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    want = {g: brute(vs, q) for g, vs in by_group.items() if brute(vs, q) is not None}
    assert got == want


def test_global_exact_quantile_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.lognormvariate(0, 3) for _ in range(20_000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = discrete_quantile(df, "v", q=0.999, max_exact_rows=100).collect()
    assert [r.threshold for r in got] == [brute(values, 0.999)]


def test_exact_quantile_of_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert discrete_quantile(df, "v").collect() == []


def test_approx_quantile_rank_error_is_bounded(spark):
    rng = random.Random(5)
    values = [rng.expovariate(1.0) for _ in range(50_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    t = approx_quantile(df, "v", q=0.999).collect()[0].threshold
    ranks = sorted(values)
    k = math.ceil(0.999 * len(values))
    rank = ranks.index(t) + 1
    assert abs(rank - k) <= 0.001 * len(values)


def test_exact_quantile_where_most_values_are_equal(spark):
    values = [5.0] * 3000 + [float(i) / 1000 for i in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.5, 0.01):
        assert [r.threshold for r in discrete_quantile(df, "v", q=q, max_exact_rows=10, grid=4).collect()] == [brute(values, q)]
