import numpy as np
import pandas as pd

from pricewise.functions.stats import percentile_rank, quantiles
from tests.helpers import plan_text


def test_percentile_rank_shares_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 5.0), (5, None)], "id int, v double")
    got = {r.id: r.rank for r in percentile_rank(df, "v", "rank").collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_percentile_rank_does_not_depend_on_partitioning(spark):
    rows = [(i, float((i * 7919) % 101)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v double")
    a = {r.id: r.rank for r in percentile_rank(df.repartition(1), "v", "rank").collect()}
    b = {r.id: r.rank for r in percentile_rank(df.repartition(13), "v", "rank").collect()}
    assert a == b
    # brute force: average rank of ties divided by n
    values = sorted(v for _, v in rows)
    for i, v in rows[:50]:
        below = sum(1 for x in values if x < v)
        ties = sum(1 for x in values if x == v)
        assert abs(a[i] - (below + (ties + 1) / 2) / len(values)) < 1e-12


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = {r.p: r.q for r in quantiles(df, "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    q1, q3 = got[0.25], got[0.75]
    assert (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) == (-2.75, 9.25)


def test_grouped_quantiles_match_numpy(spark):
    import numpy as np
    rows = [(g, float(v)) for g in ("a", "b") for v in np.random.default_rng(1).integers(0, 50, 301 if g == "a" else 40)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.q for r in quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for gg, v in rows if gg == g])
        for p in (0.1, 0.5, 0.9):
            assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-9


def test_percentile_rank_of_hot_and_missing_values(spark):
    # half of the rows share one value, which takes the broadcast way; a tenth have none
    rows = [(i, None if i % 10 == 0 else 5.0 if i % 2 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r.rank for r in percentile_rank(df, "v", "rank").collect()}
    want = pd.Series({i: v for i, v in rows}, dtype="float64").rank(pct=True)
    assert len(got) == 3000
    for i, rank in want.items():
        assert got[i] is None if np.isnan(rank) else abs(got[i] - rank) < 1e-12


def test_grouped_quantiles_broadcast_nothing(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0)], "g string, v double")
    found = quantiles(df, "v", [0.5], by=["g"])
    assert "Broadcast" not in plan_text(found)
    assert {r.g: r.q for r in found.collect()} == {"a": 2.0, "b": 2.0}
