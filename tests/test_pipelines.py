"""Resumable landing, streaming merge, deduplication and split laws."""

from datetime import date

from pyspark.sql import functions as F

from pricewise.ml.prepare import assign_folds, class_weights, split_train_test
from pricewise.operators.association import cramers_v_from_counts
from pricewise.operators.dedup import merge_on
from pricewise.operators.history import merge_price_histories
from pricewise.operators.targets import THRESHOLDS, days_col
from pricewise.plans import streams
from pricewise.plans.context import CatalogContext
from pricewise.sources.tables import PRICE_POINTS_SCHEMA, read_table
from pricewise.streaming import histories as S


def test_stream_merge_equals_batch_merge(spark, data_dir, scratch_dir):
    pts = read_table(spark, f"{data_dir}/odd", "price_points")
    src = f"{scratch_dir}/feed"
    # arrival in three files, late rows first, then a restart before the last file lands
    parts = [pts.where(F.col("entry_pos") % 3 == k) for k in (2, 0, 1)]
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{src}/part{i}")
    out = f"{scratch_dir}/stream"
    S.run_history_merge(spark, f"{src}/*", out)
    parts[2].write.parquet(f"{src}/part2")
    S.run_history_merge(spark, f"{src}/*", out)
    got = {(r.record_id, r.date): r.price for r in S.current_history(spark, out).collect()}
    want = {(r.record_id, r.date): r.price for r in merge_price_histories(pts).collect()}
    assert got == want


def test_late_entries_and_restarts_change_running_counts(spark, scratch_dir):
    attrs = spark.createDataFrame(
        [(1, date(2020, 1, 1), 100.0), (2, date(2020, 1, 1), 40.0), (3, None, 40.0), (4, date(2020, 1, 1), None), (5, date(2020, 1, 1), 10.0)],
        "record_id bigint, release_date date, base_price double")
    arrivals = [
        # record 1 halves its price; 2 is cheap before release only; 3 and 4 lack a date or price; 9 is unknown
        [(1, "GGDeals", 0, "2020-02-01", "50"), (2, "GGDeals", 0, "2019-12-31", "10"), (3, "GGDeals", 0, "2020-02-01", "1"),
         (4, "GGDeals", 0, "2020-02-01", "1"), (9, "GGDeals", 0, "2020-02-01", "1")],
        # the tracker corrects that day of record 1, and a delivery comes twice
        [(1, "PlatPrices", 0, "2020-02-01", "90"), (2, "GGDeals", 1, "2020-03-01", "10"), (2, "GGDeals", 1, "2020-03-01", "10")],
        # a deals entry that loses its day changes nothing; 10 * (1 - 33 / 100) is just below 6.70 in double precision
        [(1, "GGDeals", 7, "2020-02-01", "1"), (5, "PlatPrices", 0, "2020-01-01", "6.70")]]
    counts = []
    for i, entries in enumerate(arrivals):
        spark.createDataFrame([(*e, None) for e in entries], PRICE_POINTS_SCHEMA).write.parquet(f"{scratch_dir}/feed/part{i}")
        for _ in range(2):  # a restart without new files counts nothing again
            S.run_discount_counts(spark, f"{scratch_dir}/feed/*", attrs, f"{scratch_dir}/counts")
        counts.append({r.threshold: r.reached for r in S.running_counts(spark, f"{scratch_dir}/counts").collect()})
    assert counts == [{10: 1, 25: 1, 33: 1, 50: 1, 75: 0},
                      {10: 2, 25: 1, 33: 1, 50: 1, 75: 1},
                      {10: 3, 25: 2, 33: 1, 50: 1, 75: 1}]


def test_running_counts_equal_batch_metrics(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/odd"
    got = {r.threshold: r.reached for r in streams.streaming_discount_counts(spark, folder, scratch_dir).collect()}
    metrics = CatalogContext(spark, folder).discounts()
    want = metrics.agg(*[F.count(days_col(t)).alias(str(t)) for t in THRESHOLDS]).first().asDict()
    assert got == {int(t): n for t, n in want.items()}


def test_merge_fills_each_column_from_most_complete_rows(spark):
    df = spark.createDataFrame(
        [("k", 1, None, 3, ("f", 2)), ("k", 2, 5, None, ("f", 1)), (None, 9, 9, 9, ("f", 0))],
        "key string, a int, b int, c int, _order struct<f:string,p:int>")
    rows = merge_on(df, "key", ["key", "a", "b", "c"]).collect()
    assert [(r.key, r.a, r.b, r.c) for r in rows] == [("k", 2, 5, 3)]


def test_split_and_fold_laws(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "record_id bigint, label int")
    a = {r.record_id: r.split for r in split_train_test(df, "label", 42).collect()}
    b = {r.record_id: r.split for r in split_train_test(df.repartition(7), "label", 42).collect()}
    assert a == b
    for lab in (0, 1):
        members = [i for i, lb in rows if lb == lab]
        test = sum(1 for i in members if a[i] == "test")
        assert abs(test - 0.2 * len(members)) <= 1
    train = split_train_test(df, "label", 42).where(F.col("split") == "train")
    folds = assign_folds(train, "label", 42).groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    w = {r.label: (r.rows, r.weight) for r in class_weights(train, "label").collect()}
    n = sum(v[0] for v in w.values())
    assert all(abs(rows_ * weight - n / 2) < 1e-9 for rows_, weight in w.values())


def test_cramers_v_hand_computed():
    # perfectly associated 2 x 2 table with Yates' correction
    cells = [("a", "x", 50), ("b", "y", 50)]
    v = cramers_v_from_counts(cells)
    chi2 = 4 * (25 - 0.5) ** 2 / 25
    phi2 = max(0.0, chi2 / 100 - 1 / 99)
    rc = 2 - 1 / 99
    assert abs(v - (phi2 / (rc - 1)) ** 0.5) < 1e-12
    assert cramers_v_from_counts([("a", "x", 10)]) == 0.0


def test_cramers_v_matrix_matches_per_table_formula(spark):
    import itertools
    import random

    from pricewise.operators.association import cramers_v_matrix

    rng = random.Random(11)
    rows = []
    for i in range(300):
        two = rng.choice(["u", "v"])
        other = "p" if (two == "u") ^ (rng.random() < 0.2) else "q"
        many = rng.choice(["a", "b", "c", "d", None])
        rows.append((two, other, many, "same", rng.choice(["x", "y", "y", "z"])))
    cols = ["two", "other", "many", "constant", "skewed"]
    df = spark.createDataFrame(rows, "two string, other string, many string, constant string, skewed string")
    got = {(r.column_a, r.column_b): r.value for r in cramers_v_matrix(df, cols).collect()}
    assert len(got) == len(cols) ** 2
    for a, b in itertools.product(cols, cols):
        if a == b:
            assert got[(a, b)] == 1.0
            continue
        counts = {}
        for row in rows:
            key = tuple("0" if v is None else v for v in (row[cols.index(a)], row[cols.index(b)]))
            counts[key] = counts.get(key, 0) + 1
        want = cramers_v_from_counts([(x, y, o) for (x, y), o in counts.items()])
        assert abs(got[(a, b)] - want) < 1e-9, (a, b, got[(a, b)], want)


def test_mixed_association_matrix_matches_brute_force(spark):
    import math
    import random

    import pandas as pd

    from pricewise.operators.association import mixed_association_matrix

    rng = random.Random(7)
    rows = []
    for i in range(200):
        a = rng.choice([1.0, 2.0, 2.0, 3.0, 5.0])
        b = a * 2 + rng.random() if i % 5 else -a
        rows.append((i, a, b, rng.choice(["x", "y", "z"]), "p" if a > 2 else "q"))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c string, d string")
    got = {(r.column_a, r.column_b): r.value
           for r in mixed_association_matrix(df, "id", ["a", "b"], ["c", "d"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "a", "b", "c", "d"])
    assert math.isclose(got[("a", "b")], pdf["a"].rank().corr(pdf["b"].rank()), rel_tol=1e-9)
    for cat in ("c", "d"):
        for num in ("a", "b"):
            y = pdf[num]
            ssb = sum(len(g) * (g.mean() - y.mean()) ** 2 for _, g in y.groupby(pdf[cat]))
            eta = math.sqrt(ssb / ((y - y.mean()) ** 2).sum())
            assert math.isclose(got[(cat, num)], eta, rel_tol=1e-9) and got[(num, cat)] == got[(cat, num)]
    assert got[("c", "d")] == got[("d", "c")] and got[("a", "a")] == 1.0
