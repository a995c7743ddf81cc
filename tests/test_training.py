"""Training: shared fits, saved models and their reports."""

import random
import threading

import pytest

from pricewise.ml import evaluate as EV
from pricewise.plans import models as M
from tests.helpers import make_folder

ROLES = {"numeric_continuous": ["price"], "categorical_cols": ["tier"]}


@pytest.fixture()
def products(spark):
    """Made-up products: cheap ones wait for months, dear ones for years; some have no price."""
    rows = [(i, None if i % 17 == 0 else float(i), "aa" if i % 3 else None, "months" if i < 100 else "years") for i in range(200)]
    return spark.createDataFrame(rows, "record_id long, price double, tier string, label string")


def test_fit_report_shows_the_gap_between_training_and_test(spark):
    schema = "label int, prediction int"
    train = spark.createDataFrame([(1, 1), (0, 0), (1, 1), (0, 0)], schema)
    test = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 1)], schema)
    rows = {r["class"]: r for r in EV.fit_report(train, test).collect()}
    assert set(rows) == {"0", "1", "macro avg", "weighted avg"}
    assert all((r.train_accuracy, r.test_accuracy, r.gap, r.overfitting) == (1.0, 0.5, 0.5, True) for r in rows.values())
    assert rows["1"].support == 2 and rows["weighted avg"].recall == 0.5


def test_residual_report_counts_every_row(spark):
    pred = spark.createDataFrame([(10, 10.0), (20, 10.0), (30, 50.0)], "actual int, predicted double")
    rows = EV.residual_report(pred).orderBy("bin").collect()
    assert len(rows) == 50 and sum(r["count"] for r in rows) == 3
    assert (rows[0].lower, rows[0].n, rows[0].mae) == (-20.0, 3, pytest.approx(10.0))
    assert rows[0].rmse == pytest.approx((500 / 3) ** 0.5) and rows[0].r2 == pytest.approx(1 - 500 / 200)


def test_split_ranks_labels_that_are_already_derived(spark, data_dir, scratch_dir):
    records = [{"record_id": i, "ps": {"Name": f"Game {i}", "ReleaseDate": "2022-01-01"}, "pp": {"BasePrice": "20"}} for i in range(3)]
    folder = make_folder(spark, scratch_dir, f"{data_dir}/sf0.001", records, [(0, "PlatPrices", 0, "2022-03-01", "5")])
    split = M.split_train_test(spark, folder)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "y#" not in plan and "plat_prices" not in plan
    assert split.columns == ["record_id", "label", "split"]
