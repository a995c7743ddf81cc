"""Ranks, top lists and summaries of a few made-up products, with values worked out by hand."""

import math

import pytest

from pricewise.plans import features, histories, models, reports
from tests.helpers import by_id, make_folder, plan_text


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    recs = [
        {"record_id": 1, "ps": {"Name": "A", "Publisher": "Tidewater", "ReleaseDate": "2025-07-24", "StarRatingTotalCount": 100,
                                "StarRatingAverage": 4.5}, "pp": {"formattedBasePrice": "€40.00"}},
        {"record_id": 2, "ps": {"Name": "B", "Publisher": "Moonfield", "ReleaseDate": "2025-10-22", "StarRatingTotalCount": 100,
                                "StarRatingAverage": 4.5}, "gg": {"DLCsCount": 2}, "pp": {"formattedBasePrice": "€40.00"}},
        {"record_id": 3, "ps": {"Name": "C", "Publisher": "Tidewater", "StarRatingAverage": 5}},
        {"record_id": 4, "ps": {"Name": "D", "StarRatingTotalCount": 500, "StarRatingAverage": 3}},
    ]
    points = [(1, "GGDeals", 0, "2025-08-24", "30"),  # day 31
              (2, "GGDeals", 0, "2025-10-21", "10"), (2, "GGDeals", 1, "2025-10-22", "42")]  # the day before release, and release
    return make_folder(spark, str(tmp_path_factory.mktemp("ranked")), f"{data_dir}/sf0.001", recs, points)


def test_popularity_ranks_share_ties(spark, folder):
    got = by_id(features.popularity_score(spark, folder))
    # votes rank 0.625, 0.625, 0.25, 1; votes a day (1, 10, 0, 500) rank 0.5, 0.75, 0.25, 1
    assert {i: (r["popularity_score"], r["popularity_category"]) for i, r in got.items()} == {
        1: (57.5, "medium"), 2: (67.5, "high"), 3: (25.0, "low"), 4: (100.0, "very_high")}
    assert got[3]["log_pssstore_stars_rating_count"] is None
    assert got[4]["log_pssstore_stars_rating_count"] == pytest.approx(math.log(501))


def test_top_products_break_ties_by_record(spark, folder):
    rows = reports.top_products(spark, folder).collect()
    assert sorted((r.list_name, r["rank"], r.record_id, r.votes) for r in rows) == [
        ("best_rated", 1, 1, 100), ("best_rated", 2, 2, 100), ("best_rated", 3, 4, 500),
        ("most_voted", 1, 4, 500), ("most_voted", 2, 1, 100), ("most_voted", 3, 2, 100)]


def test_top_publishers_leave_out_nulls(spark, folder):
    rows = reports.top_publishers(spark, folder).collect()
    assert sorted((r.list_name, r["rank"], r.value.lower(), r["count"]) for r in rows) == [
        ("all", 1, "tidewater", 2), ("all", 2, "moonfield", 1), ("with_dlc", 1, "moonfield", 1)]


def test_early_discounts_end_with_their_window(spark, folder):
    got = by_id(histories.early_discount_flags(spark, folder))
    columns = ["discount_pct_at_30d", "discount_pct_at_60d", "has_5pct_discount_at_30d", "has_10pct_discount_at_60d"]
    assert [got[1][c] for c in columns] == [None, 25.0, 0, 1]
    assert [got[2][c] for c in columns] == [-5.0, -5.0, 0, 0]
    assert [got[4][c] for c in columns] == [None, None, 0, 0]


def test_quartiles_interpolate_between_values(spark, folder):
    got = by_id(reports.describe_numeric(spark, folder), "column_name")
    votes = got["pssstore_stars_rating_count"]
    assert [votes[c] for c in ("count", "min", "q1", "median", "q3", "max")] == [3, 100, 100, 100, 300, 500]
    assert votes["mean"] == pytest.approx(700 / 3) and votes["stddev"] == pytest.approx(400 / math.sqrt(3))
    empty = got["metacritic_critic_score"]
    assert empty["count"] == 0 and all(empty[c] is None for c in ("mean", "stddev", "min", "q1", "median", "q3", "max"))


def test_price_spread_joins_no_tables(spark, folder):
    spread = reports.top_publisher_price_spread(spark, folder)
    assert "Join" not in plan_text(spread)
    assert {r.publisher.lower(): (r.priced, r.q1, r.median, r.upper_whisker, r.outliers) for r in spread.collect()} == {
        "tidewater": (1, 40.0, 40.0, 40.0, 0), "moonfield": (1, 40.0, 40.0, 40.0, 0)}


def test_outlier_report_joins_no_tables(spark, folder):
    report = models.outlier_report(spark, folder)
    assert "Join" not in plan_text(report)
    votes = {r.stage: r for r in report.where("feature = 'pssstore_stars_rating_count'").collect()}
    # quartiles of 100, 100, 500 are 100 and 300, so the upper fence is 600
    assert [(votes[s]["q3"], votes[s]["upper"], votes[s]["outliers"]) for s in ("before", "after")] == [(300.0, 600.0, 0)] * 2
