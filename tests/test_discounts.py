"""Discount waits, the discount calendar and what the catalog leaves out, on small crawls worked out by hand."""

import datetime

import pytest
from helpers import make_folder

from pricewise.plans import catalog, discounts


def product(record_id, release, price="€100.00", **more):
    """A made-up product that costs 100 euros unless stated."""
    return {"record_id": record_id, "ps": {"ID": f"id-{record_id}", "Name": f"Game {record_id}", "ReleaseDate": release},
            "pp": {"formattedBasePrice": price, "Rating": None}, "gg": {"RatingPEGI": "12"}, **more}


def test_products_too_recent_to_judge_leave_the_risk_set(spark, data_dir, scratch_dir):
    # half price after 10 and 30 days; the third product is only 20 days old
    folder = make_folder(spark, f"{scratch_dir}/in", f"{data_dir}/sf0.001",
                         [product(1, "2025-01-01", "€80.00"), product(2, "2025-01-01", "€80.00"), product(3, "2025-10-12", "€80.00"),
                          product(4, None, "€80.00")],
                         [(1, "PlatPrices", 0, "2025-01-11", "40"), (2, "PlatPrices", 0, "2025-01-31", "40"),
                          (4, "PlatPrices", 0, "2025-01-31", "1")])
    rows = [tuple(r) for r in discounts.discount_survival(spark, folder).where("threshold = 50").orderBy("day").collect()]
    assert [r[:4] for r in rows] == [(50, 10, 1, 3), (50, 30, 1, 1)]
    assert [r[4] for r in rows] == pytest.approx([1 / 3, 1.0])


def test_calendar_lists_months_without_prices(spark, data_dir, scratch_dir):
    folder = make_folder(spark, f"{scratch_dir}/in", f"{data_dir}/sf0.001",
                         [product(1, "2025-01-01", "€80.00"), product(2, "2025-01-01", "€80.00")],
                         [(1, "PlatPrices", 0, "2025-01-11", "80"), (1, "PlatPrices", 1, "2025-01-12", "60"),
                          (2, "PlatPrices", 0, "2025-01-31", "80"), (2, "PlatPrices", 1, "2025-03-01", "40"),
                          (2, "PlatPrices", 2, "2024-12-01", "40")])
    rows = {(r.month, r.threshold): (r.observed, r.discounted, r.share)
            for r in discounts.discount_calendar(spark, folder).collect()}
    jan, feb, mar = (datetime.date(2025, m, 1) for m in (1, 2, 3))
    assert len(rows) == 15
    assert rows[jan, 25] == (2, 1, 0.5) and rows[jan, 33] == (2, 0, 0.0)
    assert rows[feb, 10] == (0, 0, None)
    assert rows[mar, 50] == (1, 1, 1.0)


def test_every_rejected_record_has_its_first_reason(spark, data_dir, scratch_dir):
    nameless = product(4, "2024-01-01", "€80.00")
    nameless["ps"] = {"ID": "id-4", "ReleaseDate": "2024-01-01"}
    copy = product(5, "2024-01-01", "€80.00")
    copy["ps"] = {"ID": "id-1", "ReleaseDate": "2024-01-01"}
    folder = make_folder(spark, f"{scratch_dir}/in", f"{data_dir}/sf0.001",
                         [product(1, "2024-01-01", "€80.00"), product(2, "2019-01-01", "€80.00"),
                          product(3, "2024-01-01", "€80.00"), nameless, copy],
                         [(i, "PlatPrices", 0, "2025-01-11", "40") for i in (1, 2, 4, 5)])
    reasons = {r.record_id: r.reason for r in catalog.catalog_rejects(spark, folder).collect()}
    # 3 has no price; 4 has no name; 5 has none either, but shares its store id with 1
    assert reasons == {2: "out_of_scope", 3: "incomplete", 4: "null_key"}
