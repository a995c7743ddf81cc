"""Discount targets over catalog rows that hold their own price history."""

import datetime as dt

from pyspark.sql import functions as F

from pricewise.operators import targets as T
from pricewise.session import materialize


def test_histories_out_of_nested_lists_are_not_broadcast(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, 20.0, [(dt.date(2024, 1, 11), 10.0), (dt.date(2024, 1, 5), 15.0)]), (2, day, 20.0, None)]
    catalog = materialize(spark, spark.createDataFrame(
        rows, "record_id long, release_date date, base_price double, price_history array<struct<date:date,price:double>>"))
    found = T.discount_metrics(catalog.select("record_id", F.inline("price_history")), catalog)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    days = {r["record_id"]: (r["days_to_25_percent_discount"], r["days_to_50_percent_discount"]) for r in found.collect()}
    assert days == {1: (4, 10), 2: (None, None)}
