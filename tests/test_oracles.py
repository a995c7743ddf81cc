"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import pathlib

import duckdb
import pytest

from pricewise.plans import catalog, discounts, histories, records, reports
from pricewise.plans.sql import read_sql

CASES = {
    "merged_price_history": (histories.merge_price_histories, ["record_id", "date"]),
    "history_span": (histories.history_span, ["record_id"]),
    "lowest_history_price": (histories.lowest_price, ["record_id"]),
    "history_update_cadence": (histories.update_cadence, ["record_id"]),
    "history_price_drops": (histories.price_drop_count, ["record_id"]),
    "history_feed_quality": (histories.history_quality, ["record_id"]),
    "raw_column_profile": (reports.profile_columns, ["table_name", "column_name"]),
    "record_trophy_count": (records.conform_trophies, ["record_id"]),
    "record_content_counts": (records.conform_counts, ["record_id"]),
    "record_download_size": (records.conform_download_size, ["record_id"]),
    "record_difficulty": (records.conform_difficulty, ["record_id"]),
    "record_playtime": (records.conform_playtime, ["record_id"]),
    "record_release_date": (records.conform_release_date, ["record_id"]),
    "record_identity": (records.conform_identity, ["record_id"]),
    "record_review_scores": (records.conform_review_scores, ["record_id"]),
    "record_vr_flag": (records.conform_vr_flag, ["record_id"]),
    "record_base_price": (records.conform_base_price, ["record_id"]),
    "record_days_to_discount": (histories.days_to_discount, ["record_id"]),
    "record_wait_category": (histories.wait_category, ["record_id"]),
    "record_discount_labels": (histories.discount_labels, ["record_id"]),
    "record_days_to_first_price": (histories.days_to_first_record, ["record_id"]),
    "record_price_amplitude": (histories.price_amplitude, ["record_id"]),
    "record_early_discount": (histories.early_discount_flags, ["record_id"]),
    "discount_depth_summary": (reports.discount_summary, ["threshold"]),
    "wait_class_shares": (reports.wait_class_distribution, ["threshold", "category"]),
    "release_overview": (reports.release_summary, []),
    "base_price_segments": (reports.price_segment_counts, ["segment"]),
    "store_rating_overview": (reports.rating_summary, []),
    "download_size_ranges": (reports.size_distribution, ["size_range"]),
    "price_history_overview": (reports.history_summary, []),
    "numeric_field_summary": (reports.describe_numeric, ["column_name"]),
    "record_platforms": (records.conform_platforms, ["record_id"]),
    "console_platform_mix": (reports.platform_mix, []),
    "mean_price_by_age_rating": (reports.mean_price_by_rating, ["dimension", "value"]),
    "category_shares": (reports.category_distribution, ["dimension", "value"]),
    "series_dlc_overview": (reports.series_dlc_summary, []),
    "price_and_wait_histograms": (reports.price_histogram, ["series", "bin"]),
    "record_flags": (records.conform_flags, ["record_id"]),
    "binary_flag_shares": (reports.flag_shares, ["flag"]),
    "history_reject_counts": (histories.history_rejects, ["provider", "reason"]),
    "discount_reach_by_day": (discounts.discount_survival, ["threshold", "day"]),
    "monthly_discount_shares": (discounts.discount_calendar, ["month", "threshold"]),
    "catalog_left_out": (catalog.catalog_rejects, ["record_id"]),
}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in sorted(pathlib.Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("sql_name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, sql_name, scale):
    job, keys = CASES[sql_name]
    folder = f"{data_dir}/{scale}"
    got = [r.asDict() for r in job(spark, folder).collect()]
    want = _duck(folder, read_sql(sql_name))
    assert len(got) == len(want)
    index = {tuple(r[k] for k in keys): r for r in want}
    for row in got:
        ref = index[tuple(row[k] for k in keys)]
        for col, val in row.items():
            assert _same(val, ref[col]), (sql_name, col, row, ref)
