"""Dump reading, table writing and CSV reading."""

import json
import os

import pytest
from pyspark.sql import functions as F

from pricewise.sources import dump as D
from pricewise.sources.sinks import read_typed_csv, write_table

# made-up dump records: a full one, one with JSON nulls and numeric prices,
# one without providers or crawl list, and a second file
FIRST = [
    {"slug-a": {"Request": "games_ps5",
                "PSStore": {"ID": "X1", "Name": "Zeta", "Notices": [["Achats intégrés"]], "StarRatingAverage": 4.5},
                "GGDeals": {"GameName": "Zeta", "HowLong": {"main_story": 10},
                            "SalesHistory": [{"x": "2024-01-01", "y": "59.99"}, {"x": "2024-02-30", "y": "N/A"}]},
                "PlatPrices": {"formattedBasePrice": "€59.99",
                               "SalesHistory": [{"x": "2024-01-05", "y": 29.9}, {"x": None, "y": None}]}}},
    {"slug-b": {"Request": "dlcs_ps5", "PSStore": None, "GGDeals": {"IsPS4": 1, "SalesHistory": []},
                "PlatPrices": None}},
    {"slug-c": {}},
]
SECOND = [{"slug-d": {"Request": "games_ps4", "GGDeals": {"GameName": "Ça va", "SalesHistory": [{"x": "1/2/2023", "y": "0"}]}}}]


@pytest.fixture()
def dump_dir(scratch_dir):
    folder = os.path.join(scratch_dir, "dump")
    os.makedirs(folder)
    for name, items in (("catalog-dump-00001.json", FIRST), ("catalog-dump-00002.json", SECOND)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(items, fh, ensure_ascii=False)
    return folder


def test_dump_records_keep_order_providers_and_strip_histories(spark, dump_dir):
    records, _ = D.read_raw_dump(spark, dump_dir)
    rows = {(r.dump_file, r.dump_pos): r for r in records.collect()}
    assert sorted(rows) == [("catalog-dump-00001.json", 0), ("catalog-dump-00001.json", 1),
                            ("catalog-dump-00001.json", 2), ("catalog-dump-00002.json", 0)]
    a = rows[("catalog-dump-00001.json", 0)]
    assert (a.slug, a.request) == ("slug-a", "games_ps5")
    assert json.loads(a.ps_store) == FIRST[0]["slug-a"]["PSStore"]
    gg = json.loads(a.gg_deals)
    assert "SalesHistory" not in gg and gg["HowLong"] == {"main_story": 10}
    b = rows[("catalog-dump-00001.json", 1)]
    assert b.ps_store is None and b.plat_prices is None and json.loads(b.gg_deals) == {"IsPS4": 1}
    c = rows[("catalog-dump-00001.json", 2)]
    assert (c.slug, c.request, c.ps_store, c.gg_deals, c.plat_prices) == ("slug-c", None, None, None, None)
    assert json.loads(rows[("catalog-dump-00002.json", 0)].gg_deals)["GameName"] == "Ça va"
    assert records.select("record_id").distinct().count() == 4


def test_dump_price_points_one_row_per_entry(spark, dump_dir):
    records, points = D.read_raw_dump(spark, dump_dir)
    ids = {r.slug: r.record_id for r in records.collect()}
    got = sorted((r.record_id, r.provider, r.entry_pos, r.x, r.y) for r in points.collect())
    want = sorted([
        (ids["slug-a"], "GGDeals", 0, "2024-01-01", "59.99"), (ids["slug-a"], "GGDeals", 1, "2024-02-30", "N/A"),
        (ids["slug-a"], "PlatPrices", 0, "2024-01-05", "29.9"), (ids["slug-a"], "PlatPrices", 1, None, None),
        (ids["slug-d"], "GGDeals", 0, "1/2/2023", "0")])
    assert got == want


def test_write_table_round_trip_and_format_check(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a,b", ["x", "y"], 2.5), (2, None, None, None), (3, 'q"uote', [], -1.0)],
                               "id int, name string, tags array<string>, price double")
    write_table(df, f"{scratch_dir}/p", "PARQUET")
    assert sorted(spark.read.parquet(f"{scratch_dir}/p").collect()) == sorted(df.collect())
    write_table(df, f"{scratch_dir}/c", "csv")
    back = read_typed_csv(spark, f"{scratch_dir}/c", "id int, name string, tags string, price double")
    got = {r.id: (r.name, r.tags, r.price) for r in back.collect()}
    assert got == {1: ("a,b", "x,y", 2.5), 2: (None, None, None), 3: ('q"uote', None, -1.0)}
    with pytest.raises(ValueError):
        write_table(df, f"{scratch_dir}/x", "xlsx")


def test_dump_read_matches_per_file_parse(spark, dump_dir):
    # the position inside each file restarts at 0 and follows the array order
    records, _ = D.read_raw_dump(spark, dump_dir)
    order = [r.slug for r in records.orderBy("dump_file", "dump_pos").collect()]
    assert order == ["slug-a", "slug-b", "slug-c", "slug-d"]
    assert records.where(F.col("fetched_at").isNull()).count() == 0


def test_price_history_csv_round_trip(spark, scratch_dir):
    import datetime as dt

    from pricewise.sources.sinks import unpack_price_history

    hist = "array<struct<date:date,price:double>>"
    df = spark.createDataFrame(
        [(1, [(dt.date(2024, 1, 1), 59.99), (dt.date(2024, 2, 1), 29.9)]), (2, []), (3, None)],
        f"record_id bigint, price_history {hist}")
    write_table(df, f"{scratch_dir}/h", "csv")
    back = read_typed_csv(spark, f"{scratch_dir}/h", "record_id bigint, price_history string")
    rows = {r.record_id: r for r in back.collect()}
    assert rows[2].price_history is None and rows[3].price_history is None
    unpacked = {r.record_id: r.h for r in back.select("record_id", unpack_price_history(F.col("price_history")).alias("h")).collect()}
    assert [(e.date, e.price) for e in unpacked[1]] == [(dt.date(2024, 1, 1), 59.99), (dt.date(2024, 2, 1), 29.9)]
    assert unpacked[2] is None


def test_two_slugs_of_one_object_are_two_records(spark, scratch_dir):
    both = {slug: {"GGDeals": {"GameName": slug, "SalesHistory": [{"x": "2024-01-01", "y": "5"}]}} for slug in ("one", "two")}
    with open(os.path.join(scratch_dir, "catalog-dump-00001.json"), "w", encoding="utf-8") as fh:
        json.dump([both], fh)
    records, points = D.read_raw_dump(spark, scratch_dir)
    ids = {r.record_id for r in records.collect()}
    assert len(ids) == 2 and {p.record_id for p in points.collect()} == ids


def test_unreadable_csv_value_raises(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("record_id,base_price\n1,nine\n")
    with pytest.raises(Exception, match="nine|MALFORMED"):
        read_typed_csv(spark, path, "record_id long, base_price double").collect()
