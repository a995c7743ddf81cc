"""Typed reload of exported tables: what comes back, what counts as changed, and what raises."""

import os
import random

import pytest

from pricewise.operators.compare import profile_changes
from pricewise.plans import catalog
from pricewise.sources.schemas import FEATURE_SCHEMA, schema_without
from pricewise.sources.sinks import read_typed_csv, write_table

SCHEMA = "id string, name string, n int, big bigint, x double"


def test_text_comes_back_as_it_was(spark, scratch_dir):
    rng = random.Random(5)
    texts = ["  lead and trail\t", 'q"uo""te', "a,b;c", "line\nbreak", "carriage\r\nreturn", "é is not é", "#no comment",
             "\\", '\\"', '"', "null", "NaN", ",", "'", " ", None]
    texts += ["".join(rng.choices(' ,"\\\n\r\taé', k=6)) for _ in range(100)]
    rows = [(str(i), t, i, 2**60 + i, i / 7) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    back = read_typed_csv(spark, write_table(table, f"{scratch_dir}/t", "csv"), SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert {r["column_name"]: r["changed"] for r in profile_changes(table, back, "id").collect()} == dict.fromkeys(table.columns, 0)


def test_changes_are_counted_by_column(spark):
    before = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", None, 3), (None, "n", None), ("gone", "z", 5)],
                                   "id string, name string, n int")
    after = spark.createDataFrame([("a", "X", 1), ("b", None, 2), ("c", None, 4), (None, "n", None), ("new", None, None)],
                                  "id string, name string, n int")
    got = {r["column_name"]: (r["data_type"], r["non_null"], r["nulls"], r["changed"]) for r in profile_changes(before, after, "id").collect()}
    assert got == {"id": ("string", 4, 1, 2), "name": ("string", 2, 3, 4), "n": ("int", 3, 2, 3)}


@pytest.mark.parametrize("text", ["id,n\na,twelve\n", "id,n\na,1.5\n", "id,n\na,99999999999\n", "id,m\na,1\n", "n,id\n1,a\n", "id,n,more\na,1,2\n"])
def test_bad_values_and_changed_headers_raise(spark, scratch_dir, text):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception):
        read_typed_csv(spark, path, "id string, n int").collect()


def test_reloaded_feature_table_keeps_every_value(spark, data_dir):
    rows = catalog.reload_feature_table(spark, f"{data_dir}/sf0.001").collect()
    declared = dict(part.split() for part in map(str.strip, FEATURE_SCHEMA.split(",")))
    found = {r["column_name"]: r["data_type"] for r in rows}
    assert len(declared) == 68 and declared["is_ps5"] == "int"
    assert found in (declared, {k: v for k, v in declared.items() if k != "is_ps5"})
    assert {r["changed"] for r in rows} == {0}
    assert len({r["non_null"] + r["nulls"] for r in rows}) == 1 and rows[0]["non_null"] > 0


def test_reloaded_catalog_keeps_lists_and_histories(spark, data_dir):
    rows = catalog.reload_store_catalog(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 41 and {r["changed"] for r in rows} == {0}


def test_schema_without_a_column():
    assert schema_without("a int, b string,\n c double", "b") == "a int, c double"
