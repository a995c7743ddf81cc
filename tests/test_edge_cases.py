"""Hand-computed boundary cases for conforming, history and target rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pricewise.functions.text import parse_ymd, trim_space
from pricewise.operators import association as A
from pricewise.operators import publishers as P
from pricewise.plans import catalog, features, histories, records
from pricewise.plans.context import CatalogContext
from tests.helpers import by_id, make_folder, plan_text

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("crawl"))
    recs = [
        # the worked example: notices give four local players, prices 40 / 30 / 20
        {"record_id": 1, "request": "games_ps5",
         "ps": {"ID": "X-001", "Name": "Moon Harbor", "Publisher": "Tidewater Europe Ltd.",
                "ReleaseDate": "2023-01-01", "Notices": [["De 1 à 4 joueurs"]]},
         "gg": {"RatingPEGI": "7", "Tags": "Puzzle, Horror", "SeriesCount": 3.7, "DLCsCount": "-1",
                "HowLong": {"main_story": 10, "main_plus_extra": 20, "completionist": 40},
                "MetacriticScore": {"score": 81, "user_score": 8.7}},
         "pp": {"formattedBasePrice": "€40.00", "VoiceLang": "[\"en\",\"fr_CA\",\"fr\",\"xx\"",
                "Bronze": 10, "Silver": -1, "Gold": 2, "PS5Size": 1000, "PS4Size": -1}},
        # store name is JSON null (a present key wins), impossible store date (no fallback)
        {"record_id": 2, "request": "games_ps4",
         "ps": {"Name": None, "ReleaseDate": "2023-02-30", "Publisher": "Foo (Bar)"},
         "gg": {"GameName": "A", "MetacriticScore": {"user_score": "8.7"}},
         "pp": {"ReleaseDate": "2023-01-05", "formattedBasePrice": "FREE", "Bronze": -1, "Silver": -1,
                "Gold": -1, "Platinum": -1, "PS5Size": 5}},
        # store name missing: falls back; comma decimal price is unreadable; online-only notice only
        {"record_id": 3, "request": "dlcs_ps5",
         "ps": {"Publisher": "Édité GmbH", "Notices": [["Jeu en ligne requis"]]},
         "gg": {"GameName": "B"}, "pp": {"formattedBasePrice": "19,99€"}},
        {"record_id": 4, "request": "bundles_ps5", "ps": {"Publisher": "Foo (Bar) Inc."},
         "pp": {"formattedBasePrice": "NOT_FOUND", "error": 3}},
        {"record_id": 5, "request": None, "pp": {"formattedBasePrice": "€120.00"}},
    ]
    pts = [
        (1, "GGDeals", 0, "2023-01-01", "40"), (1, "GGDeals", 1, "2023-01-31", "38"),
        (1, "GGDeals", 2, "2023-04-02", "20"), (1, "PlatPrices", 0, "2023-01-31", "30"),
        (1, "PlatPrices", 1, "2023-02-30", "5"), (1, "PlatPrices", 2, "2023-04-02", "-1"),
        (1, "PlatPrices", 2, "2023-04-02", "-1"),
        (4, "GGDeals", 0, "2023-13-01", "33.456"), (4, "GGDeals", 1, "garbage", "N/A"),
        (5, "GGDeals", 0, "2024-01-01", "70"), (5, "GGDeals", 1, "2024-02-01", "NaN"),
    ]
    return make_folder(spark, out, f"{data_dir}/sf0.001", recs, pts)


def test_identity_and_dates(spark, folder):
    got = by_id(records.conform_identity(spark, folder))
    assert got[2]["game_name"] is None and got[3]["game_name"] == "B"
    dates = by_id(records.conform_release_date(spark, folder))
    assert dates[1]["release_date"] == D(2023, 1, 1) and dates[2]["release_date"] is None


def test_base_price_rules(spark, folder):
    got = by_id(records.conform_base_price(spark, folder))
    assert got[1]["base_price"] == 40.0 and got[2]["base_price"] == 0.0 and got[3]["base_price"] is None
    assert got[4]["base_price"] == 33.46 and not got[4]["repaired"]
    assert got[5]["base_price"] == 70.0 and got[5]["repaired"]


def test_numbers_counts_and_trophies(spark, folder):
    counts = by_id(records.conform_counts(spark, folder))
    assert (counts[1]["series_count"], counts[1]["dlcs_count"], counts[2]["series_count"]) == (3, -1, 0)
    troph = by_id(records.conform_trophies(spark, folder))
    assert troph[1]["trophies_count"] == 12 and troph[2]["trophies_count"] is None
    play = by_id(records.conform_playtime(spark, folder))
    assert (play[1]["hours_main_story"], play[1]["hours_completionist"]) == (10, 10)
    reviews = by_id(records.conform_review_scores(spark, folder))
    assert reviews[1]["metacritic_critic_userscore"] == 80 and reviews[2]["metacritic_critic_userscore"] is None
    size = by_id(records.conform_download_size(spark, folder))
    assert size[1]["download_size"] == 1000 and size[2]["download_size"] is None


def test_play_modes_and_platforms(spark, folder):
    local = by_id(records.conform_local_play(spark, folder))
    assert (local[1]["has_local_multiplayer"], local[1]["local_multiplayer_max_players"]) == (1, 4)
    online = by_id(records.conform_online_play(spark, folder))
    assert (online[3]["has_online_multiplayer"], online[3]["online_multiplayer_max_players"], online[3]["is_online_only"]) == (0, 0, 0)
    plat = by_id(records.conform_platforms(spark, folder))
    assert (plat[2]["is_ps4"], plat[2]["is_ps5"], plat[2]["is_dlc"]) == (1, 0, 0)
    assert plat[3]["is_dlc"] == 1 and plat[4]["is_ps5"] is None and plat[5]["is_dlc"] is None


def test_languages_genres_publishers(spark, folder):
    langs = by_id(records.conform_languages(spark, folder))
    assert langs[1]["voice_languages"] == ["English", "French"]
    genres = by_id(records.conform_genres(spark, folder))
    assert genres[1]["genres"] == ["Puzzle"]
    pubs = by_id(records.normalize_publishers(spark, folder))
    assert pubs[2]["publisher"] == "foo (bar" and pubs[3]["publisher"] == "édité" and pubs[4]["publisher"] == "foo"


def test_history_and_targets(spark, folder):
    merged = {(r.record_id, r.date): r.price for r in histories.merge_price_histories(spark, folder).collect()}
    assert merged == {(1, D(2023, 1, 1)): 40.0, (1, D(2023, 1, 31)): 30.0, (1, D(2023, 4, 2)): 20.0,
                      (5, D(2024, 1, 1)): 70.0}
    days = by_id(histories.days_to_discount(spark, folder))
    assert [days[1][f"days_to_{t}_percent_discount"] for t in (10, 25, 33, 50, 75)] == [30, 30, 91, 91, None]
    waits = by_id(histories.wait_category(spark, folder))
    assert waits[1]["days_to_50_percent_discount_category"] == "0-3_mois"
    span = by_id(histories.history_span(spark, folder))
    assert span[2]["entry_count"] == 0 and span[1]["entry_count"] == 3


def test_price_category_segments(spark, data_dir):
    from pyspark.sql import functions as F

    from pricewise.operators.features import price_category_column
    df = spark.createDataFrame([(7.99,), (7.995,), (8.0,), (151.0,), (None,), (-1.0,)], "base_price double")
    got = [r[0] for r in df.select(price_category_column()["price_category"]).collect()]
    assert got == ["0 - 7.99", None, "8 - 14.99", "40+", None, None]
    assert features  # module imports


def test_wait_and_label_boundaries(spark):
    from pyspark.sql import functions as F

    from pricewise.operators.targets import label_columns, wait_class
    df = spark.createDataFrame([(91, 800), (92, 800), (731, 800), (732, 800), (None, 729), (None, 730)],
                               "d int, age int")
    got = [r[0] for r in df.select(wait_class(F.col("d"), F.col("age"))).collect()]
    assert got == ["0-3_mois", "3-6_mois", "1-2_ans", "jamais_ou_plus", "moins_de_2_ans_sans_baisse", "jamais_ou_plus"]
    out = spark.createDataFrame([(364, 400), (365, 400), (None, 365), (None, 364)], "days_to_50_percent_discount int, age int") \
        .withColumn("days_to_75_percent_discount", F.lit(None).cast("int")) \
        .withColumn("days_to_33_percent_discount", F.lit(None).cast("int"))
    got = [r[0] for r in out.select(label_columns(F.col("age"))["has_50_percent_discount_before_1_year"]).collect()]
    assert got == [1, 0, 0, None]


def test_without_release_date_there_are_no_days_to_the_first_price(spark, data_dir, scratch_dir):
    records_in = [{"record_id": 1, "ps": {"Name": "A"}}, {"record_id": 2, "ps": {"Name": "B", "ReleaseDate": "2023-01-01"}}]
    points = [(i, "GGDeals", 0, "2023-01-11", "20") for i in (1, 2)]
    folder = make_folder(spark, scratch_dir, f"{data_dir}/sf0.001", records_in, points)
    got = by_id(histories.days_to_first_record(spark, folder))
    assert (got[1]["days_to_first_price_record"], got[2]["days_to_first_price_record"]) == (None, 10)


def test_two_inputs_with_equal_file_names_are_both_landed(spark, data_dir, scratch_dir):
    folders = [make_folder(spark, f"{scratch_dir}/{i}", f"{data_dir}/sf0.001", [{"record_id": i, "ps": {"Name": "A"}}], [])
               for i in (1, 2)]
    landed = [[r.record_id for r in catalog.land_raw_dump(spark, f).collect()] for f in [*folders, folders[0]]]
    assert landed == [[1], [2], [1]]


def test_white_space_of_any_kind_is_trimmed_from_tags(spark):
    rows = spark.createDataFrame([("\t Action \n",), (" a b ",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(trim_space(F.col("t"))).collect()] == ["Action", "a b", "", None]


def test_associations_of_a_class_with_numbers_and_categories(spark):
    rows = [(1, 1.0, "a"), (1, 3.0, "a"), (0, 5.0, "b"), (0, 7.0, "b"), (None, 100.0, "c"), (1, None, "a"), (0, None, "b")]
    df = spark.createDataFrame(rows, "y int, x double, c string")
    # group means 2 and 6 around 4: 16 of the squares' sum of 20 lies between the groups
    [ratio] = A.correlation_ratio_by_class(df, ["x"], "y").collect()
    assert (ratio["feature"], ratio["pairs"], round(ratio["eta"], 9)) == ("x", 4, round((16 / 20) ** 0.5, 9))
    [v] = A.cramers_v_with(df, ["c"], "y").collect()
    assert (v["feature"], v["pairs"]) == ("c", 6)
    assert v["v"] == pytest.approx(A.cramers_v_from_counts([("1", "a", 3), ("0", "b", 3)]))


def test_publisher_tiers_equal_a_scan_of_all_fragments(spark):
    tiers = [("aa", 2, "tide"), ("aaa", 1, "moon harbor"), ("indie", 3, "é"), ("indie", 3, "ox"), ("aa", 2, "tide"), ("none", 4, None)]
    names = ["Tidewater", "Moon Harbor Tide", "moon", "CAFÉ", "Fox", "o x", "", None, "Tidewater"]
    df = spark.createDataFrame(list(enumerate(names)), "record_id long, publisher string")
    got = by_id(P.with_tier(df, spark.createDataFrame(tiers, "tier string, priority int, fragment string")))
    for i, name in enumerate(names):
        hits = [(p, t) for t, p, f in tiers if name is not None and f is not None and f in name.lower()]
        assert got[i]["publisher_category"] == ("unknown" if name is None else min(hits)[1] if hits else "other"), name
    assert [got[i]["publisher_category"] for i in (0, 1, 2, 3)] == ["aa", "aaa", "other", "indie"]


def test_publisher_tiers_have_no_row_limit(spark):
    tiers = spark.range(60_000).select(F.lit("aa").alias("tier"), F.lit(2).alias("priority"), F.format_string("studio %06d", "id").alias("fragment"))
    df = spark.createDataFrame([(1, "The Studio 059999 Group"), (2, "Studio 060000")], "record_id long, publisher string")
    got = by_id(P.with_tier(df, tiers))
    assert (got[1]["publisher_category"], got[2]["publisher_category"]) == ("aa", "other")


def test_provider_values_are_read_once_per_record(spark, folder):
    """Rules and their branches share a value's reading, which stands outside the functions over lists."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        df = CatalogContext(spark, folder).conformed("languages", "genres", "trophies", "online_play")
        plan = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    for field in ("_f_pp_VoiceLang", "_f_gg_Tags", "_f_ps_Notices_0_"):
        assert len(re.findall(rf"variant_get\({field}#", plan)) <= 1, field
    assert not re.search(r"filter\(array\(CASE WHEN", plan)


def test_dates_are_whole_texts_of_real_days(spark):
    texts = ["2023-1-5", "2024-02-29", "2023-02-29", "0000-01-01", "2023-01-05\n", " 2023-01-05", "2023-01-05T00:00", "2023-13-01", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_ymd(F.col("t")).cast("string").alias("d"))
    assert [r.d for r in got.orderBy("i").collect()] == ["2023-01-05", "2024-02-29", None, "0000-01-01", *[None] * 5]
