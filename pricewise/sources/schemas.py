"""Declared column types of the tables that are exported as CSV."""

from __future__ import annotations

# lists are comma-joined text and the price history is JSON text
CATALOG_SCHEMA = """
short_url_name string, id_store string, game_name string, publisher string, developer string, release_date date,
pssstore_stars_rating double, pssstore_stars_rating_count bigint, base_price double, lowest_price double,
is_ps4 int, is_ps5 int, is_indie int, is_dlc int, is_vr int, is_opti_ps5_pro int, is_remaster int, is_ps_exclusive int,
has_microtransactions int, has_local_multiplayer int, local_multiplayer_max_players bigint, has_online_multiplayer int,
online_multiplayer_max_players bigint, is_online_only int, metacritic_critic_score bigint, metacritic_critic_userscore bigint,
series_count bigint, packs_deluxe_count bigint, dlcs_count bigint, trophies_count bigint, difficulty bigint, download_size bigint,
hours_main_story bigint, hours_completionist bigint, pegi_rating bigint, esrb_rating string, genres string,
rating_descriptions string, voice_languages string, subtitle_languages string, price_history string
"""

FEATURE_SCHEMA = """
id_store string, pssstore_stars_rating double, pssstore_stars_rating_count bigint, base_price double,
is_ps4 int, is_ps5 int, is_indie int, is_dlc int, is_vr int, is_opti_ps5_pro int, is_remaster int, is_ps_exclusive int,
has_microtransactions int, has_local_multiplayer int, local_multiplayer_max_players bigint, has_online_multiplayer int,
online_multiplayer_max_players bigint, is_online_only int, metacritic_critic_score bigint, series_count bigint,
packs_deluxe_count bigint, dlcs_count bigint, trophies_count bigint, difficulty bigint, hours_main_story bigint,
hours_completionist bigint, release_year int, release_month int, game_age_years int, release_season string,
genre_action_aventure int, genre_roles int, genre_sports int, genre_reflexion int, genre_rapide int,
publisher_category string, publisher_game_count bigint, publisher_game_count_cat string, download_size_gb double,
download_size_category string, exclusif_playstation_content int, pegi_unified int, price_category string,
popularity_score double, popularity_category string, log_pssstore_stars_rating_count double, voice_languages_count int,
sub_languages_count int, localization_category string, content_score double, content_category string,
visibility_score double, visibility_category string,
days_to_10_percent_discount int, days_to_25_percent_discount int, days_to_33_percent_discount int,
days_to_50_percent_discount int, days_to_75_percent_discount int,
has_5pct_discount_at_30d int, has_10pct_discount_at_60d int,
days_to_10_percent_discount_category string, days_to_25_percent_discount_category string,
days_to_33_percent_discount_category string, days_to_50_percent_discount_category string,
days_to_75_percent_discount_category string,
has_50_percent_discount_before_1_year int, has_75_percent_discount_before_3_year int,
has_33_percent_discount_before_0_6_year int
"""


def schema_without(schema: str, *columns: str) -> str:
    """A declared schema less some of its columns."""
    return ", ".join(part for part in map(str.strip, schema.split(",")) if part.split()[0] not in columns)
