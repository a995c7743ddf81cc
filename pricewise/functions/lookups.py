"""Small reference tables turned into literal maps.

Lookup tables (rating codes, language codes, tag genres, aliases, tiers) are
fixed in size.  Each is checked against an explicit row bound before it is
inlined into the plan as a literal; a table over the bound raises instead of
silently shipping an unbounded table to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ROWS = 50_000


class LookupTooLarge(ValueError):
    pass


def bounded_rows(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"lookup has more than {max_rows} rows; join it instead")
    return rows


def literal_map(pairs: list[tuple], key_type: str = "string", value_type: str = "string") -> Column:
    """A literal ``map`` column from (key, value) pairs; empty map when none."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    keys = F.array(*[F.lit(k) for k, _ in pairs]).cast(f"array<{key_type}>")
    values = F.array(*[F.lit(v) if not isinstance(v, Column) else v for _, v in pairs])
    return F.map_from_arrays(keys, values.cast(f"array<{value_type}>"))


def lookup_map(df: DataFrame, key: str, value: str, key_type: str = "string",
               value_type: str = "string", max_rows: int = MAX_LOOKUP_ROWS) -> Column:
    """Map from a two-column lookup; a repeated key keeps its first row by value."""
    rows = bounded_rows(df.select(key, value).dropDuplicates([key]).orderBy(key), max_rows)
    return literal_map([(r[0], r[1]) for r in rows if r[0] is not None], key_type, value_type)


def multi_lookup_map(df: DataFrame, key: str, value: str, max_rows: int = MAX_LOOKUP_ROWS) -> Column:
    """Map key -> array of distinct values (a tag may map to several genres)."""
    grouped = df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias("vals")).orderBy(key)
    rows = bounded_rows(grouped, max_rows)
    pairs = [(r[0], F.array(*[F.lit(v) for v in r[1]]).cast("array<string>")) for r in rows if r[0] is not None]
    if not pairs:
        return F.create_map().cast("map<string,array<string>>")
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]), F.array(*[v for _, v in pairs]))
