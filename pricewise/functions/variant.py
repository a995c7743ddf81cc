"""Reading loosely typed provider fields out of parsed JSON (VariantType).

Providers send the same field as a JSON number, numeric text, JSON null or not
at all.  A variant keeps those cases apart (missing key is SQL NULL, JSON null
is a variant null, ``1`` and ``"1"`` differ), so each reader below states
exactly which forms it accepts.  All of it runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.text import DECIMAL_RE, INTEGER_RE

_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def parse_object(text: Column) -> Column:
    """JSON text to a variant, or null unless it is a JSON object."""
    return F.when(F.ltrim(text).startswith("{"), F.try_parse_json(text))


def field(obj: Column, path: str) -> Column:
    """The variant at ``path`` (``Key`` or ``Key.sub``); SQL NULL when missing."""
    return F.try_variant_get(obj, f"$.{path}", "variant")


def vtype(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    return F.coalesce(vtype(value).rlike(_NUMBER_TYPES), F.lit(False))


def is_text(value: Column) -> Column:
    return F.coalesce(vtype(value) == "STRING", F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(vtype(value).startswith("ARRAY"), F.lit(False))


def is_json_null(value: Column) -> Column:
    """True for a present key holding JSON null."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def present(value: Column) -> Column:
    """The key exists (its value may be JSON null)."""
    return value.isNotNull()


def present_not_null(value: Column) -> Column:
    return value.isNotNull() & ~is_json_null(value)


def as_text(value: Column) -> Column:
    """Text unchanged; any other JSON value as its JSON text; JSON null as null."""
    return F.try_variant_get(value, "$", "string")


def as_int(value: Column) -> Column:
    """A JSON number truncated toward zero, or text of an optionally signed integer."""
    text = as_text(value)
    return (F.when(is_number(value), F.try_variant_get(value, "$", "bigint"))
            .when(is_text(value) & text.rlike(INTEGER_RE), text.try_cast("bigint")))


def as_double(value: Column) -> Column:
    """A JSON number, or text of a plain decimal number."""
    text = as_text(value)
    return (F.when(is_number(value), F.try_variant_get(value, "$", "double"))
            .when(is_text(value) & text.rlike(DECIMAL_RE), text.try_cast("double")))


def as_string_list(value: Column) -> Column:
    """A JSON array as array<string>; null for anything else."""
    return F.when(is_array(value), F.try_variant_get(value, "$", "array<string>"))


def text_or_list(value: Column) -> Column:
    """A field sent either as one text or as a list of texts, as array<string>."""
    return (F.when(is_array(value), F.try_variant_get(value, "$", "array<string>"))
            .when(present_not_null(value), F.array(as_text(value))))


def notices(ps_store: Column) -> Column:
    """Strings of the first inner list of the store's ``Notices``; empty when absent."""
    first = F.try_variant_get(ps_store, "$.Notices[0]", "array<string>")
    return F.coalesce(F.filter(first, lambda n: n.isNotNull()), F.array().cast("array<string>"))
