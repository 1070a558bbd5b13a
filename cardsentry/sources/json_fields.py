"""Typed access to fields of a JSON message parsed once into a VARIANT.

Decoding runs in stages so that every field is looked up once: the message
is parsed, then each field's JSON type is taken as a column, then checks and
typed values read those columns. Building the checks straight from the
VARIANT would repeat the lookups inside every nested condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

PARSED = "_j"


# Follows the text inside an array; any fixed string that no message holds will do.
_END = "b7e1c2f4-end-of-message"


def parse(text: Column) -> Column:
    """Parse a JSON text into a VARIANT; null when the text is not one valid JSON value.

    The parser stops after the first value, so the text is put into an array with a
    mark after it: only if nothing else follows the value is the mark the next element.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == F.lit(_END)
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def materialize(df: DataFrame) -> DataFrame:
    """Keep decoded columns computed once for the filters that follow.

    The optimizer moves filters below projections by copying the projected
    expressions into the filter, which for a decoder means parsing each
    message again for every condition. Passing the row through a one-element
    ``inline`` makes the columns generator outputs, which filters cannot be
    moved below.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def type_column(name: str) -> str:
    return f"_t_{name}"


def with_types(parsed: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Add one ``_t_<name>`` column per path: the JSON type name of the value there
    (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID for a JSON null), or null when
    the field is absent."""
    j = F.col(PARSED)
    return parsed.select("*", *[
        F.schema_of_variant(F.variant_get(j, path, "variant")).alias(type_column(name))
        for name, path in paths.items()])


def _t(name: str) -> Column:
    return F.col(type_column(name))


def absent_or_null(name: str) -> Column:
    return _t(name).isNull() | (_t(name) == "VOID")


def is_string(name: str) -> Column:
    return F.coalesce(_t(name) == "STRING", F.lit(False))


def is_number(name: str) -> Column:
    return F.coalesce(_t(name).rlike(_NUMBER), F.lit(False))


def is_integer(name: str) -> Column:
    return F.coalesce(_t(name).rlike(_INTEGER), F.lit(False))


def is_boolean(name: str) -> Column:
    return F.coalesce(_t(name) == "BOOLEAN", F.lit(False))


def is_json_object(name: str) -> Column:
    return F.coalesce(_t(name).startswith("OBJECT"), F.lit(False))


def string_at(name: str, path: str) -> Column:
    """The string at ``path``, or null when absent or not a string."""
    return F.when(is_string(name), F.variant_get(F.col(PARSED), path, "string"))


def double_at(name: str, path: str) -> Column:
    """The number at ``path`` as a double, or null when absent or not a number."""
    return F.when(is_number(name), F.try_variant_get(F.col(PARSED), path, "double"))


def is_spelled_number(name: str, path: str) -> Column:
    """True for a string that is a JSON number from end to end, such as "12.5"."""
    return F.coalesce(string_at(name, path).rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), F.lit(False))


def spelled_double_at(name: str, path: str) -> Column:
    """The number that the string at ``path`` spells, or null when it spells none."""
    return F.when(is_spelled_number(name, path), string_at(name, path).cast("double"))


def int_at(name: str, path: str) -> Column:
    """The integer at ``path`` as an int, or null when absent, not an integer or too large."""
    return F.when(is_integer(name), F.try_variant_get(F.col(PARSED), path, "int"))


def boolean_at(name: str, path: str) -> Column:
    return F.when(is_boolean(name), F.variant_get(F.col(PARSED), path, "boolean"))
