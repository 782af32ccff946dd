"""JSON helpers on Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` (null when the text is not valid JSON); fields are
then read with ``try_variant_get``. The JSON type of a value is read from ``schema_of_variant``,
which tells an integer id apart from the text ``"12"`` or the number ``2.5``.

A key repeated in one object keeps its last value, as most JSON readers do, instead of making the
whole body invalid (see ``config.REQUIRED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# From the end of the last match: whole strings, plain numbers and everything between them, then one
# other number where a value ends.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|%s(?![0-9.eE]))*+)'
_NUMBER = (r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
           r"(?=[ \t\r\n]*+(?:[,}\]]|\z))")


def numbers_as_text(body: Column) -> Column:
    """A JSON text whose numbers are strings, so that ``1.50`` or ``1e2`` keep how they were sent.

    Integers of up to 19 digits, which keep their text anyway, stay numbers. An invalid text stays
    invalid.
    """
    return F.regexp_replace(body, _UP_TO_NUMBER % "(?!-0)-?[0-9]{1,19}+" + _NUMBER, '$1"$2"')


def types_only(body: Column) -> Column:
    """A JSON text with the same fields and types, in which ``schema_of_variant`` tells all numbers with a
    fraction or an exponent (DOUBLE) from integers (BIGINT), such as ``2.0`` from ``2``."""
    fractions = F.regexp_replace(body, _UP_TO_NUMBER % "-?[0-9]++" + _NUMBER, "$1-0.5e0")
    return F.regexp_replace(fractions, _UP_TO_NUMBER % "-?[0-9.e]{1,18}+" + _NUMBER, "$1-1")


def parse(c: str | Column) -> Column:
    """VARIANT of a JSON text; null when the text is null or not valid JSON."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def variant_kind(v: Column) -> Column:
    """Top-level kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == "OBJECT", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == "ARRAY", F.lit(False))


def json_path(path: str) -> str:
    """A dotted field path (``a.b``, ``weather[0].main``, ``rain.1h``) as a variant path."""
    out = "$"
    for part in path.split("."):
        index = ""
        if part.endswith("]") and "[" in part:
            part, index = part[:part.index("[")], part[part.index("["):]
        out += f"['{part}']{index}"
    return out


def get(v: Column, path: str, type_: str) -> Column:
    """Field at a dotted path cast to ``type_``; null when absent or not castable."""
    return F.try_variant_get(v, json_path(path), type_)


def get_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, json_path(path), "variant")


def integer_field(v: Column, path: str) -> Column:
    """The field as BIGINT only when it is a JSON integer; text or fractions give null."""
    child = get_variant(v, path)
    return F.when(variant_kind(child) == "BIGINT", F.try_variant_get(child, "$", "bigint"))


def array_elements(v: Column) -> Column:
    """ARRAY<VARIANT> of a JSON array value; null for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")
