"""Access to staged JSON payloads.

A staged payload is one source row as a JSON object.  Member values are read
through ``parse_json`` (the VARIANT type), which keeps integers and decimals
exact; the plain JSON functions would round long decimals through a double.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_MAP = "map<string,string>"

# A JSON text up to its next number outside strings, and that number.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def payload_id(payload="payload", member: str = "id") -> Column:
    """The integer key member of a payload; absent or JSON null gives null.

    Exact above 2**53.  A member that is not an integer fails the job (ANSI
    cast), so a corrupt snapshot can never be matched to the wrong row.
    """
    def whole_number(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        whole = kind.isin("BIGINT", "VOID") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
        return F.when(value.isNull() | whole, value.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit("payload key is not an integer: "), F.to_json(value))).cast("bigint"))

    return evaluated_once(F.variant_get(F.parse_json(_col(payload)), f"$['{member}']", "variant"), whole_number)


def payload_keys(payload="payload") -> Column:
    """Top-level member names, case-sensitive, names with dots kept whole."""
    return F.json_object_keys(_col(payload))


def payload_map(payload="payload") -> Column:
    """Top-level members as text: strings unchanged, numbers with the payload's own
    digits, true/false, nested objects and arrays as compact JSON, JSON null as null."""
    by_value = F.parse_json(_col(payload)).cast(PAYLOAD_MAP)
    # With quotes around its numbers, the payload gives them as they are written.
    as_written = F.from_json(F.regexp_replace(_col(payload), _NUMBER, '$1"$2"'), PAYLOAD_MAP)
    return F.map_zip_with(by_value, as_written, lambda key, value, text: F.when(
        value.startswith("[") | value.startswith("{"), value).otherwise(F.coalesce(text, value)))


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is costly and used several times, or for each element of an array.

    Spark may put an expression in every place that uses it; a lambda's argument is evaluated once.
    """
    return F.transform(F.array(value), use)[0]


def member_values(members: Column, header) -> Column:
    """The text of each name in the array ``header``, in its order; null for names that ``members`` lacks."""
    return evaluated_once(members, lambda m: F.transform(_col(header), lambda name: m[name]))


class _Number(str):
    """A number as it is written."""


def _members(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a name stands twice")
    return members


_READER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, object_pairs_hook=_members)
_WRITER = json.JSONEncoder(ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _member_text(value) -> str | None:
    """A member as ``payload_map`` gives it; ValueError if only Spark can tell."""
    if value is None or type(value) in (str, _Number):
        return value
    if type(value) is bool:
        return "true" if value else "false"
    if type(value) not in (dict, list):
        raise ValueError("not a JSON value")
    text = _WRITER.encode(value)
    inner = value.values() if type(value) is dict else value
    # Spark writes inner numbers by value, and has its own escapes and its own order of rare characters.
    if any(type(v) not in (str, bool, type(None)) for v in inner) or "\\u" in text or (
            not text.isascii() and max(text) > "\ud7ff"):
        raise ValueError("written differently by Spark")
    return text


def _plain_record(payload: str | None, key: str, header: list[str]) -> tuple | None:
    """The fields of ``payload_record``; None if the payload is left to Spark."""
    if payload is None or "\\ud" in payload or "\\uD" in payload:  # half a character can't be passed on
        return None
    try:
        members = _READER.decode(payload)
        if type(members) is not dict or type(row_key := members.get(key)) not in (_Number, type(None)):
            return None
        if row_key is not None and not -2**63 <= (row_key := int(row_key)) < 2**63:
            return None
        return row_key, key in members, [_member_text(members.get(name)) for name in header]
    except (ValueError, RecursionError):
        return None


def payload_record(payload, key: str, header: list[str]) -> Column:
    """``row_key, keyed, values``: the ``payload_id``, whether there is such a member, and the ``payload_map`` by a known header.

    A payload is read once here, which is several times faster than those functions.  They are left
    the few payloads that are broken, or whose key or nested members are of an unusual kind.
    """
    def batch(payloads: pa.Array) -> pa.Array:
        fields = {"row_key": pa.int64(), "keyed": pa.bool_(), "values": pa.list_(pa.string())}
        return pa.array([_plain_record(p, key, header) for p in payloads.to_pylist()], pa.struct(fields))

    text = _col(payload)
    plain = F.arrow_udf(batch, "row_key bigint, keyed boolean, values array<string>")(F.when(F.is_valid_utf8(text), text))
    names = F.array(*[F.lit(k) for k in header]).cast("array<string>")
    return F.coalesce(plain, F.struct(
        payload_id(text, key).alias("row_key"), F.coalesce(F.array_contains(payload_keys(text), key), F.lit(False)).alias("keyed"),
        member_values(payload_map(text), names).alias("values")))


def payload_members(payload="payload") -> Column:
    """Top-level members as ``map<string, variant>`` (type-aware access)."""
    return F.parse_json(_col(payload)).cast("map<string,variant>")


def number_value(text) -> Column:
    """A decimal number as text that is the same for all ways to write its value.

    It holds the digits without outer zeros and the power of ten, so it is exact at any length.
    """
    def part(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    fraction = part(r"[.]([0-9]*)")
    digits = F.regexp_replace(F.concat(part("^-?([0-9]+)"), fraction), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    power = (F.coalesce(part("[eE]([+-]?[0-9]+)$").try_cast("bigint"), F.lit(0))
             - F.length(fraction) + F.length(digits) - F.length(short))
    return F.when(short == "", "0").otherwise(F.concat(part("^(-?)"), short, F.lit("e"), power.cast("string")))


def canonical_json(payload="payload") -> Column:
    """A text that is the same for equal JSON documents: spacing, member order and
    the way to write a number's value do not matter.

    Numbers are marked by U+0001 and listed by value after the document without them.
    """
    marked = F.to_json(F.parse_json(F.regexp_replace(_col(payload), _NUMBER, r'$1"\\u0001$2"')))
    number = r'"\\u0001([0-9.eE+-]+)"'
    values = F.transform(F.regexp_extract_all(marked, F.lit(number)), number_value)
    return F.concat_ws(" ", F.regexp_replace(marked, number, "0"), F.array_join(values, " "))


def json_value(text) -> Column:
    """``canonical_json`` of a text that is JSON, and any other text as it is."""
    return F.when(F.try_parse_json(_col(text)).isNotNull(), canonical_json(text)).otherwise(_col(text))


def utf16_order(text) -> Column:
    """Sort key that orders strings by UTF-16 code units (JavaScript order)."""
    return F.encode(_col(text), "UTF-16BE")


def sort_utf16(keys) -> Column:
    """Sort an array of strings by UTF-16 code units."""
    pairs = F.transform(_col(keys), lambda k: F.struct(utf16_order(k).alias("o"), k.alias("k")))
    return F.transform(F.array_sort(pairs), lambda p: p["k"])
