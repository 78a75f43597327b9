"""JSON documents held as text, checked and read with Spark's variant type.

A document is valid when its whole text, JSON white space aside, is exactly
one RFC 8259 value that is an object or an array and no object repeats a
key.  ``try_parse_json`` checks the grammar of the leading value and rejects
repeated keys, but it ignores trailing text; wrapping the text in an array
twice (``[text]`` must hold one element and ``[text,0]`` two) proves that
nothing follows the value.  Everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_OPENS_OBJECT = r"^[ \t\n\r]*\{"
_OPENS_ARRAY = r"^[ \t\n\r]*\["
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_value(text: Column) -> Column:
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.try_parse_json(text).isNotNull() & (one == 1) & (two == 2)


def is_json_document(c: Column | str) -> Column:
    """True for a valid JSON object or array document; False otherwise, NULL included."""
    text = _col(c)
    opens = text.rlike(_OPENS_OBJECT) | text.rlike(_OPENS_ARRAY)
    return F.coalesce(opens & _single_value(text), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True for a valid document whose value is an object."""
    text = _col(c)
    return F.coalesce(text.rlike(_OPENS_OBJECT) & _single_value(text), F.lit(False))


def is_json_array(c: Column | str) -> Column:
    """True for a valid document whose value is an array."""
    text = _col(c)
    return F.coalesce(text.rlike(_OPENS_ARRAY) & _single_value(text), F.lit(False))


def _path(keys: Sequence[str] | str) -> str:
    if isinstance(keys, str):
        keys = keys.split(".")
    return "$" + "".join(f"['{k}']" for k in keys)


def _kind(doc: Column, keys: Sequence[str] | str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, _path(keys), "variant"))


def json_string(doc: Column, keys: Sequence[str] | str) -> Column:
    """String field of a parsed document; NULL when absent, JSON null or not a string."""
    return F.when(_kind(doc, keys) == "STRING", F.variant_get(doc, _path(keys), "string"))


def json_int(doc: Column, keys: Sequence[str] | str) -> Column:
    """Integer field as INT; NULL when absent, null, not an integer or out of range."""
    return F.when(
        _kind(doc, keys).isin(*_INTEGER_KINDS), F.try_variant_get(doc, _path(keys), "int")
    )


def json_long(doc: Column, keys: Sequence[str] | str) -> Column:
    """Integer field as BIGINT; NULL when absent, null or not an integer."""
    return F.when(
        _kind(doc, keys).isin(*_INTEGER_KINDS), F.try_variant_get(doc, _path(keys), "bigint")
    )


def json_text(doc: Column, keys: Sequence[str] | str) -> Column:
    """JSON text of any field; NULL when the field is absent or JSON null."""
    value = F.variant_get(doc, _path(keys), "variant")
    return F.when(~F.is_variant_null(value), F.to_json(value))


def json_flag(doc: Column, keys: Sequence[str] | str) -> Column:
    """Boolean flag written as ``true``/``false`` or ``1``/``0``; NULL otherwise."""
    kind = _kind(doc, keys)
    as_bool = F.variant_get(doc, _path(keys), "variant")
    number = F.try_variant_get(doc, _path(keys), "bigint")
    return (
        F.when(kind == "BOOLEAN", F.variant_get(as_bool, "$", "boolean"))
        .when(kind.isin(*_INTEGER_KINDS) & (number == 1), F.lit(True))
        .when(kind.isin(*_INTEGER_KINDS) & (number == 0), F.lit(False))
    )


def _as_object_map(value: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(value, "$", "map<string,variant>"),
        F.create_map().cast("map<string,variant>"),
    )


def set_json_path(doc: Column, keys: Sequence[str], value: Column) -> Column:
    """Variant ``doc`` with ``keys`` (a path of object keys) set to ``value``.

    Missing objects along the path are created; every other key and value is
    kept, unknown keys and nulls included.  ``value`` must be a variant.
    """
    head, rest = keys[0], list(keys[1:])
    current = _as_object_map(doc)
    if rest:
        child = F.variant_get(doc, _path([head]), "variant")
        value = set_json_path(child, rest, value)
    kept = F.map_filter(current, lambda k, _v: k != F.lit(head))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(head), value)))
