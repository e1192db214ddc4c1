"""Shapes of saved JSON response bodies.

Bodies are kept as text.  Arrays are split into element text with
``from_json(body, 'array<string>')``, which keeps each element's raw JSON
even when elements have mixed types, and each element is parsed on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Parser options that keep a body's parse whole: without any, Spark parses it again for each field.
PARSE_ONCE = {"mode": "PERMISSIVE"}


def json_elements(body: Column) -> Column:
    """Element texts of a JSON array body; null when the body is not an array."""
    return F.from_json(body, "array<string>")


def is_object(text: Column) -> Column:
    """True when the text is a JSON object, also one without keys."""
    return F.json_object_keys(text).isNotNull()


def nonempty_object(text: Column) -> Column:
    """True when the text is a JSON object with at least one key."""
    return F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))


def first_market_object(body: Column) -> Column:
    """The record a lookup returned: the body if a non-empty object, else the
    first element of a non-empty array when that element is a non-empty object.
    Null when the body holds no record (``[]``, ``{}``, ``[{}]``, invalid text)."""
    first = F.get(json_elements(body), 0)
    return F.when(nonempty_object(body), body).when(nonempty_object(first), first)


#: Strings between double quotes, with their escapes.
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'


def is_json(body: Column) -> Column:
    """True when the whole text is one JSON value.

    The strict parser also rejects objects that repeat a key, which JSON allows.  The lenient one
    accepts those, and text in single quotes, which JSON does not."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    quoted = F.regexp_replace(body, _STRINGS, "").contains("'")
    return F.coalesce(alone & (F.try_parse_json(body).isNotNull() | ~quoted), F.lit(False))


def body_shape(body: Column) -> Column:
    """Class of a body: invalid, empty_array, array, empty_object, object or other."""
    keys = F.json_object_keys(body)
    length = F.json_array_length(body)
    return (
        F.when(~is_json(body), F.lit("invalid"))
        .when(length == 0, F.lit("empty_array"))
        .when(length > 0, F.lit("array"))
        .when(F.size(keys) == 0, F.lit("empty_object"))
        .when(F.size(keys) > 0, F.lit("object"))
        .otherwise(F.lit("other"))
    )
