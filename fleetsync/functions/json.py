"""Reading loosely shaped JSON with the truthiness rules of the telemetry API.

API bodies are parsed once into Spark's VARIANT type, which keeps the
difference between ``0`` and ``"0"``, ``null`` and a missing key, and numbers
and numeric text. A value is *falsy* when it is missing, JSON ``null``,
``false``, numeric zero, ``""``, ``[]`` or ``{}``; everything else is truthy,
including the string ``"0"`` and negative numbers.

The helpers come in two forms: plain ones taking a VARIANT column, and
``*_typed`` ones taking the VARIANT together with its already computed type
name, so that staged plans compute ``schema_of_variant`` once per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID...

    Cheap for scalars; for containers it walks the whole value, so values
    expected to be objects or arrays use :func:`object_first_type` or
    :func:`array_first_type`.
    """
    return F.schema_of_variant(v)


def object_first_type(v: Column) -> Column:
    """Type name of a value expected to be an object: OBJECT, found by a cast without walking it."""
    return F.when(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit("OBJECT")).otherwise(json_type(v))


def array_first_type(v: Column) -> Column:
    """Type name of a value expected to be an array: ARRAY, found by a cast without walking it."""
    return F.when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("ARRAY")).otherwise(json_type(v))


def is_object_type(t: Column) -> Column:
    """True when a type name is a JSON object's."""
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_array_type(t: Column) -> Column:
    """True when a type name is a JSON array's."""
    return F.coalesce(t.startswith("ARRAY"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """Value of ``key`` in a JSON object as a VARIANT; NULL when absent or not an object."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def as_array(v: Column) -> Column:
    """The JSON array as array<variant>; NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def truthy_typed(v: Column, t: Column) -> Column:
    """Whether a value of the named type counts as given: not null, false, 0, empty text, [] or {}."""
    by_type = (
        F.when(t == "VOID", F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.try_variant_get(v, "$", "string") != F.lit(""))
        .when(t.startswith("ARRAY"), F.try_variant_get(v, "$[0]", "variant").isNotNull())
        .when(t.startswith("OBJECT"), F.to_json(v) != F.lit("{}"))
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != F.lit(0.0), F.lit(True)))
    )
    return F.coalesce(v.isNotNull() & by_type, F.lit(False))


def text_typed(v: Column, t: Column) -> Column:
    """A JSON value as text given its type: strings without quotes, anything else as compact JSON."""
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
