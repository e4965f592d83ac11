"""Typed access to JSON values parsed into Spark's VARIANT type.

Parsing to VARIANT keeps JSON types, so a number is never silently taken for a string, and
"missing" (SQL NULL) stays distinct from JSON null (a VOID variant).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text; NULL when it is not valid JSON. Repeated keys keep the last value.

    The parser stops after the first value, so the text is read as the first of two array elements, the
    second being a string made from the text: whatever follows the value would change or hide that string.
    """
    end = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    alone = lambda p: (F.try_variant_get(p, "$[1]", "string") == end) & F.try_variant_get(p, "$[2]", "variant").isNull()
    return let(pair, lambda p: F.when(alone(p), F.try_variant_get(p, "$[0]", "variant")))


def kind(v: Column) -> Column:
    """The JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def member(v: Column, key: str) -> Column:
    """Top-level member ``key`` of an object variant; NULL when absent or not an object."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def is_string(v: Column) -> Column:
    return kind(v) == F.lit("STRING")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """The value of a string variant (NULL for any other kind)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def array_elements(v: Column, key: str) -> Column:
    """Member ``key`` as an array of variants; NULL when absent or not an array."""
    return F.try_variant_get(v, f"$['{key}']", "array<variant>")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of a Column).

    Catalyst does not share a costly subexpression used several times inside CASE branches;
    binding it as the element of a one-element array and reading it in a lambda does.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def may_have_key(text: Column, key: str) -> Column:
    """Whether JSON text can hold ``key``, spelled out or escaped: a cheap test before parsing."""
    return text.contains(key) | text.contains("\\u")


def is_number(v: Column) -> Column:
    return kind(v).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
