"""Reading raw JSON request bodies with JavaScript's rules, as Column expressions.

Bodies are parsed once into a VARIANT. A body counts only when it parses
completely and is a JSON object. Field tests follow JavaScript: a value is
*falsy* when it is missing, null, false, 0 or the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def parse(body: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is not exactly one valid JSON value.

    Spark's parser stops after the first complete value and ignores what follows.
    No text with something after its value is valid both as an element of an array
    and as a field of an object, so both are tried.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(field, "$.b", "variant"))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(key: str) -> str:
    return "$." + key


def kind_of(v: Column, key: str) -> Column:
    """The JSON type of a field: BOOLEAN, STRING, BIGINT, DECIMAL(p,s), VOID (null), OBJECT..., or NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, _path(key), "variant"))


def text(v: Column, key: str) -> Column:
    """The field as text (numbers and booleans as written); NULL when absent or null."""
    return F.try_variant_get(v, _path(key), "string")


def string(v: Column, key: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(kind_of(v, key) == "STRING", text(v, key))


def is_numeric(v: Column, key: str) -> Column:
    return F.coalesce(kind_of(v, key).rlike(_NUMERIC), F.lit(False))


def number(v: Column, key: str, dtype: str = "decimal(20,4)") -> Column:
    """The field when it is a JSON number, cast to ``dtype``; else NULL."""
    return F.when(is_numeric(v, key), F.try_variant_get(v, _path(key), dtype))


def integer(v: Column, key: str) -> Column:
    """The field when it is an integral JSON number that fits an int, else NULL."""
    d = F.try_variant_get(v, _path(key), "double")
    return F.when(is_numeric(v, key) & (d == F.floor(d)), F.try_variant_get(v, _path(key), "int"))


def truthy(v: Column, key: str) -> Column:
    """JavaScript truthiness of a field (never NULL)."""
    k = kind_of(v, key)
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))
        .when(k == "STRING", F.length(text(v, key)) > 0)
        .when(k.rlike(_NUMERIC), F.try_variant_get(v, _path(key), "double") != 0)
        .otherwise(F.lit(True))
    )


def truthy_or(v: Column, key: str, fallback: Column) -> Column:
    """``body[key] || fallback``: the field as text when truthy, else ``fallback``."""
    return F.when(truthy(v, key), text(v, key)).otherwise(fallback)


def array_field(v: Column, key: str, element_ddl: str) -> Column:
    """An array field cast to ``array<element_ddl>``; NULL when absent or not an array."""
    return F.when(
        F.coalesce(kind_of(v, key).startswith("ARRAY"), F.lit(False)),
        F.try_variant_get(v, _path(key), f"array<{element_ddl}>"),
    )
