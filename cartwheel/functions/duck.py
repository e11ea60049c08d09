"""DuckDB SQL fragments that state the JavaScript body rules, for cross-check SQL.

These build the text of reference SQL constants beside the operators; they
are plain strings and never run inside Spark.
"""

from __future__ import annotations


def jtype(key: str, body: str = "body") -> str:
    return f"json_type({body}, '$.{key}')"


def jtext(key: str, body: str = "body") -> str:
    return f"json_extract_string({body}, '$.{key}')"


def truthy(key: str, body: str = "body") -> str:
    t = jtype(key, body)
    return (
        f"coalesce(CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({body}, '$.{key}') AS BOOLEAN) "
        f"WHEN {t} = 'VARCHAR' THEN length({jtext(key, body)}) > 0 "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({jtext(key, body)} AS DOUBLE) <> 0 "
        f"WHEN {t} = 'NULL' OR {t} IS NULL THEN false ELSE true END, false)"
    )


def valid_object(body: str = "body") -> str:
    return f"(json_valid({body}) AND json_type({body}) = 'OBJECT')"


def integer(key: str, body: str = "body") -> str:
    """The field when it is an integral JSON number that fits an int, else NULL."""
    t = jtype(key, body)
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND "
        f"CAST({jtext(key, body)} AS DOUBLE) = floor(CAST({jtext(key, body)} AS DOUBLE))) "
        f"THEN TRY_CAST(TRY_CAST({jtext(key, body)} AS DOUBLE) AS INTEGER) END"
    )
