"""SQL fragments shared by the SQL statements of the jobs' results.

They mirror the lenient casts of :mod:`tessera.functions.casts` in DuckDB
syntax, so each job module can state its result as one SQL statement.
"""

from __future__ import annotations

# ASCII whitespace: space, tab, LF, vertical tab, form feed, CR (RE2 class body).
ASCII_SPACE = r" \t\n\x0B\f\r"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$', '', 'g')"


def lenient_int(x: str) -> str:
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def decimal_float(x: str) -> str:
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS FLOAT) END)"
    )


def plain_integer(x: str, to_type: str = "INTEGER") -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {to_type}) END)"


def digit_run(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def fields(x: str) -> str:
    """Fields of a line split at ASCII whitespace runs (empty first field when indented)."""
    return (
        f"(CASE WHEN {x} = '' THEN [''] ELSE list_filter(string_split_regex({x}, '[{ASCII_SPACE}]+'), "
        f"lambda f, i: f <> '' OR (i = 1 AND regexp_matches({x}, '[^{ASCII_SPACE}]'))) END)"
    )
