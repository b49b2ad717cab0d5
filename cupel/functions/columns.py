"""Helpers for safely handling user-supplied column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def quote_identifier(name: str) -> str:
    """Backtick-quote an identifier so that dots and spaces are not parsed as SQL syntax."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote each identifier."""
    return [quote_identifier(name) for name in names]


def sql_string_literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quote_identifier(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return all_of(column(name).isNotNull() for name in columns)


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Compare two aliased tables or struct columns on ``columns`` using null-safe equality."""
    predicates = [
        f"{left}.{name} <=> {right}.{name}" for name in quote_identifiers(columns)
    ]
    return expr(" AND ".join(predicates) or "true")


def as_tuple(value) -> tuple:
    """Normalize a single item, list or tuple to a tuple, for arguments that take column lists."""
    return tuple(value) if isinstance(value, (list, tuple)) else (value,)
