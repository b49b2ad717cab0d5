"""Strict parsing of raw strings into numbers and timestamps.

Spark's built-in casts are too permissive for data cleaning. ``NaN`` becomes a double that passes
``amount > 0``, ``12d`` becomes 12, and ``08:05`` becomes that time on the current date. Strings are
therefore cast only when they match one of the patterns below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Maps the type names allowed in a spec to Spark types.
TYPE_NAMES = {
    "integer": "int",
    "int": "int",
    "long": "bigint",
    "bigint": "bigint",
    "double": "double",
    "float": "float",
    "string": "string",
    "timestamp": "timestamp",
}

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)

_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "float": _DECIMAL_PATTERN,
    "timestamp": _ISO_TIMESTAMP_PATTERN,
}


def spark_type(type_name: str) -> str:
    """Return the Spark type for a case-insensitive spec type name."""
    try:
        return TYPE_NAMES[type_name.lower()]
    except KeyError:
        choices = ", ".join(TYPE_NAMES)
        raise ValueError(
            f"cannot convert to {type_name!r}; choose one of {choices}"
        ) from None


def read_text(text: Column, type_name: str) -> Column:
    """Parse a string as the given type, returning null on invalid input or overflow.

    Leading and trailing spaces are allowed. Timestamps without an offset use the session time zone.
    """
    target_type = spark_type(type_name)
    if target_type == "string":
        return text
    value = text.try_cast(target_type)
    is_valid = text.rlike(rf"\A *+{_PATTERNS_BY_TYPE[target_type]} *+\z")
    if target_type in ("double", "float"):
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def safe_cast(value: Column, source_type: DataType, type_name: str) -> Column:
    """Cast a value of any type to the given type, returning null if the cast fails."""
    if isinstance(source_type, StringType):
        return read_text(value, type_name)
    target_type = spark_type(type_name)
    if target_type == "bigint" and isinstance(source_type, DoubleType | FloatType):
        # Spark's range check rounds the maximum bigint up to 2^63, so it wrongly accepts 2^63.
        value = when(value < float(2**63), value)
    return value.try_cast(target_type)
