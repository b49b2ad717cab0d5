"""Row fingerprints and key hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array_join, expr, md5, shiftrightunsigned, xxhash64

from cupel.functions.columns import quote_identifiers

# Fingerprint column name, field separator and null placeholder. Persisted fingerprints and
# tie-breaking depend on these values.
ROW_HASH = "_dedup_row_hash"
SEPARATOR = "||"
NULL_PLACEHOLDER = "NULL"

# Temporary column holding the hash used as the shuffle key.
SHUFFLE_KEY = "_key_route"


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the hex MD5 of the columns, cast to strings and concatenated in the given order.

    Values are not escaped, so null and the string ``NULL`` produce the same hash. Timestamps are
    formatted in the session time zone.
    """
    cast_exprs = ", ".join(
        f"CAST({name} AS STRING)" for name in quote_identifiers(columns)
    )
    return md5(array_join(expr(f"array({cast_exprs})"), SEPARATOR, NULL_PLACEHOLDER))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns.

    Collisions are possible, so the hash is only used to partition and prefilter rows.
    """
    return xxhash64(*quote_identifiers(keys))


def per_key(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the key columns.

    Spark sorts on an 8-byte prefix where possible. IDs such as ``OR000001234`` often share that
    prefix, so leading with the key hash avoids most full-row comparisons. The hash is omitted if
    ``keys`` already includes ``SHUFFLE_KEY``.
    """
    return Window.partitionBy(
        *([] if SHUFFLE_KEY in keys else [key_hash(keys)]), *quote_identifiers(keys)
    )


def with_shuffle_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``SHUFFLE_KEY`` so consecutive windows over it and ``keys`` can reuse one shuffle.

    Hashes do not compress, so only three bytes are kept, enough to sort the rows within a task.
    """
    return df.withColumn(SHUFFLE_KEY, shiftrightunsigned(key_hash(keys), 40))
