"""Hot key detection and skew-aware joins.

A small sample of the rows identifies skew. The sample only affects how work is distributed across
tasks: every row is processed, and the result does not depend on the sample.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from cupel.functions.columns import quote_identifiers, unique_column_name
from cupel.functions.hashing import key_hash
from cupel.session import get_shuffle_partitions

# One row in this many is sampled, so groups of a few times this size get split. By default a session
# with more shuffle partitions is assumed to handle more data and uses a lower sampling rate.
ROWS_PER_SAMPLE_SETTING = "spark.cupel.rowsPerProbe"
_ROWS_PER_SAMPLE_BOUNDS = (10_000, 1_000_000)
_SAMPLE_SIZE_BOUNDS = (256, 50_000)

# Join sides with a measured size of up to this many bytes are broadcast.
BROADCAST_BYTES_SETTING = "spark.cupel.broadcastBytes"
_BROADCAST_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 32

# 12 keys per 64-bit word at 3 bits per key give a Bloom filter false positive rate of about 1 in 12.
_KEYS_PER_WORD, _BITS_PER_KEY = 12, 3
_BROADCAST_BYTES_PER_WORD = 64

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sample_sorted_rows(df: DataFrame) -> DataFrame:
    """Return a sorted uniform sample of a few rows per shuffle partition, capped at 50,000 rows."""
    spark = df.sparkSession
    default_rows_per_sample = _clamp(
        _ROWS_PER_SAMPLE_BOUNDS, 50 * get_shuffle_partitions(spark)
    )
    rows_per_sample = int(
        spark.conf.get(ROWS_PER_SAMPLE_SETTING, str(default_rows_per_sample))
    )
    sampled = df.sample(1.0 / rows_per_sample, seed=1).withColumn("_lot", rand(2))
    capped = sampled.orderBy("_lot").limit(
        _clamp(_SAMPLE_SIZE_BOUNDS, 8 * get_shuffle_partitions(spark))
    )
    return capped.drop("_lot").orderBy(quote_identifiers(df.columns))


def _clamp(bounds: tuple[int, int], value: int) -> int:
    return min(max(value, bounds[0]), bounds[1])


class RangeBoundaries:
    """Sampled rows that split a sort order into ranges of similar size.

    They are collected as JSON and embedded in the plan as literals, so every task and every retry
    uses the same boundaries.
    """

    def __init__(self, sorted_json_keys: Iterable[str], schema: StructType):
        self._points = list(dict.fromkeys(sorted_json_keys))
        self._type = ArrayType(schema.toNullable())

    @staticmethod
    def encode(sort_key: Column) -> Column:
        """Serialize a sort key struct to JSON for collection on the driver."""
        return to_json(sort_key, _LOSSLESS_TIMESTAMP_OPTIONS)

    def point(self, index: Column) -> Column:
        """Return the boundary at a zero-based index, or null if the index is out of range."""
        return get(self._constant(self._points), index)

    def count_passed(
        self, df: DataFrame, sort_key_col: str, output_col: str
    ) -> DataFrame:
        """Add the number of boundaries at or before each sort key, or 0 for a null sort key.

        This is a binary search with one projection per step, so it benefits from Spark's codegen.
        """
        df = df.withColumn(output_col, lit(0))
        index = col(output_col)
        for bit in reversed(range(len(self._points).bit_length())):
            midpoints = self._constant(self._points[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = (get(midpoints, index) <= col(sort_key_col)).eqNullSafe(
                True
            )
            df = df.withColumn(output_col, 2 * index + in_upper_half.cast("int"))
        return df

    def _constant(self, points: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(points)}]"), self._type, _LOSSLESS_TIMESTAMP_OPTIONS
        )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join with ``df`` to be a sort-merge join, regardless of Spark's size estimate.

    Spark estimates from file sizes, but broadcasting narrow rows takes many times that much memory,
    all of it on the driver.
    """
    return df.hint("merge")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size that has one row per key.

    Hot keys are salted across several tasks, and only their lookup rows are replicated.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys never match.
    ``like`` is a cheaper DataFrame with the same hot keys, sampled instead of ``df``.
    With ``shuffled``, the lookup table is never broadcast; only the short list of hot keys is.
    """
    keys = list(keys)
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    key_counts = Counter(
        key
        for (key,) in sample_sorted_rows((like or df).select(key_hash(keys))).collect()
    )
    hot_keys = [
        {"_hot_key": key, "_shares": count}
        for key, count in key_counts.items()
        if count > 1
    ]
    if not hot_keys:
        return df.join(
            force_shuffle_join(lookup_df) if shuffled else lookup_df, keys, how
        )

    hot_key_col, count_col, salt_col = (
        unique_column_name(df, stem) for stem in ("_hot_key", "_shares", "_salt")
    )
    hot_key_array = from_json(
        lit(json.dumps(hot_keys)), "array<struct<_hot_key: bigint, _shares: int>>"
    )
    salt_counts = broadcast(
        df.sparkSession.tvf.inline(hot_key_array).toDF(hot_key_col, count_col)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.join(salt_counts, key_hash(keys) == col(hot_key_col), "left")
        return joined.withColumn(count_col, coalesce(count_col, lit(1))).drop(
            hot_key_col
        )

    # Hashing the values spreads rows that an earlier shuffle co-located, and hashing the input
    # partition id spreads identical rows. Both are stable across task retries.
    row_hash = xxhash64(
        spark_partition_id(), struct(*quote_identifiers(df.columns)).cast("string")
    )
    salt = when(col(count_col) > 1, pmod(row_hash, count_col).cast("int")).otherwise(0)
    salted = with_salt_count(df).withColumn(salt_col, salt)
    replicated = with_salt_count(lookup_df).withColumn(
        salt_col, explode(sequence(lit(0), col(count_col) - 1))
    )
    replicated = force_shuffle_join(replicated) if shuffled else replicated
    return salted.join(replicated.drop(count_col), [*keys, salt_col], how).drop(
        salt_col, count_col
    )


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, and ``skew_join`` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how, like)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The ``num_keys`` keys are broadcast as a Bloom filter, one 64-bit word per row. Its size is capped
    at the broadcast threshold, beyond which false positives increase. Null keys match each other.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys_sql = ", ".join(quote_identifiers(keys))
    max_words = _broadcast_threshold(df) // _BROADCAST_BYTES_PER_WORD
    # Use a multiple of the partition count, so already shuffled keys build each word in one task.
    num_words = (
        min(num_keys // _KEYS_PER_WORD + num_partitions, max_words)
        // num_partitions
        * num_partitions
    )
    if not num_words:
        return df
    word_index = expr(f"pmod(hash({keys_sql}), {num_words})")
    bit_positions = (
        f"int(shiftright(xxhash64({keys_sql}), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    index_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_marks")
    bloom = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (col(index_col) == word_index) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    return df.agg(broadcast_size_fits(df)).first()[0]


def broadcast_size_fits(df: DataFrame) -> Column:
    """Return ``fits_broadcast`` as an aggregate expression, to compute with others in one pass."""
    row_bytes = octet_length(struct(*quote_identifiers(df.columns)).cast("string"))
    return zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)) <= _broadcast_threshold(
        df
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))
