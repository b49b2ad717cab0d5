"""SparkSession creation and session-level utilities."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session, so artifact isolation would recompile all of its plans.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unlike the legacy default, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_MAX_CONCURRENT_JOBS = 16
_OBSERVATION_WAIT_SECONDS = 10

# Stacks of config values overridden by active ``temporary_conf`` blocks, by session and key.
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_saved_conf_lock = threading.Lock()


def open_session(
    app_name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. The master and cluster sizing are left to ``spark-submit``."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks may overlap across threads. The original value is restored when the last one exits.
    """
    with _saved_conf_lock:
        saved_values = _saved_conf_values.setdefault((spark, key), [])
        saved_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _saved_conf_lock:
            previous_value = saved_values.pop()
            if not saved_values:
                del _saved_conf_values[spark, key]
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame, merged: bool = False) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed.

    With ``merged``, Spark coalesces small partitions of the final shuffle, as it would uncached.
    """
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with temporary_conf(df.sparkSession, conf_key, "true") if merged else nullcontext():
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def aggregate_while_writing(
    df: DataFrame, aggregates: Sequence[Column], write: Callable[[DataFrame], object]
) -> tuple:
    """Pass ``df`` to ``write`` and return the aggregates observed during the write.

    ``write`` must read all rows in one action without shuffling them, because Spark counts retried
    tasks exactly once only in the final stage. Falls back to a separate pass if no metrics arrive.
    """
    observation = Observation()
    exprs = {f"value_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    write(df.observe(observation, *(expr.alias(name) for name, expr in exprs.items())))
    if not _has_metrics(observation):
        return tuple(df.agg(*aggregates).first())
    metrics = observation.get
    return tuple(metrics[name] for name in exprs)


def _has_metrics(observation: Observation) -> bool:
    """Return whether a completed action reported metrics. It reports none if it skipped the rows.

    Spark may also drop the metrics under load, in which case ``Observation.get`` blocks forever.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.01)
    return future.isCompleted() and observation._jo.getRow().size() > 0


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the codec for persistent tables: Zstandard, unless the session sets another."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently and return their results in order.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
