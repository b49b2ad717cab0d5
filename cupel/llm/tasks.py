"""Helpers for running Python code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from urllib.parse import unquote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.functions.columns import column
from cupel.sources.folders import SharedPath
from cupel.sources.workspace import Workspace

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SMALL_TASK_BYTES = 1 << 20
_LARGE_TASK_BYTES = 32 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            _ship_library(spark)
            _prepared_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_modules(files("cupel"), "cupel"):
            archive.writestr(name, source)
    archive_path = SharedPath(spark, Workspace(spark).path("cupel-modules.zip"))
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())


def _iter_modules(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def text_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty.

    Unlike Arrow strings, Arrow binary values may contain malformed UTF-8.
    """
    return coalesce(column(col_name).cast("string"), lit("")).cast("binary")


def decoded(texts: pa.Array) -> Iterator[str]:
    """Decode a batch of ``text_bytes`` values. Malformed bytes become replacement characters."""
    return (data.decode(errors="replace") for data in texts.to_pylist())


def map_texts(
    docs: DataFrame,
    text: str,
    into: str,
    func: Callable[..., Any],
    return_type: str,
    *extra_cols: str,
) -> DataFrame:
    """Add column ``into`` of ``return_type`` by applying ``func`` to each text and ``extra_cols``."""
    prepare_workers(docs.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(*batch: pa.Array) -> pa.Array:
        extra_args = (values.to_pylist() for values in batch[1:])
        return pa.array(list(map(func, decoded(batch[0]), *extra_args)), arrow_type)

    inputs = (text_bytes(text), *map(column, extra_cols))
    return docs.withColumn(into, arrow_udf(map_batch, spark_type)(*inputs))


def slice_bytes(data: bytes, starts: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` from each start offset to the next."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small table if it has too few input files to use the available cores."""
    spark = docs.sparkSession
    paths = docs.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 0 < 2 * len(paths) <= cores:
        input_bytes = sum(SharedPath(spark, unquote(path)).size() for path in paths)
        if (
            input_bytes < cores * _LARGE_TASK_BYTES
            and input_bytes // _SMALL_TASK_BYTES > len(paths)
        ):
            return docs.repartition(min(cores, input_bytes // _SMALL_TASK_BYTES))
    return docs
