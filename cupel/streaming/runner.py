"""Read tables as streams and run checkpointed micro-batch queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cupel.session import get_parquet_codec, get_shuffle_partitions, create_small_df
from cupel.sources.folders import SharedPath
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, Batch], object]

_BATCH_BYTES_PER_PARTITION = 128 << 20


def create_rate_limited_reader(
    spark: SparkSession, options: Mapping[str, str] | None
) -> DataStreamReader:
    """Create a stream reader that limits batch size based on the number of shuffle partitions.

    A per-trigger limit in ``options`` takes precedence. With bounded batches, a failure reprocesses
    one batch rather than the whole backlog.
    """
    reader = spark.readStream.options(**(options or {}))
    if any(name.lower().endswith("pertrigger") for name in options or {}):
        return reader
    max_batch_bytes = get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION
    return reader.option("maxBytesPerTrigger", max_batch_bytes)


def stream_table(
    spark: SparkSession, table_name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the existing and newly appended rows of a catalog table."""
    return create_rate_limited_reader(spark, options).table(table_name)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the existing and newly added rows of a Parquet folder or file."""
    options = options or {}
    schema = schema or spark.read.options(**options).parquet(path).schema
    if SharedPath(spark, path).is_file():
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_rate_limited_reader(spark, options).schema(schema).parquet(path)


def stream_in_batches(space: Workspace, path: str, batches: int = 2) -> DataFrame:
    """Stream a Parquet table, splitting its backlog into at least ``batches`` micro-batches.

    The table is read in place, with a limit on files per trigger. Spark cannot split a file across
    batches, so a table with too few files is first copied to smaller files in the workspace.
    """
    spark = space.spark
    source_df = space.spark.read.parquet(path)
    table_name = path.rpartition("/")[2]
    split_checkpoint = SharedPath(spark, space.progress(f"pieces/{table_name}"))
    if split_checkpoint.exists() or len(source_df.inputFiles()) < batches:
        writer = _create_stream_writer(
            stream_parquet(spark, path, source_df.schema),
            str(split_checkpoint),
            every=None,
        )
        path = space.path(f"pieces/{table_name}")
        rows_per_file = math.ceil(source_df.count() / batches)
        writer.option("maxRecordsPerFile", rows_per_file).start(
            path, "parquet"
        ).awaitTermination()
        SharedPath(spark, path).make_folder()
        source_df = spark.read.schema(source_df.schema).parquet(path)
    max_batch_files = files_per_batch(spark, len(source_df.inputFiles()), batches)
    return stream_parquet(
        spark, path, source_df.schema, {"maxFilesPerTrigger": str(max_batch_files)}
    )


def files_per_batch(spark: SparkSession, num_files: int, batches: int) -> int:
    """Return a file limit targeting at least ``batches`` batches, capped at one per shuffle partition."""
    return min(max(num_files // batches, 1), get_shuffle_partitions(spark))


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes micro-batches to ``handler`` and checkpoints to ``checkpoint_dir``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. A batch is committed after the handler returns, so an interrupted batch
    is replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_id))

    return (
        _create_stream_writer(stream_df, checkpoint_dir, every)
        .foreachBatch(process_batch)
        .start()
    )


def process_available(
    stream_df: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> None:
    """Process all rows since the last checkpoint, then stop. Handler errors are re-raised unwrapped.

    For a new stream with no rows, the handler receives one empty batch so that it creates its tables.
    """
    is_first_run = not SharedPath(stream_df.sparkSession, checkpoint_dir).exists()
    seen_batches, errors = [], []

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        seen_batches.append(batch)
        try:
            handler(batch_df, batch)
        except Exception as error:
            errors.append(error)
            raise

    query = start(stream_df, checkpoint_dir, process_batch)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]
    if is_first_run and not seen_batches:
        handler(
            create_small_df(stream_df.sparkSession, [], stream_df.schema),
            Batch(query.id, -1),
        )


def start_parquet_sink(
    stream_df: DataFrame, checkpoint_dir: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet folder that can itself be read as a stream."""
    codec = get_parquet_codec(stream_df.sparkSession)
    return (
        _create_stream_writer(stream_df, checkpoint_dir, every)
        .format("parquet")
        .start(path, compression=codec)
    )


def _create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
