"""Streaming ingestion of JSON Lines and CSV files from a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    substring_index,
    trim,
    try_to_timestamp,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cupel.functions.columns import all_of
from cupel.functions.csv_lines import parse_csv_line
from cupel.functions.json_lines import parse_json_line
from cupel.functions.parsing import read_text
from cupel.operators.steps import stack
from cupel.session import cached, run_concurrently, create_small_df
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace
from cupel.streaming import runner
from cupel.streaming.runner import BatchHandler

FILE_NAME = "file_name"
MALFORMED_LINE = "malformed_line"


@dataclass(frozen=True)
class LineFormat:
    """A line-delimited text format and its schema, given as a DDL string.

    Timestamps are parsed with the Spark datetime pattern ``time_format`` if set, otherwise as ISO
    dates and timestamps.
    """

    split: Callable[[Column, list[str]], Column]
    columns: str
    header: bool = False
    time_format: str | None = None

    @classmethod
    def json(cls, schema_ddl: str, time_format: str | None = None) -> LineFormat:
        """Create a JSON Lines format. Fields not in the schema are ignored."""
        return cls(parse_json_line, schema_ddl, time_format=time_format)

    @classmethod
    def csv(
        cls, schema_ddl: str, header: bool = True, time_format: str | None = None
    ) -> LineFormat:
        """Create a CSV format whose fields are in schema order."""
        return cls(parse_csv_line, schema_ddl, header, time_format)

    def parse(self, lines_df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``record`` struct column, null if the line or any of its values fails to parse."""
        schema = StructType.fromDDL(self.columns)
        # Using a generator stops predicate pushdown from repeating the parse in downstream filters.
        parsed = explode(array(self.split(col(text_col), schema.names)))
        raw_values = {field.name: col("record")[field.name] for field in schema}
        cast_values = {
            field.name: self._read(raw_values[field.name], field) for field in schema
        }
        non_string_cols = [
            field.name for field in schema if not isinstance(field.dataType, StringType)
        ]
        is_valid = all_of(
            raw_values[name].isNull() | cast_values[name].isNotNull()
            for name in non_string_cols
        )
        record = struct(*[value.alias(name) for name, value in cast_values.items()])
        return lines_df.withColumn("record", parsed).withColumn(
            "record", when(isnotnull("record") & is_valid, record)
        )

    def records(
        self, lines_df: DataFrame, text_col: str, *passthrough_cols: str
    ) -> DataFrame:
        """Return ``passthrough_cols`` followed by the parsed columns, dropping malformed lines."""
        return (
            self.parse(lines_df, text_col)
            .filter("record IS NOT NULL")
            .select(*passthrough_cols, "record.*")
        )

    def _read(self, raw_value: Column, field: StructField) -> Column:
        if self.time_format and isinstance(field.dataType, TimestampType):
            return try_to_timestamp(raw_value, lit(self.time_format))
        return read_text(raw_value, field.dataType.simpleString())


class FileIngest:
    """Ingests new files from a folder into a raw table and quarantines malformed lines.

    Blank lines and headers are skipped. ``options``, such as ``maxFilesPerTrigger`` or ``lineSep``,
    are passed to Spark's text source. The ``ledger`` audit table stores the number of records and
    malformed lines read per batch and file.
    """

    def __init__(
        self,
        space: Workspace,
        name: str,
        folder: str,
        line_format: LineFormat,
        options: Mapping[str, str] | None = None,
    ):
        self.records = space.table(f"{name}_raw")
        self.quarantine = space.table(f"{name}_malformed")
        self.ledger = space.table(f"{name}_files")
        self._spark = space.spark
        self._progress = space.progress(f"{name}_ingest")
        self._batches: list[int] = []
        self._folder = folder
        self._format = line_format
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def run(self, on_records: BatchHandler | None = None) -> None:
        """Ingest the files that have arrived since the last run, then stop.

        The ``on_records`` callback, such as a refinery's ``load``, receives the parsed columns of
        each batch. It may receive a batch again if the run is interrupted.
        """
        self._batches = []

        def process_batch(lines_df: DataFrame, batch: Batch) -> None:
            self._store(lines_df, batch, on_records)
            self._batches.append(batch.number)

        runner.process_available(self._lines(), self._progress, process_batch)

    def start(self, every: str) -> StreamingQuery:
        """Start a streaming query that polls for new files at the given trigger interval."""
        lines_df = self._lines()
        if not self.records.exists():
            self._store(
                create_small_df(self._spark, [], lines_df.schema), Batch("start", -1)
            )
        return runner.start(lines_df, self._progress, self._store, every)

    def stream(self) -> DataFrame:
        """Read the ingested records as a stream for downstream processing."""
        folder = str(self.records.folder())
        schema = self.records.layout().schema
        return runner.stream_parquet(
            self._spark, folder, schema, {"recursiveFileLookup": "true"}
        )

    def last_run(self) -> DataFrame:
        """Return the ``ledger`` rows written by the most recent call to ``run``."""
        return self.ledger.read().filter(col("batch_no").isin(self._batches))

    def all_lines(self) -> DataFrame:
        """Union the raw and quarantine tables. ``malformed_line`` is null for valid records."""
        return stack(self.records.read(), self.quarantine.read())

    def _lines(self) -> DataFrame:
        source_df = runner.create_rate_limited_reader(self._spark, self._options).load(
            self._folder, "text"
        )
        return source_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "value",
        )

    def _store(
        self, lines_df: DataFrame, batch: Batch, on_records: BatchHandler | None = None
    ) -> None:
        should_skip = (trim("value") == "") | (
            _is_header() if self._format.header else False
        )
        file_lines_df = lines_df.select(
            _file_name().alias(FILE_NAME), when(~should_skip, col("value"))
        )
        parsed_df = self._format.parse(
            file_lines_df.toDF(FILE_NAME, "value"), "value"
        ).selectExpr(
            FILE_NAME, "record", f"if(record IS NULL, value, NULL) AS {MALFORMED_LINE}"
        )
        valid_df = parsed_df.filter("record IS NOT NULL").select(FILE_NAME, "record.*")
        malformed_df = (
            parsed_df.filter(isnotnull(MALFORMED_LINE)).drop("record").hint("rebalance")
        )
        counts_df = parsed_df.groupBy(FILE_NAME).agg(
            lit(batch.number).cast("bigint").alias("batch_no"),
            count("record").alias("records"),
            count(MALFORMED_LINE).alias("malformed_lines"),
        )
        side_outputs = {self.quarantine: malformed_df, self.ledger: counts_df}
        with cached(parsed_df):
            # Populate the cache with one write first. Concurrent writes could each parse the same lines.
            self.records.append(valid_df, batch)
            run_concurrently(
                self._spark,
                [partial(t.append, df, batch) for t, df in side_outputs.items()],
            )
            if on_records:
                on_records(valid_df.drop(FILE_NAME), batch)


def _is_header() -> Column:
    """Return a condition matching the first line of each file, regardless of its content.

    Each file block is read in order by a single task. Lines are numbered and compared within that
    scan, so the result does not depend on how Spark packs blocks into tasks.
    """
    block_window = Window.partitionBy("path", "block").orderBy(
        monotonically_increasing_id()
    )
    return (col("block") == 0) & (row_number().over(block_window) == 1)


def _file_name() -> Column:
    """Return the path's ``file_name=<name>`` partition value if present, otherwise its base name."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_prefix = f"/{FILE_NAME}="
    partition_value = substring_index(
        substring_index("path", partition_prefix, -1), "/", 1
    )
    return when(
        col("path").contains(partition_prefix),
        percent_decode(percent_decode(partition_value)),
    ).otherwise(percent_decode(substring_index("path", "/", -1)))
