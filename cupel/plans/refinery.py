"""Run a table spec's pipeline: source, raw copy, transformations, rules, staging and silver."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.rules import RuleCounts
from cupel.operators.steps import Step
from cupel.plans.outputs import BATCH_TIME, METRICS, ORIGIN, OutputTables
from cupel.plans.spec import (
    CHANGES,
    QUARANTINE,
    RAW,
    SILVER,
    STAGING,
    Configuration,
    TableSpec,
)
from cupel.session import run_concurrently
from cupel.sources import catalog
from cupel.sources.folders import SharedPath
from cupel.sources.stored import Batch, StoredTable
from cupel.sources.workspace import Workspace
from cupel.streaming import runner
from cupel.streaming.ingest import FILE_NAME, FileIngest

MALFORMED = "malformed"

# Name and comment templates for each output, formatted with the spec's table name.
_TABLE_NAME_TEMPLATES = {
    RAW: "{}_bronze_raw",
    MALFORMED: "{}_bronze_malformed",
    STAGING: "{}_silver_staging",
    QUARANTINE: "{}_quarantine",
    SILVER: "silver_{}",
    CHANGES: "silver_{}_changes",
    METRICS: "{}_rule_metrics",
}
_TABLE_COMMENT_TEMPLATES = {
    RAW: "Every source row of {}, unchanged",
    MALFORMED: "Lines in the files of {} that are no records",
    STAGING: "Every valid version of {}, cleaned",
    QUARANTINE: "Rows of {} that broke a drop rule",
    SILVER: "Refined {}: cleaned, checked and free of duplicates",
    CHANGES: "Row changes made to refined {}",
    METRICS: "Rule violations of {} per batch",
}
SILVER_PROPERTIES = {"quality": "silver"}


class Refinery:
    """Streaming pipeline that maintains the output tables of one spec.

    All outputs downstream of the raw copy are written from the same micro-batch, and each tracks
    its committed batches, so a run can be interrupted at any point and safely restarted.
    If ``schema`` is set, the outputs are also registered in the catalog. ``source`` is a stream
    that overrides the spec's source. For text file sources, ``files`` holds the ``FileIngest``.
    """

    def __init__(
        self,
        space: Workspace,
        spec: TableSpec,
        schema: str | None = None,
        source: DataFrame | None = None,
    ):
        self.spec = spec
        self.raw_path = space.path(self._name(RAW))
        self.staging = space.table(self._name(STAGING))
        self.quarantine = space.table(self._name(QUARANTINE))
        self.silver = space.table(self._name(SILVER), spec.partition_by)
        self.changes = space.table(self._name(CHANGES))
        self.metrics = space.table(self._name(METRICS))
        self.files = None
        if spec.line_format and source is None:
            prefix = f"{spec.table_name}_bronze"
            options = spec.source_options
            self.files = FileIngest(
                space, prefix, spec.bronze_path, spec.line_format, options
            )
        withdrawn = space.table(f"{spec.table_name}_withdrawn")
        self._outputs = OutputTables(
            spec,
            self.staging,
            self.quarantine,
            self.silver,
            self.changes,
            self.metrics,
            withdrawn,
        )
        self._spark = space.spark
        self._progress = SharedPath(space.spark, space.progress(spec.table_name))
        self._schema = schema
        self._source = source
        self.tallies: list[RuleCounts] = []

    def run(
        self,
        full_refresh: bool = False,
        after_batch: Callable[[RuleCounts], None] | None = None,
    ) -> list[RuleCounts]:
        """Process the rows that arrived since the last run and return the rule counts per batch.

        A ``full_refresh`` ignores existing checkpoints and rebuilds the tables, so spec changes
        also apply to historical rows. It writes to shadow tables and diffs them against the live
        tables once, at the end. Readers see the old tables until then, and the next run resumes
        an interrupted refresh.
        ``after_batch`` is called after a batch is written but before its checkpoint is committed.
        """
        refresh_id, self.tallies = self._settle() + full_refresh, []
        is_refreshing = self._is_unfinished(refresh_id)
        outputs = self._outputs.aside(refresh_id) if is_refreshing else self._outputs

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.tallies.append(outputs.store(batch_df, batch))
            if not is_refreshing:
                self._compact_if_due(batch)
            if after_batch:
                after_batch(self.tallies[-1])

        _, stream_df = self._open_source()
        runner.process_available(
            stream_df, self._stream_progress(refresh_id), process_batch
        )
        if is_refreshing:
            self._rebuilt(refresh_id).make_folder()
            self._outputs.adopt(refresh_id)
        self._publish()
        return self.tallies

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger interval such as ``"1 minute"``."""
        refresh_id = self._settle()
        if self._is_unfinished(refresh_id):
            self.run()
        self._publish()

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._outputs.store(batch_df, batch)
            self._publish(batch)
            self._compact_if_due(batch)

        raw_queries, stream_df = self._open_source(interval)
        return [
            *raw_queries,
            runner.start(
                stream_df, self._stream_progress(refresh_id), process_batch, interval
            ),
        ]

    def load(self, raw_df: DataFrame, batch: Batch | None = None) -> RuleCounts:
        """Process raw rows outside the stream. Pass a ``batch`` to make retries idempotent."""
        self._settle()
        rule_counts = self._outputs.store(raw_df, batch)
        self._publish()
        return rule_counts

    def replay_quarantine(self, repair_steps: Iterable[Step]) -> None:
        """Apply repair steps to the quarantined source rows and load those that now pass.

        Only rows that still fail stay in quarantine. Strict casts and fail rules are enforced as
        for any batch. If the call is interrupted, retry it with the same steps before the next run.
        """
        self._settle()
        self._outputs.replay_quarantine(repair_steps)
        self._publish()

    def withdraw(self, origins_df: DataFrame) -> None:
        """Roll back from silver the files or deliveries listed in a single-column DataFrame.

        Affected keys are recomputed from staging, where rows keep their ``_origin``; the source is
        not read. Later runs and refreshes also exclude the withdrawn rows from silver. The call is
        idempotent. If it is interrupted, retry it before the next run.
        """
        if self._is_unfinished(self._settle()):
            self.run()
        self._outputs.withdraw(origins_df)
        self._publish()

    def compact(self) -> list[str]:
        """Compact the silver table's batches into one. Must not run while a batch is being written.

        Returns the directories that the tables no longer reference, for a retention job to delete.
        Other outputs are not compacted, since downstream streams would read rewritten files as new.
        """
        if self.silver.exists():
            self.silver.compact()
        self._publish()
        return [
            path
            for table in self._stored_tables().values()
            for path in table.unused_folders()
        ]

    def rule_totals(self) -> DataFrame:
        """Return the passed and failed row counts per rule since the last full refresh."""
        totals = [F.sum(name).alias(name) for name in ("passed_rows", "failed_rows")]
        return self.metrics.read().groupBy("rule_name", "action").agg(*totals)

    def read_source(self) -> DataFrame:
        """Read the current snapshot of the spec's source or, for text files, all ingested rows."""
        if self.files:
            return self.files.records.read().drop(FILE_NAME)
        if self.spec.bronze_table:
            return self._spark.table(
                catalog.validate_table_name(self._spark, self.spec.bronze_table)
            )
        return self._spark.read.options(**self.spec.source_options).parquet(
            self.spec.bronze_path
        )

    def catalog_name(self, output: str) -> str:
        """Return the qualified name under which an output is published."""
        return f"{self._schema}.{self._name(output)}"

    def _compact_if_due(self, batch: Batch) -> None:
        if (
            self.spec.compact_every
            and (batch.number + 1) % self.spec.compact_every == 0
        ):
            self.compact()

    def _name(self, output: str) -> str:
        return _TABLE_NAME_TEMPLATES[output].format(self.spec.table_name)

    def _stored_tables(self) -> dict[str, StoredTable]:
        tables = self._outputs.wanted()
        if self.files:
            tables |= {RAW: self.files.records, MALFORMED: self.files.quarantine}
        return {output: table for output, table in tables.items() if table.exists()}

    def _open_source(
        self, interval: str | None = None
    ) -> tuple[list[StreamingQuery], DataFrame]:
        """Return the query that writes the raw copy, if any, and the stream to process.

        Without a trigger interval, blocks until the raw copy has caught up. The stream includes
        the micro-batch timestamp, which is consistent across outputs and replays.
        """
        raw_queries = []
        if self.files:
            if interval:
                raw_queries.append(self.files.start(interval))
            else:
                self.files.run()
            stream_df = self.files.stream().withColumnRenamed(FILE_NAME, ORIGIN)
        else:
            stream_df = self._stream_source()
            if RAW in self.spec.outputs:
                raw_queries.append(self._copy_raw(stream_df, interval))
                options = self.spec.source_options
                stream_df = runner.stream_parquet(
                    self._spark, self.raw_path, stream_df.schema, options
                )
        return raw_queries, stream_df.withColumn(BATCH_TIME, current_timestamp())

    def _stream_source(self) -> DataFrame:
        spark, spec = self._spark, self.spec
        if self._source is not None:
            return self._source
        if spec.bronze_table:
            name = catalog.validate_table_name(spark, spec.bronze_table)
            return runner.stream_table(spark, name, spec.source_options)
        if spec.bronze_path:
            return runner.stream_parquet(
                spark, spec.bronze_path, None, spec.source_options
            )
        raise ValueError(
            f"table {spec.table_name} needs a bronze_table or a bronze_path"
        )

    def _copy_raw(self, source: DataFrame, interval: str | None) -> StreamingQuery:
        name = self.catalog_name(RAW)
        comment = _TABLE_COMMENT_TEMPLATES[RAW].format(self.spec.table_name)
        if self._schema:
            catalog.create_table(
                self._spark, name, source.schema, comment, location=self.raw_path
            )
            catalog.add_missing_columns(self._spark, name, source.schema)
        query = runner.start_parquet_sink(
            source, f"{self._progress}/raw", self.raw_path, interval
        )
        if not interval:
            query.awaitTermination()
        if self._schema:
            self._spark.catalog.refreshTable(name)
        return query

    def _stream_progress(self, refresh_id: int) -> str:
        """Return the checkpoint location. Each full refresh gets its own, so none is deleted."""
        return f"{self._progress}/refine-{refresh_id:06d}"

    def _rebuilt(self, refresh_id: int) -> SharedPath:
        """Return the path of the marker created once a full refresh has read its whole source."""
        return self._progress / f"rebuilt-{refresh_id:06d}"

    def _is_unfinished(self, refresh_id: int) -> bool:
        return refresh_id > 0 and not self._rebuilt(refresh_id).exists()

    def _settle(self) -> int:
        """Complete any interrupted table swap and return the ID of the latest full refresh."""
        self._outputs.resume()
        refresh_id = int(
            (self._progress.last("refine-*") or "refine-0").removeprefix("refine-")
        )
        if refresh_id and not self._is_unfinished(refresh_id):
            self._outputs.adopt(refresh_id)
        return refresh_id

    def _publish(self, latest_batch: Batch | None = None) -> None:
        if not self._schema:
            return
        for output, table in self._stored_tables().items():
            comment = _TABLE_COMMENT_TEMPLATES[output].format(self.spec.table_name)
            properties = SILVER_PROPERTIES if output == SILVER else None
            catalog.publish_table(
                table, self.catalog_name(output), comment, properties, latest_batch
            )


def build_refineries(space: Workspace, config: Configuration) -> dict[str, Refinery]:
    """Build a ``Refinery`` per table, keyed by table name. Creates the target schema if needed."""
    schema = config.schema
    if schema:
        if config.catalog:
            catalog.require_catalog(space.spark, config.catalog)
            schema = f"{config.catalog}.{schema}"
        catalog.create_schema(
            space.spark, schema, config.description or config.pipeline_name
        )
    return {spec.table_name: Refinery(space, spec, schema) for spec in config.tables}


def refine(
    space: Workspace, config: Configuration, full_refresh: bool = False
) -> dict[str, Refinery]:
    """Run the pipeline for every table in a configuration.

    Tables run concurrently, each with its own checkpoint. A failure in one does not block the
    others; its error is raised after they finish.
    """
    refineries = build_refineries(space, config)
    run_concurrently(
        space.spark,
        [partial(refinery.run, full_refresh) for refinery in refineries.values()],
    )
    return refineries
