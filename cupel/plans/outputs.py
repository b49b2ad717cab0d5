"""Output tables of a table spec, and the logic that writes a batch of raw rows to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from cupel.functions.columns import quote_identifiers
from cupel.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    UNCHANGED,
    diff_snapshots,
)
from cupel.operators.history import VALID_FROM
from cupel.operators.rules import FAIL, RuleCounts
from cupel.operators.skew import adaptive_join
from cupel.operators.steps import AUDIT_COLUMNS, Step, clean, enforce_strict_casts
from cupel.plans.spec import CHANGES, QUARANTINE, RAW, SILVER, STAGING, TableSpec
from cupel.session import cached, run_concurrently, create_small_df
from cupel.sources.stored import Batch, StoredTable
from cupel.streaming.sinks import (
    ChangeListener,
    upsert_scd2_history,
    overwrite_keys,
    upsert,
    filter_by_keys,
)

METRICS = "metrics"

# Struct column that preserves the original source row of a quarantined row.
SOURCE_ROW = "_source_row"
# Optional column identifying a raw row's source file or delivery. Kept in staging, not in silver.
ORIGIN = "_origin"
BATCH_TIME = "_batch_time"

_METRIC_COLUMNS = "batch_no bigint, rule_name string, action string, passed_rows bigint, failed_rows bigint"


@dataclass
class OutputTables:
    """Tables downstream of the raw copy. Each skips committed batches, so retries are safe.

    Strict casts and fail rules are validated before the first write. Staging is written first, in
    the pass that counts rule violations. Silver then reads the cleaned rows from staging, which
    avoids caching the whole batch.
    """

    spec: TableSpec
    staging: StoredTable
    quarantine: StoredTable
    silver: StoredTable
    changes: StoredTable
    metrics: StoredTable
    withdrawn: StoredTable
    _commits: int | None = field(default=None, init=False)

    def wanted(self) -> dict[str, StoredTable]:
        """Return the enabled non-raw tables and the metrics table, keyed by output name."""
        return {
            name: getattr(self, name)
            for name in (*self.spec.outputs, METRICS)
            if name != RAW
        }

    def resume(self) -> None:
        """Invalidate the cached commit count, since another writer may have committed."""
        self._commits = None

    def store(self, raw_df: DataFrame, batch: Batch | None) -> RuleCounts:
        """Process raw rows and write every output, using their ``_batch_time`` if present."""
        rules = self.spec.rules
        steps = self.spec.transformations
        batch_time = col(BATCH_TIME) if BATCH_TIME in raw_df.columns else _now()
        if QUARANTINE in self.spec.outputs:
            raw_df = raw_df.withColumn(
                SOURCE_ROW, struct(*quote_identifiers(raw_df.drop(BATCH_TIME).columns))
            )
        cleaned_df = clean(raw_df, steps, batch_time).drop(BATCH_TIME)
        precomputed_counts = self._check_gates(raw_df, steps, cleaned_df)
        if STAGING in self.spec.outputs and batch and not self.staging.holds(batch):
            precomputed_counts = self._stage(raw_df.drop(SOURCE_ROW), batch_time, batch)
            valid_df = self.staging.appended_by(batch)
        else:
            valid_df = rules.accepted(cleaned_df)

        def record_metrics() -> RuleCounts:
            rule_counts = precomputed_counts or rules.tally(cleaned_df)
            self.metrics.append(self._metric_rows(rule_counts, batch), batch)
            return rule_counts

        writers = [record_metrics, *self._valid_row_writers(valid_df, batch)]
        if QUARANTINE in self.spec.outputs:
            rejected_df = rules.rejected(cleaned_df).hint("rebalance")
            writers.append(partial(self.quarantine.append, rejected_df, batch))
        rule_counts, *_ = run_concurrently(self.silver.spark, writers)
        return rule_counts

    def replay_quarantine(self, repair_steps: Iterable[Step]) -> None:
        """Repair and reprocess quarantined source rows. Rows that still fail stay quarantined."""
        quarantined_df = self.quarantine.read().select(f"{SOURCE_ROW}.*", SOURCE_ROW)
        steps = [*repair_steps, *self.spec.transformations]
        repaired_df = clean(quarantined_df, steps, _now())
        self._check_gates(quarantined_df, steps, repaired_df)
        batch = Batch("quarantine", self.quarantine.builds())
        valid_df = self.spec.rules.accepted(repaired_df)
        run_concurrently(self.silver.spark, self._valid_row_writers(valid_df, batch))
        self.quarantine.replace(self.spec.rules.rejected(repaired_df))

    def withdraw(self, origins_df: DataFrame) -> None:
        """Recompute each key staged from these origins, using only rows from other origins."""
        if not {STAGING, SILVER} <= set(self.spec.outputs) or self.spec.scd_type != 1:
            raise ValueError(
                "withdrawing needs staging and a silver table of scd_type 1"
            )
        origins_df = origins_df.toDF(ORIGIN).distinct()
        versioning = self.spec.versioning
        staged_df = self.staging.read()
        affected_df = adaptive_join(staged_df, origins_df, [ORIGIN], "semi")
        keys_df = affected_df.select(quote_identifiers(versioning.keys)).distinct()
        batch = Batch("withdrawal", len(self.withdrawn.batches()))
        with cached(keys_df):
            versions_df = filter_by_keys(staged_df, keys_df, versioning.keys)
            remaining_df = self._standing(
                adaptive_join(versions_df, origins_df, [ORIGIN], "anti")
            )
            listener = self._feed(batch)
            deletes = self.spec.delete_marker
            overwrite_keys(
                self.silver, keys_df, remaining_df, versioning, batch, listener, deletes
            )
        self.withdrawn.append(origins_df, batch)

    def aside(self, refresh_id: int) -> OutputTables:
        """Return the unpublished shadow tables for a full refresh, with no change feed."""
        spec = self.spec.storing(
            *(name for name in self.spec.outputs if name != CHANGES)
        )
        tables = {
            name: table.aside(f"refresh-{refresh_id}")
            for name, table in self.wanted().items()
        }
        return replace(self, spec=spec, **tables)

    def adopt(self, refresh_id: int) -> None:
        """Publish a completed refresh's changes, then swap in its shadow tables. Idempotent."""
        shadow_tables = {
            name: t for name, t in self.aside(refresh_id).wanted().items() if t.exists()
        }
        if SILVER in shadow_tables and CHANGES in self.spec.outputs:
            self._record_refresh(
                shadow_tables[SILVER].read(by_key=True), Batch("refresh", refresh_id)
            )
        for name, table in shadow_tables.items():
            getattr(self, name).adopt(table)

    def _record_refresh(self, new_df: DataFrame, batch: Batch) -> None:
        old_df = (
            self.silver.read(by_key=True) if self.silver.exists() else new_df.limit(0)
        )
        if old_df.dtypes == new_df.dtypes:
            keys = [
                *self.spec.primary_keys,
                *([VALID_FROM] if self.spec.scd_type == 2 else []),
            ]
            changes_df = diff_snapshots(old_df, new_df, keys, AUDIT_COLUMNS)
            self._record_changes(batch, changes_df.hint("rebalance"))
            return
        # Snapshots with different schemas cannot be diffed, so reset the change feed.
        inserts_df = new_df.withColumn(CHANGE_TYPE, lit(INSERT)).hint("rebalance")
        self.changes.replace(_to_change_feed(inserts_df, version=1))
        self.resume()

    def _check_gates(
        self, raw_df: DataFrame, steps: Iterable[Step], cleaned_df: DataFrame
    ) -> RuleCounts | None:
        """Raise on a failed strict cast or a fail-rule violation, even in a dropped row."""
        enforce_strict_casts(raw_df, steps)
        if not self.spec.rules.having(FAIL):
            return None
        rule_counts = self.spec.rules.tally(cleaned_df)
        rule_counts.enforce()
        return rule_counts

    def _stage(self, raw_df: DataFrame, batch_time: Column, batch: Batch) -> RuleCounts:
        """Append valid rows to staging and count rule violations in the same pass."""
        rules = self.spec.rules
        steps = self.spec.transformations

        # A step may fail on a dropped row, so valid rows are cleaned from their source row.
        # For dropped rows, Spark then computes only the columns that the rules reference.
        def write_staging(df: DataFrame) -> None:
            valid_df = rules.accepted(df).select(f"{SOURCE_ROW}.*")
            self.staging.append(
                clean(valid_df, steps, batch_time).drop(BATCH_TIME), batch
            )

        return rules.tally(
            clean(raw_df.withColumn(SOURCE_ROW, struct("*")), steps, batch_time),
            write_staging,
        )

    def _valid_row_writers(
        self, valid_df: DataFrame, batch: Batch | None
    ) -> list[Callable[[], None]]:
        writers = {STAGING: self.staging.append, SILVER: self._update_silver}
        enabled_writers = [
            write for output, write in writers.items() if output in self.spec.outputs
        ]
        return [
            partial(write, valid_df.drop(SOURCE_ROW), batch)
            for write in enabled_writers
        ]

    def _update_silver(self, valid_df: DataFrame, batch: Batch | None) -> None:
        updates_df = self._standing(valid_df)
        spec = self.spec
        sink = upsert_scd2_history if spec.scd_type == 2 else upsert
        sink(
            self.silver,
            updates_df,
            spec.versioning,
            batch,
            self._feed(batch),
            spec.delete_marker,
        )

    def _standing(self, df: DataFrame) -> DataFrame:
        """Filter out rows from withdrawn origins and drop the origin column."""
        if ORIGIN in df.columns and self.withdrawn.exists():
            df = adaptive_join(df, self.withdrawn.read().distinct(), [ORIGIN], "anti")
        return df.drop(ORIGIN)

    def _feed(self, batch: Batch | None) -> ChangeListener | None:
        return (
            partial(self._record_changes, batch)
            if CHANGES in self.spec.outputs
            else None
        )

    def _record_changes(self, batch: Batch | None, changes_df: DataFrame) -> None:
        if self._commits is None:
            self._commits = len(self.changes.batches())
        if not self.changes.holds(batch):
            self.changes.append(_to_change_feed(changes_df, self._commits + 1), batch)
            self._commits += 1

    def _metric_rows(self, rule_counts: RuleCounts, batch: Batch | None) -> DataFrame:
        batch_number = batch.number if batch else None
        rows = [
            (
                batch_number,
                rule.name,
                rule.action,
                rule_counts.rows - failed_count,
                failed_count,
            )
            for rule, failed_count in rule_counts.violations.items()
        ]
        return create_small_df(self.metrics.spark, rows, _METRIC_COLUMNS).coalesce(1)


def _to_change_feed(changes_df: DataFrame, version: int) -> DataFrame:
    commit_columns = {
        COMMIT_VERSION: lit(version).cast("bigint"),
        COMMIT_TIMESTAMP: _now(),
    }
    return changes_df.filter(col(CHANGE_TYPE) != UNCHANGED).withColumns(commit_columns)


def _now() -> Column:
    return lit(datetime.now(timezone.utc))
