"""Merge-on-read Parquet tables with one directory per batch.

Each batch is a regular Spark write to a temporary directory, committed by a rename into the table::

    <table>/build-<n>/_batch=<name>/_kind=row/<partition directories>/part-*.parquet

Commits are therefore atomic and idempotent: a replayed batch is skipped if its directory exists.
Updates never rewrite files. They append the new rows and write the keys of the replaced rows under
``_kind=superseded``, and readers exclude those rows with an anti join. Overwriting or compacting a
table starts a new build. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, pmod, when
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cupel.functions.columns import quote_identifiers, column, quote_identifier
from cupel.functions.hashing import key_hash
from cupel.operators.changes import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE
from cupel.session import get_parquet_codec, temporary_conf
from cupel.sources.folders import SharedPath

ScanFilter = Callable[[DataFrame], DataFrame]

BATCH, KIND = "_batch", "_kind"
_SUPERSEDES = "_supersedes"
_BATCH_FOLDER_PATTERN = re.compile(rf"{BATCH}=(?P<stream>.*)_[-\d]+")

# A deleted key's last row is kept as a tombstone, hidden from readers, so that it takes precedence
# over late-arriving rows.
_ROW = "row"
_DELETED = "deleted"
_SUPERSEDED = "superseded"

# Superseded keys have no partition value, and compress so well that Spark underestimates their size.
# They are hash-bucketed across write tasks, with the bucket count proportional to the table's size.
_SUPERSEDED_BUCKET = "_superseded_share"
_STORED_BYTES_PER_BUCKET = 4 << 20

# Strings that are safe as directory names. Spark reads an empty string back as null, file systems
# limit name length, and a brace or a trailing underscore can form a glob pattern or a reserved name.
_MAX_FOLDER_NAME_BYTES = 64
_SAFE_FOLDER_NAME_PATTERN = r"\A[^}\p{Cntrl}]++(?<!_)\z"


@dataclass(frozen=True)
class Batch:
    """Identifies a stream's micro-batch. Numbers increase, and a replayed batch keeps its number."""

    stream: str
    number: int

    @property
    def folder(self) -> str:
        """The batch's directory name, which is the same in every table."""
        return f"{BATCH}={self.stream}_{self.number:012d}"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and merge keys."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()

    @property
    def text_folders(self) -> dict[str, str]:
        """Map each string partition column, which stays in the files, to its directory column."""
        string_cols = [
            f.name for f in self.schema if isinstance(f.dataType, StringType)
        ]
        return {
            name: f"{name}__folder" for name in self.partition_by if name in string_cols
        }

    @property
    def levels(self) -> list[str]:
        """The physical partition columns, outermost directory first."""
        return [
            BATCH,
            KIND,
            *(self.text_folders.get(name, name) for name in self.partition_by),
        ]

    @property
    def file_schema(self) -> StructType:
        """The physical schema, including internal columns."""
        internal_cols = [_SUPERSEDES, BATCH, KIND, *self.text_folders.values()]
        return StructType(
            [*self.schema, *(StructField(name, StringType()) for name in internal_cols)]
        )

    def query(
        self,
        relation: str,
        has_superseded: bool = True,
        for_merge: bool = False,
        by_key: bool = False,
    ) -> str:
        """Build the SQL that selects the table's current rows from a relation over its files.

        String partition values come from the directory name where possible, for partition pruning.
        """
        from_clause = f"{relation} AS held"
        if self.keys and has_superseded:
            key_conditions = "".join(
                f" AND held.{key} <=> gone.{key}"
                for key in quote_identifiers(self.keys)
            )
            # A range predicate keeps the batch column out of the join's shuffle keys.
            batch_comparison = f"BETWEEN gone.{_SUPERSEDES} AND" if by_key else "="
            from_clause += (
                f" ANTI JOIN {relation} AS gone ON gone.{KIND} = '{_SUPERSEDED}'"
                f" AND held.{BATCH} {batch_comparison} gone.{_SUPERSEDES}{key_conditions}"
            )
        output_cols = quote_identifiers(self.schema.names) + (
            [BATCH, KIND] if for_merge else []
        )
        kind_filter = (
            f"{KIND} <> '{_SUPERSEDED}'" if for_merge else f"{KIND} = '{_ROW}'"
        )

        def build_select(columns: list[str], condition: str) -> str:
            return f"SELECT {', '.join(columns)} FROM {from_clause} WHERE {kind_filter} AND {condition}"

        dir_cols = {
            quote_identifier(name): quote_identifier(dir_col)
            for name, dir_col in self.text_folders.items()
        }
        if not dir_cols or for_merge:
            return build_select(output_cols, "true")
        has_dir_values = " AND ".join(
            f"{dir_col} IS NOT NULL" for dir_col in dir_cols.values()
        )
        aliased_cols = [f"{dir_cols.get(name, name)} AS {name}" for name in output_cols]
        return f"{build_select(aliased_cols, has_dir_values)} UNION ALL {build_select(output_cols, f'NOT ({has_dir_values})')}"


class StoredTable:
    """A Parquet table on shared storage. ``partition_by`` only affects writes.

    ``build`` names a directory to use instead of the latest build.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        build: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._root = SharedPath(spark, path)
        self._build = build

    def builds(self) -> int:
        """Return the latest build number, or 0 if there are no builds."""
        return int((self._root.last("build-*") or "build-0").removeprefix("build-"))

    def folder(self) -> SharedPath:
        """Return the directory of the selected build, which defaults to the latest."""
        return self._root / (self._build or f"build-{self.builds() or 1:06d}")

    def layout(self) -> TableLayout | None:
        """Return the table's layout, or None if it has never been written."""
        metadata_dir = self.folder() / "_columns"
        latest_file = metadata_dir.last("*.json")
        if not latest_file:
            return None
        schema, partition_by, keys = json.loads(
            (metadata_dir / latest_file).read_text()
        )
        return TableLayout(
            StructType.fromJson(schema), tuple(partition_by), tuple(keys)
        )

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.folder().last("_columns/*.json") is not None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and (self.folder() / batch.folder).exists()

    def batches(self) -> list[str]:
        """List the batch directory names."""
        return self.folder().glob(f"{BATCH}=*")

    def read(self, by_key: bool = False, only: ScanFilter | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the result.

        Use ``by_key`` when passing a table with one row per key to ``diff_snapshots``, so that the
        diff and the anti join on superseded rows share one shuffle. ``only`` filters keys or
        batches at the file scan, before any shuffle.
        """
        return self._read(self.layout(), by_key=by_key, only=only)

    def appended_by(self, batch: Batch) -> DataFrame:
        """Read the rows appended by a batch, without listing other batch directories."""
        layout = self.layout()
        batch_dir = self.folder() / batch.folder
        scan_df = self.spark.read.schema(layout.schema).parquet(str(batch_dir))
        return scan_df.select(quote_identifiers(layout.schema.names))

    def superseded_keys(self, batch_filter: Column) -> DataFrame:
        """Return the distinct keys superseded by batches whose ``_batch`` matches the filter."""
        layout = self.layout()
        scan_df, _ = self._files(layout)
        superseded_df = scan_df.filter(batch_filter & (col(KIND) == _SUPERSEDED))
        return superseded_df.select(quote_identifiers(layout.keys)).distinct()

    def contenders(
        self, incoming_df: DataFrame, only: ScanFilter | None = None
    ) -> DataFrame:
        """Read the target rows for a merge, including tombstones, each with its ``_batch``.

        Columns that exist only in ``incoming_df`` are null. See ``read`` for ``only``.
        """
        return self._read(self._widened(incoming_df), for_merge=True, only=only).drop(
            KIND
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, which may add new columns, unless the batch is already committed."""
        if not self.holds(batch):
            self._add(rows, self._widened(rows), batch)

    def change(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        batch: Batch | None = None,
        is_deleted: Column | None = None,
    ) -> None:
        """Apply a change feed in one write. Deletes and preimages must come from ``contenders``.

        New rows that match ``is_deleted`` are stored as tombstones.
        """
        if self.holds(batch):
            return
        data_df = changes_df.drop(CHANGE_TYPE, BATCH)
        layout = replace(
            self._widened(data_df),
            keys=tuple(data_df.select(quote_identifiers(keys)).columns),
        )
        is_upsert = col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)
        kind = when(~is_upsert, _SUPERSEDED)
        if is_deleted is not None:
            kind = kind.when(is_deleted, _DELETED)
        needs_bucketing = layout.partition_by and self.exists()
        num_buckets = 1 + (
            self.folder().size() // _STORED_BYTES_PER_BUCKET if needs_bucketing else 0
        )
        bucket = (
            pmod(key_hash(layout.keys), lit(num_buckets)) if layout.keys else lit(0)
        )
        output_df = changes_df.filter(
            is_upsert | col(CHANGE_TYPE).isin(PREIMAGE, DELETE)
        ).select(
            *(
                when(is_upsert | (c in layout.keys), column(c)).alias(c)
                for c in data_df.columns
            ),
            when(~is_upsert, col(BATCH)).alias(_SUPERSEDES),
            kind.otherwise(_ROW).alias(KIND),
            when(~is_upsert, bucket).alias(_SUPERSEDED_BUCKET),
        )
        self._add(output_df, layout, batch)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` may be derived from it and may have a different schema."""
        self._rebuild(rows, self._layout_of(rows))

    def compact(self) -> None:
        """Compact all batches into one batch of well-sized files, dropping superseded rows."""
        layout = self.layout()
        self._rebuild(self._read(layout, for_merge=True).drop(BATCH), layout)

    def aside(self, name: str) -> StoredTable:
        """Return a staging table that is hidden from readers until promoted with ``adopt``."""
        return StoredTable(self.spark, self.path, self.partition_by, f"aside-{name}")

    def adopt(self, staging_table: StoredTable) -> None:
        """Promote a staging table to this table's next build with a single rename."""
        staging_table.folder().move_to(self._root / f"build-{self.builds() + 1:06d}")

    def unused_folders(self) -> list[str]:
        """List old builds and temporary directories left by a crash, safe to delete between runs."""
        unused = [*self._root.glob("build-*")[:-1], *self._root.glob("draft-*")]
        return [f"{self.path}/{name}" for name in unused]

    def _read(
        self,
        layout: TableLayout | None,
        for_merge: bool = False,
        by_key: bool = False,
        only: ScanFilter | None = None,
    ) -> DataFrame:
        if layout is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        scan_df, has_superseded = self._files(layout)
        query = layout.query("\0", has_superseded, for_merge, by_key)
        query = query.replace("{", "{{").replace("}", "}}").replace("\0", "{files}")
        return self.spark.sql(query, files=only(scan_df) if only else scan_df)

    def _files(self, layout: TableLayout) -> tuple[DataFrame, bool]:
        """Return a raw scan of the build's files, and whether they contain superseded keys."""
        build_dir = self.folder()
        leaf_dirs = build_dir.glob("/".join(["*=*"] * len(layout.levels)))
        reader = self.spark.read.schema(layout.file_schema).option(
            "basePath", str(build_dir)
        )
        # Cap listing parallelism: each directory has about one file, too few for a separate task.
        listing_conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        with temporary_conf(
            self.spark,
            listing_conf_key,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            scan_df = reader.parquet(
                *[f"{build_dir}/{leaf_dir}" for leaf_dir in leaf_dirs]
            )
        return scan_df, any(
            f"/{KIND}={_SUPERSEDED}" in leaf_dir for leaf_dir in leaf_dirs
        )

    def _layout_of(self, rows: DataFrame) -> TableLayout:
        partition_by = rows.select(quote_identifiers(self.partition_by)).columns
        return TableLayout(rows.schema.toNullable(), tuple(partition_by))

    def _widened(self, rows: DataFrame) -> TableLayout:
        """Return the layout evolved to the schema of ``rows``. Only additive changes are allowed."""
        stored = self.layout()
        incoming = self._layout_of(rows)
        if stored is None:
            return incoming
        same_partitioning = incoming.partition_by == stored.partition_by
        if not (
            same_partitioning and _is_schema_compatible(incoming.schema, stored.schema)
        ):
            raise ValueError(
                f"{self.path} holds {_describe_layout(stored)}, not {_describe_layout(incoming)}"
            )
        return replace(incoming, keys=stored.keys)

    def _rebuild(self, df: DataFrame, layout: TableLayout) -> None:
        staging_table = StoredTable(
            self.spark, self.path, build=f"draft-{uuid.uuid4().hex}"
        )
        staging_table._add(df, layout, None)
        # Keep an empty marker directory for each stream's last batch, which a restart may replay.
        batch_matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, self.batches())
        )
        for name in {match["stream"]: match[0] for match in batch_matches}.values():
            (staging_table.folder() / name).make_folder()
        self.adopt(staging_table)

    def _add(self, df: DataFrame, layout: TableLayout, batch: Batch | None) -> None:
        build_dir, stored = self.folder(), self.layout()
        if stored and stored.keys and stored.keys != layout.keys:
            raise ValueError(
                f"{self.path} has the keys {stored.keys}, not {layout.keys}"
            )
        temp_dir = self._root / f"draft-{uuid.uuid4().hex}"
        _write_parquet(df, layout, str(temp_dir))
        if layout != stored:
            metadata_file = (
                build_dir
                / f"_columns/{len(build_dir.glob('_columns/*.json')):06d}.json"
            )
            metadata = [layout.schema.jsonValue(), layout.partition_by, layout.keys]
            metadata_file.create_text(json.dumps(metadata))
        temp_dir.move_to(
            build_dir / (batch.folder if batch else f"{BATCH}={uuid.uuid4().hex}")
        )


def _write_parquet(df: DataFrame, layout: TableLayout, path: str) -> None:
    for name, dir_col in layout.text_folders.items():
        value = column(name)
        is_safe_name = (octet_length(value) <= _MAX_FOLDER_NAME_BYTES) & value.rlike(
            _SAFE_FOLDER_NAME_PATTERN
        )
        df = df.withColumn(dir_col, when(is_safe_name, value))
    partition_cols = layout.levels[1:]
    if KIND not in df.columns:
        partition_cols = partition_cols[1:]
        path = f"{path}/{KIND}={_ROW}"
    if _SUPERSEDED_BUCKET not in df.columns:
        df = repartition_for_write(df, partition_cols)
    else:
        # Changes are already distributed by key, so an unpartitioned table needs no rebalance.
        rebalance_cols = (
            [*partition_cols, _SUPERSEDED_BUCKET] if layout.partition_by else []
        )
        df = repartition_for_write(df, rebalance_cols).drop(_SUPERSEDED_BUCKET)
    if layout.keys:
        # Sort by key so that a merge can use Parquet statistics to skip data outside its key range.
        df = df.sortWithinPartitions(quote_identifiers([*partition_cols, *layout.keys]))
    with partitioned_write_conf(df.sparkSession, layout.partition_by):
        codec = get_parquet_codec(df.sparkSession)
        df.write.parquet(path, partitionBy=partition_cols, compression=codec)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns, splitting skewed partitions across write tasks."""
    return rows.hint("rebalance", *map(column, partition_by)) if partition_by else rows


def partitioned_write_conf(
    spark: SparkSession, partition_by: Sequence[str]
) -> AbstractContextManager:
    """Stop AQE from coalescing small partitions into one task. Each needs its own file anyway."""
    min_size_conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return (
        temporary_conf(spark, min_size_conf_key, "1") if partition_by else nullcontext()
    )


def _is_schema_compatible(incoming: DataType, stored: DataType) -> bool:
    if isinstance(incoming, StructType) and isinstance(stored, StructType):
        incoming_types = {f.name: f.dataType for f in incoming}
        return all(
            f.name in incoming_types
            and _is_schema_compatible(incoming_types[f.name], f.dataType)
            for f in stored
        )
    return incoming.simpleString() == stored.simpleString()


def _describe_layout(layout: TableLayout) -> str:
    return f"{layout.schema.simpleString()} partitioned by {list(layout.partition_by)}"
