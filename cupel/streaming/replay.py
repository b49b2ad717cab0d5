"""Replay stored rows into a landing folder as an ordered sequence of deliveries.

Intended for backfills and archives, where the order in which a streaming job receives rows matters.
Rows are staged once, unchanged, and each delivery is published with a single rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from cupel.session import get_shuffle_partitions
from cupel.sources.folders import SharedPath
from cupel.sources.workspace import Workspace
from cupel.streaming.ingest import FILE_NAME
from cupel.streaming.runner import stream_parquet

_DELIVERY = "_delivery"
_MIN_PIECE_LINES = 10_000
_MAX_PIECE_LINES = 1_000_000


def get_landing_folder(space: Workspace, name: str) -> str:
    """Return the landing folder for a replay. Replays with the same name append to one folder."""
    return space.path(f"{name}/landed")


class Deliveries:
    """Numbered deliveries staged next to a landing folder. Iterating publishes them in order."""

    def __init__(self, space: Workspace, name: str):
        self.spark = space.spark
        self.folder = get_landing_folder(space, name)
        self._tag = uuid.uuid4().hex
        self._waiting = SharedPath(
            space.spark, space.path(f"{name}/waiting-{self._tag}")
        )
        SharedPath(space.spark, self.folder).make_folder()

    def land(self, delivery_no: int) -> None:
        """Move a staged delivery into the landing folder. An empty delivery is a no-op."""
        staged_path = self._waiting / f"{_DELIVERY}={delivery_no}"
        if staged_path.exists():
            staged_path.move_to(
                SharedPath(self.spark, f"{self.folder}/{self._tag}-{delivery_no}")
            )

    def __iter__(self) -> Iterator[int]:
        partition_dirs = self._waiting.glob(f"{_DELIVERY}=*")
        # Yield once even for empty input, so that the job runs and creates its tables.
        for delivery_no in sorted(
            int(name.partition("=")[2]) for name in partition_dirs
        ) or [1]:
            self.land(delivery_no)
            yield delivery_no


class TableReplay(Deliveries):
    """Replays a table's rows as Parquet deliveries, numbered by the ``delivery`` expression."""

    def __init__(
        self, space: Workspace, rows: DataFrame, delivery: Column, name: str = "replay"
    ):
        super().__init__(space, name)
        self._schema = rows.schema
        deliveries_df = rows.withColumn(_DELIVERY, delivery)
        deliveries_df.write.partitionBy(_DELIVERY).parquet(str(self._waiting))

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream."""
        options = {"recursiveFileLookup": "true"}
        return stream_parquet(self.spark, self.folder, self._schema, options)


class FileReplay(Deliveries):
    """Replays archived text files from rows of ``file_name``, ``line_no`` and ``line_text``.

    Each file is written as a ``file_name=<name>`` partition in the earliest ``delivery`` of its
    lines. Large files are split into chunks, so that no task writes more than ``lines_per_piece``
    lines of one file. With ``header``, every chunk repeats the header and can be read independently.
    """

    def __init__(
        self,
        space: Workspace,
        lines_df: DataFrame,
        delivery: Column,
        header: bool = False,
        name: str = "replay",
        lines_per_piece: int | None = None,
    ):
        super().__init__(space, name)
        num_partitions = get_shuffle_partitions(space.spark)
        if lines_per_piece is None:
            target_lines = lines_df.count() // (4 * num_partitions)
            lines_per_piece = min(_MIN_PIECE_LINES + target_lines, _MAX_PIECE_LINES)
        chunked_df = lines_df.withColumn(
            "piece", floor(col("line_no") / lines_per_piece)
        )
        chunk_keys = [FILE_NAME, "piece"]
        first_line = F.min(struct("line_no", "line_text"))
        chunk_starts_df = chunked_df.groupBy(chunk_keys).agg(
            F.min(delivery).alias("due"), first_line.alias("first")
        )

        content_df = chunked_df.select(*chunk_keys, "line_no", "line_text")
        file_window = Window.partitionBy(FILE_NAME)
        if header:
            headers_df = chunk_starts_df.withColumn(
                "header", F.min("first").over(file_window)
            )
            content_df = content_df.union(
                headers_df.filter("header <> first").select(*chunk_keys, "header.*")
            )
        schedule_df = chunk_starts_df.select(
            *chunk_keys, F.min("due").over(file_window).alias(_DELIVERY)
        )
        # Repartition by the join keys first, so that the join needs no additional shuffle.
        deliveries_df = content_df.repartition(num_partitions, *chunk_keys).join(
            schedule_df, chunk_keys, "left"
        )
        sorted_df = deliveries_df.sortWithinPartitions(
            _DELIVERY, *chunk_keys, "line_no"
        )
        sorted_df.drop("line_no").write.partitionBy(_DELIVERY, *chunk_keys).text(
            str(self._waiting)
        )
