"""The shared working directory for a job's tables, checkpoints and intermediate results."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.catalog import create_schema
from cupel.sources.folders import ScratchFolder
from cupel.sources.stored import StoredTable

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


class Workspace:
    """A working directory that is shared by all executors and survives executor loss.

    Pass the same ``root`` to resume an earlier run. By default, a new directory is used under the
    cluster's ``spark.checkpoint.dir``. As a context manager, the workspace deletes its intermediate
    results on exit. Tables and streaming checkpoints are always retained.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{_get_shared_folder(spark)}/cupel-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._intermediates: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release(*self._intermediates)

    def path(self, name: str) -> str:
        """Return the path of an entry in this workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return the named stored table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name), partition_by)

    def progress(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path(f"progress/{name}")

    def schema(self, layer: str, comment: str = "") -> str:
        """Create this workspace's catalog schema for a layer if needed, and return its name."""
        name = f"{layer}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        create_schema(self.spark, name, comment, self.path(f"schemas/{layer}"))
        return name

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and survive executor loss."""
        scratch_dir = ScratchFolder(self.spark, self.path("intermediate"))
        df.write.parquet(str(scratch_dir))
        materialized_df = self.spark.read.schema(df.schema).parquet(str(scratch_dir))
        self._intermediates[materialized_df] = scratch_dir
        return materialized_df

    def release(self, *materialized_dfs: DataFrame) -> None:
        """Delete the files of ``materialize`` results that will not be read again."""
        for df in materialized_dfs:
            self._intermediates.pop(df).remove()


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return spark.sparkContext.getCheckpointDir()
