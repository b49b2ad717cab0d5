"""Create and register catalog schemas and tables so that they can be queried by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.functions.columns import (
    quote_identifiers,
    quote_identifier,
    sql_string_literal,
)
from cupel.sources.folders import SharedPath
from cupel.sources.stored import (
    Batch,
    StoredTable,
    repartition_for_write,
    partitioned_write_conf,
)

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500


def require_catalog(spark: SparkSession, catalog: str) -> None:
    """Raise ``ValueError`` unless the session has a catalog of this name."""
    configured = spark.conf.get(f"spark.sql.catalog.{catalog}", None)
    if not (configured or spark.catalog.listCatalogs(catalog)):
        raise ValueError(f"the session has no catalog named {catalog!r}")


def validate_table_name(spark: SparkSession, name: str) -> str:
    """Return the table name, checking that the catalog exists for ``catalog.schema.table``."""
    if name.count(".") == 2 and "`" not in name:
        require_catalog(spark, name.partition(".")[0])
    return name


def create_schema(
    spark: SparkSession, name: str, comment: str = "", location: str | None = None
) -> None:
    """Create a schema if it does not exist."""
    location_clause = _location_clause(spark, location)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_name(name)} COMMENT {sql_string_literal(comment)} {location_clause}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    comment: str = "",
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    options: str = "",
) -> None:
    """Create a Parquet table if it does not exist. ``schema`` may be DDL with column comments."""
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    partition_by_clause = (
        f"PARTITIONED BY ({', '.join(quote_identifiers(partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_name(name)} ({ddl}) USING parquet {options} {partition_by_clause} "
        f"{_location_clause(spark, location)} {_metadata_clauses(comment, properties)}"
    )


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add any columns in ``schema`` that are missing from the table."""
    existing_cols = {col_name.lower() for col_name in spark.table(_name(name)).columns}
    if missing := StructType(
        [field for field in schema if field.name.lower() not in existing_cols]
    ):
        spark.sql(
            f"ALTER TABLE {_name(name)} ADD COLUMNS ({missing.toNullable().toDDL()})"
        )


def register_external_table(
    spark: SparkSession, name: str, schema_ddl: str, path: str, comment: str = ""
) -> None:
    """Register a Parquet directory or file in place as an external table, unless ``name`` exists."""
    options = ""
    if SharedPath(spark, path).is_file():
        # Streaming reads require a directory, so register the parent and filter for the file.
        path, _, file_name = path.rpartition("/")
        options = f"OPTIONS (pathGlobFilter {sql_string_literal(file_name)})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_name(name)} ({schema_ddl}) USING parquet {options} "
        f"{_location_clause(spark, path or '.')} COMMENT {sql_string_literal(comment)}"
    )


def append_rows(rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a catalog table with these partition columns, matching columns by position."""
    with partitioned_write_conf(rows.sparkSession, partition_by):
        repartition_for_write(rows, partition_by).write.insertInto(_name(name))


def publish_table(
    table: StoredTable,
    name: str,
    comment: str = "",
    properties: Mapping[str, str] | None = None,
    latest: Batch | None = None,
) -> None:
    """Register a stored table in the catalog as ``schema.name``.

    An unpartitioned, append-only table becomes a plain external table, which any job can stream.
    Any other becomes a view over the partitioned external table ``<name>__files<build>``, so that
    readers switch to a new build atomically. Pass ``latest`` if it is the only new batch since the
    last call, to register only its partitions.
    """
    spark = table.spark
    layout = table.layout()
    build_dir = table.folder()
    if not layout.keys and not layout.partition_by:
        options = "OPTIONS (recursiveFileLookup true)"
        if _prepare_table_creation(spark, name, layout.schema, build_dir):
            create_table(
                spark,
                name,
                layout.schema,
                comment,
                properties,
                (),
                str(build_dir),
                options,
            )
        spark.catalog.refreshTable(_name(name))
        return

    backing_table = f"{name}__files{table.builds()}"
    file_schema = layout.file_schema
    is_new = _prepare_table_creation(spark, backing_table, file_schema, build_dir)
    if is_new:
        create_table(
            spark,
            backing_table,
            file_schema,
            comment,
            properties,
            layout.levels,
            str(build_dir),
        )
    batch_glob = latest.folder if latest and not is_new else "*=*"
    if leaf_dirs := build_dir.glob(batch_glob + "/*=*" * (len(layout.levels) - 1)):
        root = build_dir.qualified()
        for chunk in batched(leaf_dirs, _PARTITIONS_PER_STATEMENT):
            partition_clauses = " ".join(
                _partition_clause(root, leaf_dir) for leaf_dir in chunk
            )
            spark.sql(
                f"ALTER TABLE {_name(backing_table)} ADD IF NOT EXISTS {partition_clauses}"
            )
    query = layout.query(_name(backing_table))
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(name)} {_metadata_clauses(comment, properties)} AS {query}"
    )
    # Keep the previous build registered for in-flight queries, and drop the one before it.
    if is_new and table.builds() > 2:
        _prepare_table_creation(
            spark, f"{name}__files{table.builds() - 2}", file_schema, build_dir
        )


def _prepare_table_creation(
    spark: SparkSession, name: str, schema: StructType, location: SharedPath
) -> bool:
    """Return whether the table must be created. Drops a stale catalog entry but not its files."""
    if not spark.catalog.tableExists(_name(name)):
        return True
    details = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {_name(name)}").collect()
    }
    same_schema = set(spark.table(_name(name)).dtypes) == {
        (field.name, field.dataType.simpleString()) for field in schema
    }
    if same_schema and details.get("Location") == location.qualified():
        return False
    if details["Type"] != "EXTERNAL":
        raise ValueError(
            f"the name {name} is taken by a table that holds data of its own"
        )
    spark.sql(f"DROP TABLE {_name(name)}")
    return True


def _partition_clause(root: str, partition_dir: str) -> str:
    partition_spec = []
    for segment in partition_dir.split("/"):
        name, value = map(unquote, segment.split("="))
        partition_spec.append(
            f"{quote_identifier(name)} = {'NULL' if value == _HIVE_DEFAULT_PARTITION else sql_string_literal(value)}"
        )
    return f"PARTITION ({', '.join(partition_spec)}) LOCATION {sql_string_literal(f'{root}/{partition_dir}')}"


def _metadata_clauses(comment: str, properties: Mapping[str, str] | None) -> str:
    pairs = ", ".join(
        " = ".join(map(sql_string_literal, pair)) for pair in (properties or {}).items()
    )
    return f"COMMENT {sql_string_literal(comment)}" + (
        f" TBLPROPERTIES ({pairs})" if pairs else ""
    )


def _location_clause(spark: SparkSession, path: str | None) -> str:
    return (
        f"LOCATION {sql_string_literal(SharedPath(spark, path).qualified())}"
        if path
        else ""
    )


def _name(qualified_name: str) -> str:
    return ".".join(quote_identifiers(qualified_name.split(".")))
