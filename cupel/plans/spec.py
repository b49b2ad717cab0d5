"""JSON pipeline configuration and table specs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame

from cupel.functions.columns import as_tuple
from cupel.operators.dedup import Deletes, Ranking, Versioning
from cupel.operators.rules import RuleSet
from cupel.operators.steps import Step, apply_steps
from cupel.streaming.ingest import LineFormat

RAW = "raw"
STAGING = "staging"
QUARANTINE = "quarantine"
SILVER = "silver"
CHANGES = "changes"
OUTPUTS = (RAW, STAGING, QUARANTINE, SILVER, CHANGES)

_LINE_FORMATS = {"csv": LineFormat.csv, "json": LineFormat.json}


@dataclass(frozen=True)
class TableSpec:
    """One entry in a configuration's ``tables``. Field names match the JSON keys.

    The source is the catalog table ``bronze_table`` or the directory ``bronze_path``. The directory
    is read as Parquet unless ``bronze_format`` specifies a ``type`` (``csv`` or ``json``) and the
    arguments for that ``LineFormat``. ``source_options`` are passed to the stream reader.

    Each ``sequence_by`` entry is a column name or a mapping of ``Prefer`` fields. ``deletes`` gives
    the ``column`` and ``value`` that mark a delete. ``scd_type`` 1 keeps the current row per key
    and 2 keeps its full history. ``outputs`` lists the tables to write. ``compact_every`` compacts
    the silver table every N batches, which keeps a long-running stream from slowing down.
    """

    table_name: str
    bronze_table: str | None = None
    bronze_path: str | None = None
    bronze_format: Mapping[str, Any] | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    primary_keys: Sequence[str] = ()
    sequence_by: Ranking = ()
    deletes: Mapping[str, Any] | None = None
    partition_by: Sequence[str] = ()
    transformations: Sequence[Step] = ()
    expectations: Sequence[Mapping[str, str]] = ()
    scd_type: int = 1
    outputs: Sequence[str] = (RAW, STAGING, SILVER, CHANGES)
    compact_every: int | None = None

    def __post_init__(self):
        for name in ("primary_keys", "sequence_by", "partition_by", "outputs"):
            object.__setattr__(self, name, as_tuple(getattr(self, name) or ()))
        checks = {
            f"outputs must be among {OUTPUTS}": set(self.outputs) <= set(OUTPUTS),
            "scd_type must be 1 or 2": self.scd_type in (1, 2),
            "give bronze_table or bronze_path, not both": (
                not (self.bronze_table and self.bronze_path)
            ),
            "a silver table needs primary_keys and sequence_by": (
                SILVER not in self.outputs or (self.primary_keys and self.sequence_by)
            ),
            "changes need a silver table": CHANGES not in self.outputs
            or SILVER in self.outputs,
            "compact_every must be a positive number of batches": (
                self.compact_every is None
                or (isinstance(self.compact_every, int) and self.compact_every > 0)
            ),
            "deletes need a column": self.deletes is None or "column" in self.deletes,
            f"bronze_format needs a bronze_path and a type among {tuple(_LINE_FORMATS)}": (
                self.bronze_format is None
                or (
                    self.bronze_path and self.bronze_format.get("type") in _LINE_FORMATS
                )
            ),
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise ValueError(f"table {self.table_name}: {'; '.join(errors)}")

    @classmethod
    def from_config(
        cls, entry: Mapping[str, Any], variables: Mapping[str, str] | None = None
    ) -> TableSpec:
        """Build a spec from its JSON entry. ``variables`` replace ``${name}`` in its source."""
        if unknown_fields := set(entry) - {
            spec_field.name for spec_field in fields(cls)
        }:
            raise ValueError(
                f"table {entry.get('table_name')}: unknown fields {sorted(unknown_fields)}"
            )
        return cls(
            **_substitute_variables(entry, ("bronze_table", "bronze_path"), variables)
        )

    @property
    def rules(self) -> RuleSet:
        """The data quality rules, evaluated after the transformations."""
        return RuleSet.from_config(self.expectations)

    @property
    def versioning(self) -> Versioning:
        """The primary keys and ordering used to rank row versions."""
        return Versioning(self.primary_keys, self.sequence_by)

    @property
    def delete_marker(self) -> Deletes | None:
        """The delete marker, if any. Deletes are ranked like any other version of their key."""
        if self.deletes is None:
            return None
        return Deletes(**self.deletes, remove_key=True, null_is_live=True)

    @property
    def line_format(self) -> LineFormat | None:
        """The format of a text file source, or ``None`` for other sources."""
        if self.bronze_format is None:
            return None
        format_options = dict(self.bronze_format)
        return _LINE_FORMATS[format_options.pop("type")](**format_options)

    def storing(self, *outputs: str) -> TableSpec:
        """Return a copy of this spec with the given outputs."""
        return replace(self, outputs=outputs)

    def cleaned(self, raw_df: DataFrame) -> DataFrame:
        """Apply the transformations. Like ``valid`` and ``current``, lazy and writes nothing."""
        return apply_steps(raw_df, self.transformations)

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass the drop rules."""
        return self.rules.accepted(self.cleaned(raw_df))

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Return the top-ranked valid row for each key, unless that row is a delete."""
        current_df = self.versioning.current(self.valid(raw_df))
        return (
            current_df.filter(self.delete_marker.live)
            if self.delete_marker
            else current_df
        )


@dataclass(frozen=True)
class Configuration:
    """A pipeline's table specs. If ``schema`` is set, their outputs are registered in it."""

    tables: Sequence[TableSpec]
    pipeline_name: str = "cupel"
    description: str = ""
    catalog: str | None = None
    schema: str | None = None

    def __post_init__(self):
        names = [spec.table_name.lower() for spec in self.tables]
        if len(set(names)) < len(names):
            raise ValueError(f"table names must differ: {names}")

    @classmethod
    def load(
        cls, path: str | Path, variables: Mapping[str, str] | None = None
    ) -> Configuration:
        """Load a configuration from a JSON file."""
        return cls.parse(Path(path).read_text(encoding="utf-8"), variables)

    @classmethod
    def parse(
        cls, text: str, variables: Mapping[str, str] | None = None
    ) -> Configuration:
        """Parse JSON text. ``variables`` replace ``${name}`` in sources, catalog and schema."""
        config = json.loads(text)
        tables = [TableSpec.from_config(entry, variables) for entry in config["tables"]]
        return cls(
            **{
                **_substitute_variables(config, ("catalog", "schema"), variables),
                "tables": tables,
            }
        )

    def table(self, name: str) -> TableSpec:
        """Return the spec for the named table."""
        return {spec.table_name: spec for spec in self.tables}[name]


def _substitute_variables(
    entry: Mapping[str, Any], keys: Sequence[str], variables: Mapping[str, str] | None
) -> dict[str, Any]:
    populated_keys = [key for key in keys if entry.get(key)]
    return {
        **entry,
        **{
            k: Template(entry[k]).safe_substitute(variables or {})
            for k in populated_keys
        },
    }
