"""Deduplicate rows to one version per key.

Deduplication by key uses a top-1 window. Spark applies the limit both before and after the
shuffle, so each task emits a single row per key and hot keys cause no skew. Null is treated as a
regular key value. Whole rows are selected: columns from different versions are never merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, row_number, struct
from pyspark.sql.types import StructField

from cupel.functions.columns import (
    quote_identifiers,
    as_tuple,
    column,
    unique_column_name,
)
from cupel.functions.hashing import ROW_HASH, fingerprint, per_key
from cupel.operators.steps import AUDIT_COLUMNS, stack


@dataclass(frozen=True)
class Prefer:
    """One term of a ranking: a column, its sort direction and its null ordering."""

    column: str
    highest: bool = True
    null_wins: bool = False

    def winner_first(self) -> Column:
        """Return the sort expression that ranks the preferred row first."""
        direction = "desc" if self.highest else "asc"
        nulls = "first" if self.null_wins else "last"
        return getattr(column(self.column), f"{direction}_nulls_{nulls}")()


Ranking = str | Prefer | Sequence[str | Prefer | Mapping[str, Any]]


def _parse_ranking(ranking: Ranking) -> tuple[Prefer, ...]:
    """Normalize ranking terms, converting column names and mappings of fields to ``Prefer``."""
    terms = (
        Prefer(term) if isinstance(term, str) else term for term in as_tuple(ranking)
    )
    return tuple(
        Prefer(**term) if isinstance(term, Mapping) else term for term in terms
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    row_num = unique_column_name(df, "_place")
    window = per_key(keys).orderBy(*order_by)
    return (
        df.withColumn(row_num, row_number().over(window))
        .filter(f"{row_num} = 1")
        .drop(row_num)
    )


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``count_col``."""
    return df.groupBy(quote_identifiers(df.columns)).agg(count("*").alias(count_col))


def with_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``_dedup_row_hash``, a hash of the given columns (all columns by default)."""
    return df.withColumn(ROW_HASH, fingerprint(columns or df.columns))


@dataclass(frozen=True)
class Deletes:
    """Configuration for identifying and handling delete records.

    A row is a delete if ``column`` equals ``value``. By default, deletes bypass deduplication and
    are all passed through for a downstream consumer to apply. With ``remove_key``, they are ranked
    like other versions, and a key is removed if its top-ranked row is a delete.

    A row with a null marker is neither a delete nor a known upsert. It is dropped unless
    ``null_is_live`` is set.
    """

    column: str | None = None
    value: Any = True
    remove_key: bool = False
    null_is_live: bool = False

    def __post_init__(self):
        if not self.column:
            raise ValueError("deletes need the column that marks them")

    @property
    def marked(self) -> Column:
        """The condition that selects deletes."""
        return column(self.column) == self.value

    @property
    def live(self) -> Column:
        """The condition that selects upserts."""
        return ~self.marked.eqNullSafe(True) if self.null_is_live else ~self.marked

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into deletes and upserts."""
        return df.filter(self.marked), df.filter(self.live)


# The column and value that mark a delete in a change feed.
FEED_DELETES = Deletes("_change_type", "delete")


@dataclass(frozen=True)
class _KeyedRanking:
    keys: str | Sequence[str]
    sequence: Ranking

    def __post_init__(self):
        if not self.keys:
            raise ValueError("at least one key column is needed")
        if not self.sequence:
            raise ValueError("at least one sequence column is needed")
        object.__setattr__(self, "keys", as_tuple(self.keys))
        object.__setattr__(self, "sequence", _parse_ranking(self.sequence))


@dataclass(frozen=True)
class Dedup(_KeyedRanking):
    """A deduplication transform for raw rows. Call it directly or pass it to ``df.transform``.

    ``Dedup("id", "updated_at")`` keeps the latest row for each id. With ``fingerprint``, selected
    rows include ``_dedup_row_hash`` and the smallest hash breaks ties, so the result is independent
    of input order. Without it, ties are broken nondeterministically.
    """

    deletes: Deletes | None = None
    fingerprint: bool = True

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Dedup:
        """Build a ``Dedup`` from a JSON-style config whose keys match the dataclass fields."""
        return cls(
            keys=config.get("keys", ()),
            sequence=config.get("sequence", ()),
            deletes=Deletes(**config["deletes"]) if "deletes" in config else None,
            fingerprint=config.get("fingerprint", True),
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.deletes is None:
            return self._winners(df)
        if self.deletes.remove_key:
            candidates = df.filter(self.deletes.marked | self.deletes.live)
            return self._winners(candidates).filter(self.deletes.live)
        deletes, upserts = self.deletes.split(df)
        return stack(self._winners(upserts), deletes)

    def _winners(self, df: DataFrame) -> DataFrame:
        terms = self.sequence
        if self.fingerprint:
            df, terms = with_fingerprint(df), (*terms, Prefer(ROW_HASH, highest=False))
        return keep_first(df, self.keys, [term.winner_first() for term in terms])


@dataclass(frozen=True)
class Versioning(_KeyedRanking):
    """Defines how row versions in a maintained table are identified and ordered.

    Ties in ``sequence`` are broken by the remaining columns from left to right, in descending
    order. This gives a total order, so the current version does not depend on batch boundaries.
    The ``bookkeeping`` columns hold ingestion metadata and are excluded from the tie-break.
    """

    bookkeeping: Sequence[str] = AUDIT_COLUMNS

    @property
    def clock(self) -> str:
        """The leading sequence column, which places a version in its key's history."""
        return self._rising_sequence()[0]

    def winner_first(self, df: DataFrame) -> list[Column]:
        """Return the sort expressions that rank a key's current version first."""
        tie_break = [value.desc_nulls_last() for value in self._other_columns(df)]
        return [term.winner_first() for term in self.sequence] + tie_break

    def comparable(self, df: DataFrame) -> Column:
        """Return a struct sort key for ``max_by`` that is greatest for a key's current version."""
        return struct(
            *quote_identifiers(self._rising_sequence()), *self._other_columns(df)
        )

    def current(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the top-ranked row for each key, also partitioning by any ``per`` columns."""
        return keep_first(df, [*self.keys, *per], self.winner_first(df.drop(*per)))

    def _rising_sequence(self) -> list[str]:
        if any(term != Prefer(term.column) for term in self.sequence):
            raise ValueError(
                "a history needs a sequence in which the highest wins and null loses"
            )
        return [term.column for term in self.sequence]

    def _other_columns(self, df: DataFrame) -> list[Column]:
        excluded_cols = [
            *self.keys,
            *(term.column for term in self.sequence),
            *self.bookkeeping,
        ]
        return [_sortable(field) for field in df.drop(*excluded_cols).schema]


def _sortable(field: StructField) -> Column:
    """Return a sortable column. Spark cannot order maps or variants, so they are cast to string."""
    type_string = field.dataType.simpleString()
    is_unorderable = "map<" in type_string or "variant" in type_string
    return column(field.name).cast("string") if is_unorderable else column(field.name)
