"""Data quality rules: named SQL constraints that warn, drop the row or fail the job on violation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cupel.functions.columns import all_of
from cupel.session import aggregate_while_writing

log = logging.getLogger(__name__)

WARN, DROP, FAIL = "warn", "drop", "fail"

FAILED_RULES = "failed_rules"
WARNINGS = "warnings"


class RuleViolation(Exception):
    """Raised when rows violate a fail rule. ``violations`` maps violated rule names to row counts."""

    def __init__(self, violations: Mapping[str, int], rows: int):
        self.violations = dict(violations)
        self.rows = rows
        summary = "; ".join(f"{name} by {count}" for name, count in violations.items())
        super().__init__(f"fail rule broken: {summary} of {rows} rows")


@dataclass(frozen=True)
class Rule:
    """A row-level constraint. It must evaluate to true; a null result is a violation."""

    name: str
    constraint: str
    action: str = WARN

    def __post_init__(self):
        action = (self.action or WARN).lower()
        if action not in (WARN, DROP, FAIL):
            log.warning(
                "rule %s has the unknown action %r and will only warn",
                self.name,
                action,
            )
            action = WARN
        object.__setattr__(self, "action", action)

    @property
    def violated(self) -> Column:
        """A non-null predicate that is true for rows that violate the rule."""
        return ~expr(self.constraint).eqNullSafe(True)


@dataclass(frozen=True)
class RuleCounts:
    """Row and violation counts from evaluating rules. A row may count under several rules."""

    rows: int
    dropped_rows: int
    violations: Mapping[Rule, int]

    def enforce(self) -> None:
        """Raise ``RuleViolation`` if any row violated a fail rule."""
        failures = {
            r.name: n for r, n in self.violations.items() if r.action == FAIL and n > 0
        }
        if failures:
            raise RuleViolation(failures, self.rows)


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of rules. Each is evaluated on every row, even rows that another rule drops."""

    rules: tuple[Rule, ...] = ()

    def __post_init__(self):
        names = [rule.name for rule in self.rules]
        if len(set(names)) < len(names):
            raise ValueError(f"rule names must differ: {names}")

    @classmethod
    def from_config(cls, entries: Iterable[Mapping[str, str]]) -> RuleSet:
        """Build rules from mappings with a ``name``, a ``constraint`` and an optional ``action``."""
        return cls(
            tuple(Rule(e["name"], e["constraint"], e.get("action")) for e in entries)
        )

    def having(self, action: str) -> list[Rule]:
        """Return the rules with this action, in order."""
        return [rule for rule in self.rules if rule.action == action]

    def passes(self, action: str) -> Column:
        """Return the conjunction of the rules with this action, suitable for predicate pushdown."""
        return all_of(expr(rule.constraint) for rule in self.having(action))

    def breaks(self, action: str) -> Column:
        """Return a non-null predicate that is true for rows that violate a rule with this action."""
        return ~self.passes(action).eqNullSafe(True)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every drop rule."""
        return df.filter(self.passes(DROP))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate drop rules, with those rules' names in ``failed_rules``."""
        return df.filter(self.breaks(DROP)).withColumn(
            FAILED_RULES, self._broken_names(DROP)
        )

    def with_warnings(self, df: DataFrame) -> DataFrame:
        """Add ``warnings``: the names of the warn rules that a row violates, or an empty string."""
        return df.withColumn(WARNINGS, self._broken_names(WARN))

    def tally(
        self, df: DataFrame, write: Callable[[DataFrame], object] | None = None
    ) -> RuleCounts:
        """Count rows and violations in a single pass over the columns that the rules use.

        If ``write`` is given, counts are collected during the write, which must not shuffle the rows.
        """
        agg_exprs = [
            F.count("*"),
            count_if(self.breaks(DROP)),
            *[count_if(rule.violated) for rule in self.rules],
        ]
        result = (
            aggregate_while_writing(df, agg_exprs, write)
            if write
            else df.agg(*agg_exprs).first()
        )
        total_rows, dropped_rows, *violation_counts = result
        return RuleCounts(
            total_rows, dropped_rows, dict(zip(self.rules, violation_counts))
        )

    def metrics(self, df: DataFrame) -> DataFrame:
        """Return one row per rule with its action, passed and failed row counts, and failure rate."""
        outcomes = [
            struct(lit(rule.name), lit(rule.action), count_if(rule.violated))
            for rule in self.rules
        ]
        schema = "array<struct<rule_name string, action string, failed_rows bigint>>"
        return (
            df.agg(
                F.count("*").alias("rows"),
                array(*outcomes).cast(schema).alias("outcomes"),
            )
            .select("rows", inline("outcomes"))
            .selectExpr(
                "rule_name",
                "action",
                "rows - failed_rows AS passed_rows",
                "failed_rows",
                "try_divide(failed_rows, rows) AS failed_share",
            )
        )

    def _broken_names(self, action: str) -> Column:
        return concat_ws(
            ",", *[when(rule.violated, rule.name) for rule in self.having(action)]
        )
