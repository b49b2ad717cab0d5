"""Cupel refines raw, duplicated, out-of-order records into clean, up-to-date tables on Spark."""

from cupel.operators.dedup import (
    FEED_DELETES,
    Dedup,
    Deletes,
    Prefer,
    Versioning,
    with_fingerprint,
)
from cupel.operators.feeds import ChangeFeed
from cupel.operators.rules import Rule, RuleSet, RuleViolation
from cupel.operators.steps import apply_steps, clean
from cupel.plans.refinery import Refinery, refine
from cupel.plans.spec import Configuration, TableSpec
from cupel.session import open_session
from cupel.sources.stored import Batch, StoredTable
from cupel.sources.workspace import Workspace
from cupel.streaming.ingest import FileIngest, LineFormat

__all__ = [
    "FEED_DELETES",
    "Batch",
    "ChangeFeed",
    "Configuration",
    "Dedup",
    "Deletes",
    "FileIngest",
    "LineFormat",
    "Prefer",
    "Refinery",
    "Rule",
    "RuleSet",
    "RuleViolation",
    "StoredTable",
    "TableSpec",
    "Versioning",
    "Workspace",
    "apply_steps",
    "clean",
    "open_session",
    "refine",
    "with_fingerprint",
]
