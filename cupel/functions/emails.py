"""Normalization of email addresses for use as match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when


def address(email: Column) -> Column:
    """Lowercase and trim an email address for exact matching."""
    return lower(trim(email))


def normalize_email(email: Column) -> Column:
    """Lowercase an address, replace a spelled-out "at" with ``@``, and remove all whitespace."""
    return regexp_replace(regexp_replace(lower(email), r"\hat\h", "@"), r"[\h\v]+", "")


def extract_domain(email: Column) -> Column:
    """Return the domain after the normalized address's last ``@``, or null if it has no ``@``."""
    normalized = normalize_email(email)
    return when(normalized.contains("@"), substring_index(normalized, "@", -1))
