"""Strict CSV line parsing: a line is valid only if it has the expected number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, when

from cupel.functions.columns import quote_identifier

# A field is either double-quoted, with embedded quotes doubled, or unquoted with no commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_csv_line(line: Column, fields: list[str]) -> Column:
    """Parse a CSV line into a struct of strings. Empty fields become null; whitespace is preserved.

    Returns null if the line has the wrong number of fields or malformed quoting. Without this
    check, ``from_csv`` would pad, truncate or parse the line on a best-effort basis.
    """
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    schema = ", ".join(f"{quote_identifier(name)} STRING" for name in fields)
    return when(is_well_formed, from_csv(line, schema, _CSV_OPTIONS))
