"""Operators that prepare a text corpus for training language models.

Each module defines one operator, and ``jobs`` applies them to a directory of corpus tables. All
operators process text without truncation, treat null text as empty, and return an empty result for
empty input. Columns not specified as inputs do not affect the result, regardless of their names.

Operators that evaluate each text independently require no shuffle and add one column, named by
``into``, overwriting any existing column with that name. They pass all other columns through,
including nulls, and produce identical results for duplicate rows.
"""
