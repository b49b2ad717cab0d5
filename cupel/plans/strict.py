"""All-or-nothing type casting for table writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.operators.steps import apply_steps, conversion_report
from cupel.session import create_small_df
from cupel.sources.stored import StoredTable


def write_with_strict_cast(
    table: StoredTable, df: DataFrame, type_names: Mapping[str, str]
) -> DataFrame:
    """Cast the columns of ``df`` and overwrite ``table``, unless any value fails to cast.

    Returns the ``conversion_report`` with a ``published`` column. Unlike a strict cast step, which
    fails on the first invalid value, this shows the data producer every column that needs fixing.
    """
    report_df = conversion_report(df, type_names)
    report_rows = report_df.collect()
    should_publish = not any(row.unreadable_rows for row in report_rows)
    if should_publish:
        cast_steps = [
            {"type": "cast", "column": name, "target_type": type_name, "strict": True}
            for name, type_name in type_names.items()
        ]
        table.replace(apply_steps(df, cast_steps))
    return create_small_df(df.sparkSession, report_rows, report_df.schema).withColumn(
        "published", lit(should_publish)
    )
