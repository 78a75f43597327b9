"""Row changes expressed as DataFrames: append, update and delete.

Each returns the new contents of the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by column name, cast to the table's types; duplicates are kept.

    A column of the table missing from ``rows`` fails rather than filling NULLs.
    """
    fields = table.schema.fields
    missing = [f.name for f in fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns of the table: {missing}")
    aligned = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    return table.unionByName(aligned)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on rows where ``condition`` is true; every assignment sees the old row.

    Rows whose condition is false or NULL are unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    new = {}
    for name, value in assignments.items():
        value = value if isinstance(value, Column) else F.lit(value)
        new[name] = F.when(condition, value.cast(types[name])).otherwise(F.col(name))
    return df.withColumns(new)


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Remove rows where ``condition`` is true (all rows when it is None); NULL keeps the row."""
    if condition is None:
        return df.limit(0)
    return df.where(~F.coalesce(condition, F.lit(False)))
