"""Projection and schema-change operators: pick, add, update and drop columns.

Each returns a new DataFrame; successive calls collapse into one projection
in the optimized plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select columns or named expressions, like ``SELECT a, expr AS b``."""
    return df.select(*cols)


def _require_columns(df: DataFrame, names) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; table has {df.columns}")


def add_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Append typed, all-NULL columns. A name already in use raises."""
    taken = [name for name in types if name in df.columns]
    if taken:
        raise ValueError(f"columns already exist: {taken}")
    return df.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items()})


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Set columns to new values, keeping each column's type.

    With ``where``, rows where it is false or NULL keep their old values,
    like ``UPDATE ... SET ... WHERE``. All assignments read the old values.
    """
    _require_columns(df, assignments)
    kinds = {field.name: field.dataType for field in df.schema.fields}
    new = {}
    for name, value in assignments.items():
        value = value.cast(kinds[name])
        new[name] = value if where is None else F.when(where, value).otherwise(F.col(name))
    return df.withColumns(new)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; naming a column the table lacks raises."""
    _require_columns(df, cols)
    return df.drop(*cols)
