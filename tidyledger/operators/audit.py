"""Profiling and inspection: missing values, frequency tables and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.text import loose_key


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL; an empty string is not missing."""
    return df.where(F.col(col).isNull())


def value_counts(df: DataFrame, col: str, loose: bool = False, into: str = "n") -> DataFrame:
    """Frequency table of ``col``, rarest first.

    ``n`` counts non-NULL values, so the NULL group shows 0. With ``loose``
    values equal ignoring case and trailing blanks form one group, shown by
    its smallest spelling in binary order.
    """
    if loose:
        grouped = df.groupBy(loose_key(col).alias("__key")).agg(
            F.min(col).alias(col), F.count(col).alias(into)
        )
        return grouped.select(col, into).orderBy(into)
    return df.groupBy(col).agg(F.count(col).alias(into)).orderBy(into)


def sort_rows(df: DataFrame, *by: str | int, loose: bool = False) -> DataFrame:
    """Sort ascending, NULLs first, by column names or 1-based positions.

    With ``loose``, text sorts without regard to case and trailing blanks.
    """
    kinds = dict(df.dtypes)
    cols = [df.columns[b - 1] if isinstance(b, int) else b for b in by]
    keys = [loose_key(c) if loose and kinds[c] == "string" else F.col(c) for c in cols]
    return df.orderBy(*[key.asc_nulls_first() for key in keys])


def column_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``nulls`` and the table's ``rows``.

    All counts come from a single aggregation pass over the table.
    """
    sums = [F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *sums)
    stack = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', coalesce(n{i}, 0L)" for i, c in enumerate(df.columns)
    )
    return totals.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column_name, nulls)", "rows"
    )
