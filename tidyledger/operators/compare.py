"""Comparing two versions of a table, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``, both with one row per ``key`` and the same columns.

    One row per key that is only in ``new`` (``change`` 'added'), only in
    ``old`` ('removed'), or in both with different values ('changed');
    ``changed_columns`` names these columns in their order, and is NULL for
    the other two. NULL equals NULL and NaN equals NaN; text compares exactly.
    """
    before = old.select(F.col(key).alias("__key"), F.struct(*old.columns).alias("before"))
    after = new.select(F.col(key).alias("__new_key"), F.struct(*old.columns).alias("after"))
    differing = [
        F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in old.columns if c != key
    ]
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .when(F.size("__columns") > 0, F.lit("changed"))
    )
    return (
        before.join(after, F.col("__key") == F.col("__new_key"), "full_outer")
        .withColumn("__columns", F.array_compact(F.array(*differing)))
        .select(
            F.coalesce("__key", "__new_key").alias(key),
            change.alias("change"),
            F.when(change == "changed", F.col("__columns")).alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )
