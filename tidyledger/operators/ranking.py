"""Row numbers and running totals within groups, when one group may hold a
large share of the table.

A window function sends every row of a group to one task. Here the table is
first range partitioned by group and order, so that a large group covers
several partitions. A window then works within each (group, partition), and a
group cut by a partition boundary adds what its earlier partitions hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "__part"


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: Column, into: str) -> DataFrame:
    """Add up ``value`` within each group in ``order``, the row itself included.

    ``order`` must make the order total within each group. Groups compare NULL
    equal to NULL. Returns ``df`` with ``into`` added, all else unchanged.
    """
    ranged = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *order)
    # Both uses below must see the same partitions, even after a lost executor.
    placed = ranged.withColumn(PART, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    names = {k: f"__key_{i}" for i, k in enumerate(keys)}
    # A boundary cuts one group at most, so this has fewer rows than there are partitions.
    carried = (
        placed.groupBy(*keys, PART)
        .agg(F.sum(value).alias("__here"))
        .withColumn("__before", F.sum("__here").over(earlier))
        .where(F.col("__before").isNotNull())
        .select(*[F.col(k).alias(name) for k, name in names.items()], F.col(PART).alias("__at"), "__before")
    )
    same = F.col(PART) == F.col("__at")
    for k, name in names.items():
        same &= F.col(k).eqNullSafe(F.col(name))
    return (
        placed.withColumn(into, F.sum(value).over(within))
        .join(F.broadcast(carried), same, "left")
        .withColumn(into, F.col(into) + F.coalesce("__before", F.lit(0)))
        .select(*df.columns, into)
    )


def number_rows_balanced(df: DataFrame, keys: list[str], order: list[Column], into: str = "row_num") -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order``, as ``row_number`` would.

    No task holds a whole group. ``order`` must make the order total within
    each group; groups compare NULL equal to NULL.
    """
    return running_total(df, keys, order, F.lit(1).cast("long"), into)


def with_previous(df: DataFrame, keys: list[str], order: list[Column], columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Each row that has one before it in its group, with ``columns`` of that row.

    ``order`` must make the order total within each group; groups compare NULL
    equal to NULL. Rows are numbered and joined by number, so no task holds a
    whole group, as one would under a ``lag`` window.
    """
    numbered = number_rows_balanced(df, keys, order, "__number")
    before = numbered.select(
        (F.col("__number") + 1).alias("__after"),
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    same = F.col("__number") == F.col("__after")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"__key_{i}"))
    return numbered.join(before, same).select(*df.columns, *[f"{prefix}{c}" for c in columns])


def group_medians(df: DataFrame, keys: list[str], value: str, into: str = "median") -> DataFrame:
    """The exact median of ``value`` in each group, with the number of rows as ``rows``.

    With an even number of rows it is the mean of the middle two. NULLs don't
    count. Groups compare NULL equal to NULL, and none is gathered into one task.
    """
    numbered = number_rows_balanced(df.select(*keys, value).where(F.col(value).isNotNull()), keys, [F.col(value)], "__number")
    names = {k: f"__key_{i}" for i, k in enumerate(keys)}
    sizes = numbered.groupBy(*[F.col(k).alias(name) for k, name in names.items()]).agg(F.max("__number").alias("rows"))
    middle = F.col("__number").between(F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1)
    for k, name in names.items():
        middle &= F.col(k).eqNullSafe(F.col(name))
    return numbered.join(sizes, middle).groupBy(*keys, "rows").agg(F.mean(value).alias(into))
