"""Filling missing values from related rows.

A missing value is repaired from other rows that share a key (for example a
property address from other sales of the same parcel). NULL keys never
match, as with SQL ``=``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.text import loose_key
from tidyledger.operators.dedup import comparison_keys
from tidyledger.operators.prefilter import key_hash, split_by_hash


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def peer_values(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """One row per non-NULL key: the smallest non-NULL ``col`` (binary order)
    and the number of distinct non-NULL values, as ``fill`` and ``candidates``.

    Partial aggregation runs before the shuffle, so a busy key costs one
    row per task, not one row per sale.
    """
    return (
        df.where(_keys_present(keys) & F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.min(col).alias("fill"),
            F.count_distinct(col).alias("candidates"),
        )
    )


def backfill_from_peers(df: DataFrame, col: str, keys: list[str], loose: bool = False) -> DataFrame:
    """Fill NULLs in ``col`` with the smallest non-NULL value of rows that
    share all ``keys``; rows with a NULL key or no donor stay NULL. With
    ``loose``, text keys match whatever their case and trailing blanks.

    The row count never changes and non-NULL values are never touched, so
    running it twice equals running it once. Only rows that need a value
    are joined with the per-key donors, which is a small part of the table,
    and donors are gathered only for keys that may need one;
    the rest pass through without a shuffle. A key that holds a large share
    of the rows is split across tasks by adaptive skew-join handling, and
    the donor table is broadcast only once its measured size allows.
    """
    needs = F.col(col).isNull() & _keys_present(keys)
    keyed, names = comparison_keys(df, keys, loose)
    needy = keyed.where(needs)
    offers = keyed.where(_keys_present(keys) & F.col(col).isNotNull()).select(*names, col)
    _, wanted = split_by_hash(offers, names, needy.select(key_hash(names)))
    donors = wanted.groupBy(*names).agg(F.min(col).alias("__fill"))
    filled = (
        needy.join(donors, on=names, how="left")
        .withColumn(col, F.col("__fill"))
        .select(*df.columns)
    )
    untouched = df.where(~needs)
    return untouched.unionByName(filled)


def match_peers(df: DataFrame, col: str, keys: list[str], id_col: str, loose: bool = False) -> DataFrame:
    """Pair each row missing ``col`` with every other row sharing its keys.

    One row per ordered pair (A, B) with A's ``col`` NULL, equal non-NULL
    keys and different ids; B's value may itself be NULL. Columns are
    ``a_``/``b_`` copies of the id, the keys and ``col``, plus ``fill``, the
    value A would take from B. A row without peers gives nothing. This is a
    review listing: its size is the sum of the peers' counts, which is large
    for a busy key, so repairs use :func:`backfill_from_peers` instead. With
    ``loose``, text keys match whatever their case and trailing blanks.
    """
    kinds = dict(df.dtypes)
    picked = [id_col, *keys, col]
    a = df.where(F.col(col).isNull() & _keys_present(keys)).select(
        *[F.col(c).alias(f"a_{c}") for c in picked]
    )
    b = df.where(_keys_present(keys)).select(*[F.col(c).alias(f"b_{c}") for c in picked])
    cond = F.col(f"a_{id_col}") != F.col(f"b_{id_col}")
    for k in keys:
        left, right = F.col(f"a_{k}"), F.col(f"b_{k}")
        cond = cond & (loose_key(left) == loose_key(right) if loose and kinds[k] == "string" else left == right)
    return a.join(b, cond, "inner").withColumn(
        "fill", F.coalesce(F.col(f"a_{col}"), F.col(f"b_{col}"))
    )


def peer_value_counts(df: DataFrame, col: str, keys: list[str], missing: str, into: str) -> DataFrame:
    """For each key with rows missing ``col``, the values that its other rows offer.

    One row per key and value, with the number of rows missing one
    (``missing``) and carrying this one (``into``). Grows with the table, where
    :func:`match_peers` grows with the square of a busy key.
    """
    counts = df.where(_keys_present(keys)).groupBy(*keys, col).agg(F.count(F.lit(1)).alias(into))
    gaps = counts.where(F.col(col).isNull()).select(*keys, F.col(into).alias(missing))
    return counts.where(F.col(col).isNotNull()).join(gaps, keys).select(*keys, col, missing, into)


def latest_values(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per non-NULL key: for every other column, the value of the last row that has one.

    Rows rank by ``order``, the last being greatest and NULL smallest. Each
    column is decided by itself, so one result row can combine several rows; a
    column is NULL only if it is NULL in all of them. Everything is one mergeable
    aggregation, so a key that holds much of the table moves one row per task.
    """
    rank = F.struct(*[by.alias(f"o{i}") for i, by in enumerate(order)])
    others = [c for c in df.columns if c not in keys]
    return df.where(_keys_present(keys)).groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in others]
    )


def fill_by_day(df: DataFrame, columns: list[str], key: str, day: Column, id_col: str) -> DataFrame:
    """Fill NULLs in each of ``columns`` from the nearest row in time with the same ``key``.

    Rows of the same ``day`` or earlier come first, the latest day before
    others; then later ones, the earliest day first. Within a day the greatest
    ``id_col`` counts. A NULL day comes before all others, and NULL keys never match.

    The key's rows are reduced to one for each day first. What a window then
    looks back and ahead over grows with the calendar, not with the rows of a
    busy key, and only rows with gaps are joined with it.
    """
    dated = df.withColumn("__day", day)
    gaps = F.lit(False)
    for c in columns:
        gaps |= F.col(c).isNull()
    needs = gaps & F.col(key).isNotNull()
    known = dated.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"), F.col("__day").alias("__at")).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(id_col))).alias(f"__{c}") for c in columns]
    )
    days = Window.partitionBy("__key").orderBy(F.col("__at").asc_nulls_first())
    before, after = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1, Window.unboundedFollowing)
    nearest = known.select(
        "__key", "__at",
        *[
            F.coalesce(F.last(f"__{c}", ignorenulls=True).over(before), F.first(f"__{c}", ignorenulls=True).over(after)).alias(f"__{c}")
            for c in columns
        ],
    )
    same = (F.col(key) == F.col("__key")) & F.col("__day").eqNullSafe(F.col("__at"))
    filled = dated.where(needs).join(nearest, same, "left")
    values = [F.coalesce(c, f"__{c}").alias(c) if c in columns else F.col(c) for c in df.columns]
    return df.where(~needs).unionByName(filled.select(*values))
