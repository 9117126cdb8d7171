"""Finding and removing duplicate rows deterministically.

Rows are duplicates when equal in all key columns, with NULL equal to NULL
(as in SQL window partitions and ``GROUP BY``). Within a group, rows are
ordered by the given columns (typically a unique id), so the surviving row
never depends on how the data happens to be partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.text import loose_key
from tidyledger.operators.audit import sort_rows
from tidyledger.operators.prefilter import key_hash, split_by_hash
from tidyledger.operators.ranking import number_rows_balanced


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def comparison_keys(df: DataFrame, keys: list[str], loose: bool = False) -> tuple[DataFrame, list[str]]:
    """Add hidden comparison columns for ``keys`` when ``loose`` is set.

    Loose comparison lower-cases text and ignores trailing blanks; other
    types compare as they are. Returns the frame and the names to group on.
    """
    if not loose:
        return df, list(keys)
    kinds = dict(df.dtypes)
    names, added = [], {}
    for k in keys:
        if kinds[k] == "string":
            added[f"__key_{k}"] = loose_key(k)
            names.append(f"__key_{k}")
        else:
            names.append(k)
    return df.withColumns(added), names


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    """Equality of ``keys`` with the same columns of ``right`` under ``prefix``, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def number_rows(df: DataFrame, keys: list[str], order_by, into: str = "row_num", loose: bool = False) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order_by`` order, as a bigint.

    ``order_by`` must make the order total (end it with a unique id). A large
    group spreads over many tasks. With ``loose``, text keys that differ in
    case and trailing blanks only form one group.
    """
    keyed, names = comparison_keys(df, keys, loose)
    return number_rows_balanced(keyed, names, _order(order_by), into).select(*df.columns, into)


def find_duplicates(
    df: DataFrame, keys: list[str], order_by, sort_by: str | None = None, loose: bool = False
) -> DataFrame:
    """The surplus copies: every row but the first of its group, with its
    number in ``row_num``; sorted by ``sort_by`` ascending, NULLs first.

    Keys are counted first, so only rows that have a copy are numbered."""
    keyed, names = comparison_keys(df, keys, loose)
    groups = keyed.groupBy(*names).count().where(F.col("count") > 1)
    groups = groups.select(*[F.col(k).alias(f"__g_{k}") for k in names])
    copies = keyed.join(groups, _same_keys(keyed, groups, names, "__g_"), "left_semi")
    out = number_rows(copies, names, order_by).where(F.col("row_num") > 1)
    out = out.select(*df.columns, "row_num")
    if sort_by is not None:
        out = sort_rows(out, sort_by, loose=loose)
    return out


def remove_duplicates(df: DataFrame, keys: list[str], order_by, loose: bool = False) -> DataFrame:
    """Keep each group's first row in ``order_by`` order, with all its columns.

    Values of the other rows are discarded, not merged, and the schema is
    unchanged. Only rows that may have a copy are shuffled, by counts of
    their keys' hashes; ``df`` is read once more for these. Filtering the row
    number to 1 lets Spark cut each group to one row per task before the
    shuffle, so even a very large group moves only one row per task.
    """
    keyed, names = comparison_keys(df, keys, loose)
    repeated = keyed.select(key_hash(names)).groupBy("hash").count().where("count > 1")
    single, copies = split_by_hash(keyed, names, repeated)
    w = Window.partitionBy(*names).orderBy(*_order(order_by))
    first = copies.withColumn("__row_num", F.row_number().over(w)).where(F.col("__row_num") == 1)
    return single.select(*df.columns).unionByName(first.select(*df.columns))


def duplicate_groups(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per group of two or more rows: the keys, ``rows`` and
    ``keep_id``, the smallest id. Aggregated partially before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("keep_id"))
        .where(F.col("rows") >= 2)
    )


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``duplicates``: the number of rows beyond the first of each group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("duplicates"))
    )


def removed_lineage(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """For every row that is not its group's smallest id: ``id_col`` and
    ``kept_id``, the id of the row that survives in its place.

    Group minima are aggregated first and joined back with NULL-safe key
    equality, so no group is ever gathered into one task.
    """
    groups = duplicate_groups(df, keys, id_col).drop("rows")
    groups = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys], "keep_id")
    return (
        df.select(id_col, *keys)
        .join(groups, _same_keys(df, groups, keys, "__g_"))
        .where(F.col(id_col) != F.col("keep_id"))
        .select(id_col, F.col("keep_id").alias("kept_id"))
    )
