"""Row-level cleaning: sale dates, address splits and category recodes.

All of these are projections: no shuffle, and they fuse with the scan into
one generated code stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.dates import calendar_date, day_start, parse_text_date
from tidyledger.functions.text import (
    after_first,
    before_first,
    dotted_parts,
    loose_key,
    part_from_right,
)


def truncate_to_day(df: DataFrame, col: str) -> DataFrame:
    """Drop the time of day from ``col`` and keep its type."""
    kind = df.schema[col].dataType
    return df.withColumn(col, day_start(col).cast(kind))


def derive_date(df: DataFrame, col: str, into: str, fmt: str | None = None) -> DataFrame:
    """Add ``into``, the calendar date of ``col``, beside the original.

    Timestamps convert without a time zone. Text in ISO layout converts as
    is; other text needs ``fmt`` (for example ``"MMMM d, yyyy"``), and text
    that does not match raises.
    """
    if fmt is not None:
        return df.withColumn(into, F.to_date(F.col(col), fmt))
    return df.withColumn(into, calendar_date(col))


def derive_text_date(df: DataFrame, col: str, into: str) -> DataFrame:
    """Add ``into``, the date of free-form sale-date text, NULL when unreadable."""
    return df.withColumn(into, parse_text_date(col))


def split_at_first(
    df: DataFrame,
    col: str,
    head: str,
    tail: str,
    sep: str = ",",
    strict: bool = False,
    trim: bool = False,
) -> DataFrame:
    """Split ``col`` at its first ``sep`` into ``head`` and ``tail``.

    ``head`` is the text before the separator, NULL when there is none (or
    an error with ``strict=True``). ``tail`` is the text after it, or the
    whole value without trailing blanks when there is none. Later separators
    stay in ``tail``. With ``trim=True`` both parts lose surrounding blanks.
    """
    first = before_first(col, sep, strict=strict)
    rest = after_first(col, sep)
    if trim:
        first, rest = F.trim(first), F.trim(rest)
    return df.withColumns({head: first, tail: rest})


def split_from_right(
    df: DataFrame,
    col: str,
    into: Mapping[str, int],
    sep: str = ",",
    trim: bool = False,
) -> DataFrame:
    """Split ``col`` into parts counted from the right.

    ``into`` maps each new column to its position from the right (1 is the
    last part). ``sep`` becomes a period and periods split as well, as in a
    dotted four-part name: missing or empty parts are NULL, and more than
    four parts make every output NULL. With ``trim=True`` each part loses
    surrounding blanks before the empty test.
    """
    parts = dotted_parts(col, sep)
    return df.withColumns(
        {name: part_from_right(parts, position, trim=trim) for name, position in into.items()}
    )


def recode_values(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str],
    into: str | None = None,
    loose: bool = False,
) -> DataFrame:
    """Replace listed values of ``col``; every other value, NULL included, stays.

    Matching is exact unless ``loose=True``, which ignores case and trailing
    blanks. With ``into`` the recoded value goes to a new column beside the
    original, for previewing the change.
    """
    source = F.col(col)
    result = None
    for raw, clean in mapping.items():
        hit = loose_key(source) == loose_key(F.lit(raw)) if loose else source == F.lit(raw)
        result = F.when(hit, F.lit(clean)) if result is None else result.when(hit, F.lit(clean))
    value = source if result is None else result.otherwise(source)
    return df.withColumn(into or col, value)


def recode_from_table(df: DataFrame, value_map: DataFrame) -> DataFrame:
    """Recode several columns from a lookup table.

    ``value_map`` has ``column_name``, ``raw_value`` and ``clean_value``; a
    value of the named column that equals ``raw_value`` exactly (case, blanks
    and Unicode matter) becomes ``clean_value``. Values matching no entry,
    NULL included, stay; a replaced value is not looked up again.

    Each named column is recoded with a left join against that column's
    entries; adaptive execution broadcasts them where they are small.
    Only the names of columns to recode reach the driver, never the entries.
    """
    kinds = dict(df.dtypes)
    named = [
        row["column_name"]
        for row in value_map.select("column_name")
        .where(F.col("column_name").isin([c for c in df.columns if kinds[c] == "string"]))
        .distinct()
        .collect()
    ]
    out = df
    for c in sorted(named):
        entries = (
            value_map.where(F.col("column_name") == F.lit(c))
            .groupBy("raw_value")
            .agg(F.min_by("clean_value", "map_id").alias("__clean"))
            .withColumnRenamed("raw_value", "__raw")
        )
        out = (
            out.join(entries, out[c] == entries["__raw"], "left")
            .withColumn(c, F.coalesce(F.col("__clean"), F.col(c)))
            .drop("__raw", "__clean")
        )
    return out.select(*df.columns)
