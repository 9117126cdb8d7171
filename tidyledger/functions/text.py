"""Column expressions for splitting, comparing and normalizing text.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length_without_trailing_spaces(c: str | Column) -> Column:
    """Length of the text after dropping trailing U+0020 blanks.

    This is what the classic SQL ``LEN`` reports; Spark's ``length`` counts
    trailing blanks too.
    """
    return F.length(F.rtrim(col_of(c)))


def before_first(c: str | Column, sep: str = ",", strict: bool = False) -> Column:
    """Text before the first ``sep``; NULL when ``sep`` does not occur.

    With ``strict=True`` a non-NULL value without ``sep`` raises at run time
    instead of yielding NULL.
    """
    c = col_of(c)
    pos = F.instr(c, sep)
    head = c.substr(F.lit(1), pos - F.lit(1))
    missing = F.lit(None).cast("string")
    if strict:
        missing = F.raise_error(
            F.concat(F.lit(f"value has no '{sep}' to split at: "), c)
        ).cast("string")
    return F.when(pos > 0, head).when(c.isNotNull(), missing)


def after_first(c: str | Column, sep: str = ",") -> Column:
    """Text after the first ``sep`` (the whole value if none).

    The slice is ``SUBSTRING(c, pos + 1, LEN(c))``: it starts after the
    separator and is at most as long as the value without trailing blanks.
    Later separators stay in the result and nothing is trimmed.
    """
    c = col_of(c)
    pos = F.instr(c, sep)
    return c.substr(pos + F.lit(1), length_without_trailing_spaces(c))


def dotted_parts(c: str | Column, sep: str = ",") -> Column:
    """Array of the parts of ``c`` once every ``sep`` became a period.

    Existing periods separate too, and empty parts are kept.
    """
    c = col_of(c)
    return F.split(F.replace(c, F.lit(sep), F.lit(".")), "[.]", -1)


def part_from_right(parts: Column, n: int, trim: bool = False) -> Column:
    """The ``n``-th part counted from the right (1 = last).

    NULL when the part is missing or empty, or when there are more than four
    parts, the limit of a four-part dotted name.
    """
    piece = F.try_element_at(parts, F.lit(-n))
    if trim:
        piece = F.trim(piece)
    return F.when(F.size(parts) <= 4, F.nullif(piece, F.lit("")))


def normalized_text(c: str | Column) -> Column:
    """Trim blanks, upper-case and collapse runs of blanks to one."""
    return F.regexp_replace(F.upper(F.trim(col_of(c))), " {2,}", " ")


def loose_key(c: str | Column) -> Column:
    """Comparison key for case-insensitive equality that ignores trailing
    blanks: lower-cased, trailing U+0020 removed. Leading blanks count."""
    return F.lower(F.rtrim(col_of(c)))
