"""Column expressions for numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger.functions.text import col_of

# A non-negative decimal number once blanks, one leading '$' and commas are gone.
PRICE_SHAPE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A sale id written as plain ASCII digits that fit in a bigint.
ID_SHAPE = r"^[0-9]{1,18}\z"


def price_text_digits(c: str | Column) -> Column:
    """Price text trimmed of blanks, without one leading '$' and all commas."""
    s = F.trim(col_of(c))
    s = F.regexp_replace(s, r"^\$", "")
    return F.replace(s, F.lit(","), F.lit(""))


def parse_text_price(c: str | Column) -> Column:
    """Price text as a double; NULL unless it is a non-negative number."""
    digits = price_text_digits(c)
    return F.when(digits.rlike(PRICE_SHAPE), digits.try_cast("double"))


def parse_text_id(c: str | Column) -> Column:
    """Sale-id text as a bigint; NULL unless 1 to 18 ASCII digits after trim."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(ID_SHAPE), s.cast("bigint"))
