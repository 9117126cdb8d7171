"""Column expressions for sale dates held as timestamps or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger.functions.text import col_of

# Date layouts accepted in text sale dates, each with the shape its text must
# have before it is parsed (Spark's parser alone is lenient about widths).
TEXT_DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z", "MMMM d, yyyy"),
]


def day_start(c: str | Column) -> Column:
    """Midnight of the same calendar day, keeping a zone-free timestamp.

    ``date_trunc`` would turn ``timestamp_ntz`` into a zoned timestamp, so the
    value goes through ``date`` and back.
    """
    return col_of(c).cast("date").cast("timestamp_ntz")


def calendar_date(c: str | Column) -> Column:
    """Calendar date of a zone-free timestamp (no time-zone shift)."""
    return col_of(c).cast("date")


def parse_text_timestamp(c: str | Column) -> Column:
    """Zone-free timestamp of sale-date text in one of the accepted layouts.

    The text is trimmed of blanks first. Month names are read in any case.
    Anything else, including impossible dates such as February 30, gives
    NULL rather than an error.
    """
    s = F.trim(col_of(c))
    result = None
    for shape, layout in TEXT_DATE_LAYOUTS:
        if layout.startswith("yyyy"):
            # A cast reads ISO text without a zone, so clock changes don't move it.
            parsed = s.try_cast("timestamp_ntz")
        else:
            text = F.initcap(F.lower(s)) if "MMMM" in layout else s
            parsed = F.try_to_timestamp(text, F.lit(layout)).cast("date").cast("timestamp_ntz")
        branch = F.when(s.rlike(shape), parsed)
        result = branch if result is None else F.coalesce(result, branch)
    return result


def parse_text_date(c: str | Column) -> Column:
    """Calendar date of sale-date text; the time of day, if any, is dropped."""
    return parse_text_timestamp(c).cast("date")
