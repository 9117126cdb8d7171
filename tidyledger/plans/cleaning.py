"""The whole cleaning job for property-sale records.

Steps, in order: sale times lose their time of day and the date gets its own
column; missing property addresses are filled from other sales of the same
parcel; duplicate sales are removed keeping the lowest id; property and owner
addresses are split into parts; the yes/no flag is unified; the columns the
split replaced are dropped. The order matters: day truncation and the
address fill both change duplicate keys, so duplicates are found after them.

The job is one lazy plan. It reads the sale table several times, mostly a few
columns, to find the rows that need an address, can offer one, or may have a
copy. Only these are shuffled; all others stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.operators.columns import drop_columns
from tidyledger.operators.dedup import remove_duplicates
from tidyledger.operators.impute import backfill_from_peers
from tidyledger.operators.normalize import (
    derive_date,
    recode_values,
    split_at_first,
    split_from_right,
    truncate_to_day,
)
from tidyledger.sources.tables import DUPLICATE_KEYS

# The yes/no flag's short spellings and their unified form.
SOLD_AS_VACANT_CODES = {"Y": "Yes", "N": "No"}

# Owner-address outputs and their positions counted from the right.
OWNER_PARTS = {"OwnerAuxCity": 2, "OwnerAuxAddress": 3, "OwnerAuxState": 1}

# Columns the cleaned table no longer needs.
UNUSED_COLUMNS = ["PropertyAddress", "TaxDistrict", "OwnerAddress", "SaleDate"]

# Columns the job adds, in output order.
ADDED_COLUMNS = [
    "SaleDates",
    "PropertyAuxCity",
    "PropertyAuxAddress",
    "OwnerAuxCity",
    "OwnerAuxAddress",
    "OwnerAuxState",
]


def normalize_dates(df: DataFrame) -> DataFrame:
    """SaleDate loses its time of day; SaleDates holds its calendar date."""
    return derive_date(truncate_to_day(df, "SaleDate"), "SaleDate", "SaleDates")


def split_property(df: DataFrame, strict: bool = False, trim: bool = False) -> DataFrame:
    """PropertyAddress into PropertyAuxAddress (street) and PropertyAuxCity."""
    return split_at_first(
        df, "PropertyAddress", "PropertyAuxAddress", "PropertyAuxCity", strict=strict, trim=trim
    )


def split_owner(df: DataFrame, trim: bool = False) -> DataFrame:
    """OwnerAddress into city, street and state, counted from the right."""
    return split_from_right(df, "OwnerAddress", OWNER_PARTS, trim=trim)


def recode_flag(df: DataFrame, loose: bool = False) -> DataFrame:
    """SoldAsVacant 'Y' to 'Yes' and 'N' to 'No'; other values stay."""
    return recode_values(df, "SoldAsVacant", SOLD_AS_VACANT_CODES, loose=loose)


def fill_addresses(df: DataFrame, loose: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """Missing PropertyAddress from other sales of the same ParcelID."""
    return backfill_from_peers(df, "PropertyAddress", [*within, "ParcelID"], loose=loose)


def prepare_duplicate_keys(df: DataFrame) -> DataFrame:
    """The steps that change duplicate keys: day truncation, address fill."""
    return fill_addresses(normalize_dates(df))


def clean_rows_with_sources(
    df: DataFrame, strict: bool = False, trim: bool = False, loose: bool = False, within: tuple[str, ...] = ()
) -> DataFrame:
    """The cleaned sales, still with the columns that the split ones came from.

    ``within`` names columns that tell several tables in ``df`` apart, such as
    releases of the register. Each is then cleaned by itself, in one job.
    Duplicates go before the splits, so that only whole addresses are shuffled.
    """
    return (
        df.transform(normalize_dates)
        .transform(lambda d: fill_addresses(d, loose=loose, within=within))
        .transform(lambda d: remove_duplicates(d, [*within, *DUPLICATE_KEYS], ["UniqueID"], loose=loose))
        .transform(lambda d: split_property(d, strict=strict, trim=trim))
        .transform(lambda d: split_owner(d, trim=trim))
        .transform(lambda d: recode_flag(d, loose=loose))
    )


def finish_columns(cleaned: DataFrame) -> DataFrame:
    """Drop the columns no longer needed and put the added ones last."""
    out = drop_columns(cleaned, *UNUSED_COLUMNS)
    kept = [c for c in out.columns if c not in ADDED_COLUMNS]
    return out.select(*kept, *ADDED_COLUMNS)


def clean_property_sales(
    df: DataFrame, strict: bool = False, trim: bool = False, loose: bool = False
) -> DataFrame:
    """Run the whole cleaning job on a sale table; returns a lazy plan.

    ``strict`` fails on property addresses without a comma, ``trim`` trims
    every split part, ``loose`` compares parcels, the flag and the duplicate
    keys ignoring case and trailing blanks. The defaults compare text exactly and
    trim nothing. Columns other than the ones used pass through unchanged.
    """
    return finish_columns(clean_rows_with_sources(df, strict=strict, trim=trim, loose=loose))
