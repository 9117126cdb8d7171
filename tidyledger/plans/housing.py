"""Jobs over the sale table: each takes a session and the folder holding the
tables, and returns a DataFrame.

Previews and audits are lazy plans. Jobs that store a result (the cleaned
table, a deduplicated or repaired version of the sale table) write it to a
fresh location under the session's shared checkpoint folder and return the
rows as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.functions.dates import calendar_date
from tidyledger.functions.text import (
    after_first,
    before_first,
    dotted_parts,
    normalized_text,
    part_from_right,
)
from tidyledger.operators.audit import (
    column_null_counts,
    filter_missing,
    value_counts,
)
from tidyledger.operators.columns import drop_columns
from tidyledger.operators.dedup import (
    duplicate_count,
    duplicate_groups,
    find_duplicates,
    number_rows,
    remove_duplicates,
    removed_lineage,
)
from tidyledger.operators.impute import peer_value_counts, peer_values
from tidyledger.operators.normalize import recode_from_table, recode_values
from tidyledger.operators.ranking import with_previous
from tidyledger.plans.cleaning import (
    OWNER_PARTS,
    SOLD_AS_VACANT_CODES,
    UNUSED_COLUMNS,
    clean_property_sales,
    clean_rows_with_sources,
    fill_addresses,
    finish_columns,
    normalize_dates,
    prepare_duplicate_keys,
    recode_flag,
    split_owner,
    split_property,
)
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_by_year, write_snapshot
from tidyledger.sources.tables import DUPLICATE_KEYS, read_table


def housing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing")


def store_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as a new version of ``table`` at a fresh location under the
    shared checkpoint folder, and return it as read back."""
    return write_snapshot(df, fresh_path(spark, table))


# ---------------------------------------------------------------- whole job


def clean_property_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the sale table, write it once to a new location, read it back."""
    cleaned = clean_property_sales(housing(spark, folder))
    return write_snapshot(cleaned, fresh_path(spark, "clean_property_sales"))


def clean_with_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job with every value_map spelling unified first
    (land use, tax district and the flag), instead of the flag alone."""
    recoded = recode_from_table(housing(spark, folder), read_table(spark, folder, "value_map"))
    return clean_property_sales(recoded)


def collation_clean_property_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job with text compared ignoring case and trailing
    blanks in every step; written once to a new location and read back."""
    cleaned = clean_property_sales(housing(spark, folder), loose=True)
    return write_snapshot(cleaned, fresh_path(spark, "collation_clean"))


def write_clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the cleaned table to a new location and return it read back."""
    cleaned = clean_property_sales(housing(spark, folder))
    return write_snapshot(cleaned, fresh_path(spark, "clean_snapshot"))


def write_clean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the cleaned table laid out by sale year; return it read back."""
    cleaned = clean_property_sales(housing(spark, folder))
    return write_by_year(cleaned, fresh_path(spark, "clean_by_year"))


def write_with_profile(df: DataFrame, path: str) -> DataFrame:
    """Clean ``df`` into the new ``path`` and profile it during that same write.

    Returns a row per column of the written table: ``rows``, ``nulls``, and
    ``failed``, the rows where cleaning the column failed, which is where an
    address has no such part or the flag has an unknown spelling. The counts are
    taken as rows pass by on their way to the file, not by another pass.
    """
    address, owner = F.col("PropertyAddress").isNotNull(), F.col("OwnerAddress").isNotNull()
    failures = {
        "PropertyAuxAddress": address & F.col("PropertyAuxAddress").isNull(),
        **{part: owner & F.col(part).isNull() for part in OWNER_PARTS},
        "SoldAsVacant": F.col("SoldAsVacant").isNotNull() & ~F.col("SoldAsVacant").isin(*SOLD_AS_VACANT_CODES.values()),
    }
    cleaned = clean_rows_with_sources(df)
    columns = finish_columns(cleaned).columns
    counts, seen = [F.count(F.lit(1)).alias("rows")], Observation()
    for i, name in enumerate(columns):
        counts += [F.count_if(F.col(name).isNull()).alias(f"nulls_{i}"), F.count_if(failures.get(name, F.lit(False))).alias(f"failed_{i}")]
    finish_columns(cleaned.observe(seen, *counts)).write.mode("errorifexists").parquet(path)
    found = seen.get
    rows = [(name, found["rows"], found[f"nulls_{i}"], found[f"failed_{i}"]) for i, name in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, rows long, nulls long, failed long")


def clean_snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sale table; report each column's gaps and failures, counted during the write.

    This runs in a session of its own: once a session has observed a write, Spark
    can't send the models trained in it to tasks any more.
    """
    return write_with_profile(housing(spark.newSession(), folder), fresh_path(spark, "profiled_clean"))


# ------------------------------------------------------------ single steps


def scan_housing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sale table by its declared schema, with checked names."""
    return housing(spark, folder)


def normalize_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_dates(housing(spark, folder))


def backfill_property_address(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing addresses and store the result as a new table version."""
    return store_version(spark, fill_addresses(housing(spark, folder)), "housing_backfilled")


def split_property_address(spark: SparkSession, folder: str) -> DataFrame:
    return split_property(housing(spark, folder))


def split_owner_address(spark: SparkSession, folder: str) -> DataFrame:
    return split_owner(housing(spark, folder))


def recode_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    """Unify the flag and store the result as a new table version."""
    return store_version(spark, recode_flag(housing(spark, folder)), "housing_recoded")


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    return drop_columns(housing(spark, folder), *UNUSED_COLUMNS)


def remove_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Drop surplus copies on raw values and store the deduplicated version."""
    deduped = remove_duplicates(housing(spark, folder), DUPLICATE_KEYS, ["UniqueID"])
    return store_version(spark, deduped, "housing_deduplicated")


def recode_with_value_map(spark: SparkSession, folder: str) -> DataFrame:
    return recode_from_table(housing(spark, folder), read_table(spark, folder, "value_map"))


# ---------------------------------------------------------------- previews


def missing_property_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return filter_missing(housing(spark, folder), "PropertyAddress")


def address_donor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The addresses that each parcel with missing ones could take, and how many of its sales carry each."""
    return peer_value_counts(housing(spark, folder), "PropertyAddress", ["ParcelID"], missing="missing", into="donors")


def sold_as_vacant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(housing(spark, folder), "SoldAsVacant")


def sold_as_vacant_recode_preview(spark: SparkSession, folder: str) -> DataFrame:
    df = housing(spark, folder).select("UniqueID", "SoldAsVacant")
    return recode_values(df, "SoldAsVacant", SOLD_AS_VACANT_CODES, into="recoded")


def sale_date_preview(spark: SparkSession, folder: str) -> DataFrame:
    return housing(spark, folder).select(
        "UniqueID", "SaleDate", calendar_date("SaleDate").alias("SaleDates")
    )


def property_address_split_preview(spark: SparkSession, folder: str) -> DataFrame:
    return housing(spark, folder).select(
        "UniqueID",
        "PropertyAddress",
        before_first("PropertyAddress").alias("Address"),
        after_first("PropertyAddress").alias("City"),
    )


def owner_address_split_preview(spark: SparkSession, folder: str) -> DataFrame:
    df = split_owner(housing(spark, folder).select("UniqueID", "OwnerAddress"))
    return df.select("UniqueID", "OwnerAddress", "OwnerAuxAddress", "OwnerAuxCity", "OwnerAuxState")


# -------------------------------------------------------------- duplicates


def number_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return number_rows(housing(spark, folder), DUPLICATE_KEYS, ["UniqueID"])


def list_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return find_duplicates(
        housing(spark, folder), DUPLICATE_KEYS, ["UniqueID"], sort_by="PropertyAddress"
    )


def duplicate_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(housing(spark, folder), DUPLICATE_KEYS, "UniqueID")


def duplicate_counts_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates found on raw values, after day truncation, and after the
    address fill as well."""
    raw = housing(spark, folder)
    stages = [
        ("raw", raw),
        ("truncated", normalize_dates(raw)),
        ("truncated_backfilled", prepare_duplicate_keys(raw)),
    ]
    counts = [
        duplicate_count(df, DUPLICATE_KEYS).select(F.lit(name).alias("stage"), "duplicates")
        for name, df in stages
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def removed_sale_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale the cleaning job removes, the id of the sale kept instead."""
    keyed = prepare_duplicate_keys(housing(spark, folder))
    return removed_lineage(keyed, DUPLICATE_KEYS, "UniqueID")


def collation_remove_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return remove_duplicates(housing(spark, folder), DUPLICATE_KEYS, ["UniqueID"], loose=True)


def collation_recode_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    df = housing(spark, folder).select("UniqueID", "SoldAsVacant")
    return recode_values(df, "SoldAsVacant", SOLD_AS_VACANT_CODES, loose=True)


def collation_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(housing(spark, folder), "SoldAsVacant", loose=True)


# ---------------------------------------------------------- address repair


def conflicting_address_donors(spark: SparkSession, folder: str) -> DataFrame:
    df = housing(spark, folder)
    donors = peer_values(df, "PropertyAddress", ["ParcelID"]).where(F.col("candidates") >= 2)
    needy = df.where(F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull())
    return needy.join(donors, "ParcelID").select(
        "UniqueID", "ParcelID", "candidates", F.col("fill").alias("chosen")
    )


def unfilled_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    filled = fill_addresses(housing(spark, folder))
    return filled.where(F.col("PropertyAddress").isNull()).select(
        "UniqueID",
        "ParcelID",
        F.when(F.col("ParcelID").isNull(), F.lit("no_parcel")).otherwise(F.lit("no_donor")).alias("reason"),
    )


def addresses_without_comma(spark: SparkSession, folder: str) -> DataFrame:
    df = housing(spark, folder)
    return df.where(F.col("PropertyAddress").isNotNull() & (F.instr("PropertyAddress", ",") == 0)).select(
        "UniqueID", "PropertyAddress"
    )


def trimmed_address_split(spark: SparkSession, folder: str) -> DataFrame:
    df = split_owner(split_property(housing(spark, folder), trim=True), trim=True)
    return df.select(
        "UniqueID",
        "PropertyAuxAddress",
        "PropertyAuxCity",
        "OwnerAuxAddress",
        "OwnerAuxCity",
        "OwnerAuxState",
    )


# ----------------------------------------------------------------- profiles


def column_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_counts(housing(spark, folder))


def land_use_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(housing(spark, folder), "LandUse")


def owner_address_part_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = F.when(F.col("OwnerAddress").isNotNull(), F.size(dotted_parts("OwnerAddress")))
    return (
        housing(spark, folder)
        .groupBy(parts.cast("int").alias("parts"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def total_value_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    diff = F.col("TotalValue") - (F.col("LandValue") + F.col("BuildingValue"))
    return (
        housing(spark, folder)
        .where(
            F.col("LandValue").isNotNull()
            & F.col("BuildingValue").isNotNull()
            & F.col("TotalValue").isNotNull()
            & (F.col("TotalValue") != F.col("LandValue") + F.col("BuildingValue"))
        )
        .select("UniqueID", "LandValue", "BuildingValue", "TotalValue", diff.alias("diff"))
    )


def property_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    filled = fill_addresses(housing(spark, folder).select("UniqueID", "ParcelID", "PropertyAddress"))
    city = F.trim(after_first("PropertyAddress"))
    return filled.groupBy(city.alias("city")).agg(F.count(F.lit(1)).alias("n"))


def owner_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    state = part_from_right(dotted_parts("OwnerAddress"), 1, trim=True)
    return housing(spark, folder).groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("n"))


def top_parcels_by_sales(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` parcels with most sales; a distributed top-k, not a sort."""
    counts = (
        housing(spark, folder)
        .where(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.col("n").desc(), F.col("ParcelID").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("ParcelID").asc()))
    return top.select(rank.alias("rank"), "ParcelID", "n")


def latest_sale_per_parcel(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel's latest sale. Filtering the row number to 1 lets Spark
    keep one row per parcel and task before the shuffle, so a busy parcel
    costs no more than a quiet one."""
    df = housing(spark, folder).where(F.col("ParcelID").isNotNull())
    w = Window.partitionBy("ParcelID").orderBy(
        F.col("SaleDate").desc_nulls_last(), F.col("UniqueID").desc()
    )
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def parcel_sale_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel's sales numbered in date order. A busy parcel holds a large
    share of all sales, so numbering is range-partitioned rather than done by
    a window that would put the whole parcel into one task."""
    df = housing(spark, folder).where(F.col("ParcelID").isNotNull()).select(
        "UniqueID", "ParcelID", "SaleDate"
    )
    seq = number_rows(
        df, ["ParcelID"], [F.col("SaleDate").asc_nulls_last(), F.col("UniqueID").asc()], into="sale_seq"
    )
    sizes = df.groupBy("ParcelID").agg(F.count(F.lit(1)).alias("sales_in_parcel"))
    return seq.join(sizes, "ParcelID").select(
        "UniqueID", "ParcelID", "SaleDate", "sale_seq", "sales_in_parcel"
    )


def multi_parcel_deeds(spark: SparkSession, folder: str) -> DataFrame:
    return (
        housing(spark, folder)
        .where(F.col("LegalReference").isNotNull() & F.col("ParcelID").isNotNull())
        .groupBy("LegalReference")
        .agg(F.count_distinct("ParcelID").alias("parcels"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("parcels") >= 2)
    )


def monthly_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_property_sales(housing(spark, folder))
    return cleaned.groupBy(F.trunc("SaleDates", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("SalePrice").alias("total_price")
    )


def owner_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return (
        housing(spark, folder)
        .where(F.col("OwnerName").isNotNull() & F.col("ParcelID").isNotNull())
        .groupBy(normalized_text("OwnerName").alias("owner"))
        .agg(F.count_distinct("ParcelID").alias("parcels"), F.count(F.lit(1)).alias("sales"))
        .where(F.col("parcels") >= 2)
    )


def parcel_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive cleaned sales of each parcel, in date order, with the days
    between them and the price change, to spot resales and nominal transfers.

    Sales are numbered within their parcel and each is joined to the one before it on
    (parcel, number), so no parcel is gathered into one task.
    """
    cleaned = clean_property_sales(housing(spark, folder)).where(F.col("ParcelID").isNotNull())
    sales = cleaned.select("ParcelID", "UniqueID", "SaleDates", "SalePrice")
    order = [F.col("SaleDates").asc_nulls_last(), F.col("UniqueID").asc()]
    pairs = with_previous(sales, ["ParcelID"], order, ["UniqueID", "SaleDates", "SalePrice"])
    return pairs.select(
        "ParcelID",
        "UniqueID",
        "prev_UniqueID",
        "SaleDates",
        "prev_SaleDates",
        F.datediff("SaleDates", "prev_SaleDates").alias("days_between"),
        "SalePrice",
        "prev_SalePrice",
        (F.col("SalePrice") - F.col("prev_SalePrice")).alias("price_change"),
    )
