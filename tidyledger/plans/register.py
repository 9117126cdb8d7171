"""Jobs that keep the sale register as a whole: its periodic rebuild from all
sources, what a rebuild changes, its history and one record per parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.operators.compare import table_changes
from tidyledger.operators.impute import latest_values
from tidyledger.operators.normalize import recode_from_table
from tidyledger.plans.cleaning import clean_property_sales, clean_rows_with_sources
from tidyledger.plans.feed import apply_sources, ingest_feed, latest_per_key
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_snapshot
from tidyledger.sources.tables import SALE_COLUMNS, read_table

PARCEL_FACTS = [
    "LandUse", "PropertyAddress", "OwnerName", "OwnerAddress", "Acreage", "TaxDistrict", "LandValue", "BuildingValue",
    "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath",
]


def rebuild_register(
    housing: DataFrame, feed: DataFrame, changes: DataFrame, value_map: DataFrame, path: str
) -> DataFrame:
    """Build the cleaned register from all sources into the new folder ``path``.

    Valid feed records are merged into the sale table, then logged changes
    overrule both, spellings are unified, and the result is cleaned. ``path``
    receives ``feed`` (valid records and the quarantine with its reasons),
    ``sales`` (the merged table, written so that cleaning can read it several
    times) and ``clean``, which is returned as read back. A target that exists
    raises and is left intact.
    """
    typed, _ = ingest_feed(feed, f"{path}/feed")
    merged = apply_sources(housing, typed, changes)
    sales = write_snapshot(recode_from_table(merged, value_map), f"{path}/sales")
    return write_snapshot(clean_property_sales(sales), f"{path}/clean")


def sale_versions(housing: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that each sale ever had, with the time it was valid.

    A sale's changes follow one another by ``changed_at``; of several at one
    time the greatest ``change_id`` counts. Each insert or update starts a
    version with the change's values, and the next change of any kind ends it.
    The sale table's own row is the version before the first change. NULL
    stands for no known start and for no end.
    """
    times = latest_per_key(changes, ["UniqueID", "changed_at"], [F.col("change_id").desc()])
    own = housing.select("UniqueID", F.lit("own").alias("op"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), *SALE_COLUMNS)
    logged = times.select("UniqueID", "op", F.col("changed_at").alias("valid_from"), *SALE_COLUMNS)
    later = Window.partitionBy("UniqueID").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        own.unionByName(logged)
        .withColumn("valid_to", F.lead("valid_from").over(later))
        .where(F.col("op").isin("own", "insert", "update"))
        .select("UniqueID", "valid_from", "valid_to", *SALE_COLUMNS)
    )


def register_releases(versions: DataFrame, first: int, last: int) -> DataFrame:
    """The register as it stood at every 1 January of the years ``first`` to ``last``, with ``release``.

    ``versions`` is what :func:`sale_versions` returns. A release holds the
    versions valid just before it, of sales dated before it or not at all.
    """
    releases = F.expr(f"transform(sequence({first}, {last}), y -> make_date(y, 1, 1))")
    at = F.col("release").cast("timestamp_ntz")
    known = F.col("valid_from").isNull() | (F.col("valid_from") < at)
    current = F.col("valid_to").isNull() | (F.col("valid_to") >= at)
    sold = F.col("SaleDate").isNull() | (F.col("SaleDate") < at)
    return versions.withColumn("release", F.explode(releases)).where(known & current & sold)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def rebuild_clean_register(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned register, rebuilt from the sale table, the feed, the change log and the spellings table."""
    names = ["housing", "sale_feed", "housing_changes", "value_map"]
    return rebuild_register(*[_table(spark, folder, name) for name in names], fresh_path(spark, "register"))


def clean_register_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What a rebuild from all sources changes in the cleaned sale table, for readers that apply only changes."""
    old = clean_property_sales(_table(spark, folder, "housing"))
    return table_changes(old, rebuild_clean_register(spark, folder), "UniqueID")


def housing_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The sale table as of any moment: every sale's versions, see :func:`sale_versions`."""
    return sale_versions(_table(spark, folder, "housing"), _table(spark, folder, "housing_changes"))


def parcel_master_record(spark: SparkSession, folder: str) -> DataFrame:
    """One record per parcel, with each property fact from its latest sale that states it."""
    sales = _table(spark, folder, "housing")
    dated = sales.select("ParcelID", *PARCEL_FACTS, "SaleDate", "UniqueID")
    return latest_values(dated, ["ParcelID"], [F.col("SaleDate"), F.col("UniqueID")]).select("ParcelID", *PARCEL_FACTS)


def monthly_counts_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """How published monthly sale figures are revised: cleaned sales per month, as each yearly release would count them."""
    changes = _table(spark, folder, "housing_changes")
    first, last = changes.agg(F.year(F.min("changed_at")), F.year(F.max("changed_at"))).first()
    if first is None:
        return spark.createDataFrame([], "release date, month date, sales long, total_price double")
    held = register_releases(sale_versions(_table(spark, folder, "housing"), changes), first + 1, last + 1)
    return (
        clean_rows_with_sources(held, within=("release",))
        .groupBy("release", F.trunc("SaleDates", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("SalePrice").alias("total_price"))
    )
