"""Jobs that set sales beside others of the same parcel in time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.operators.columns import add_columns
from tidyledger.operators.impute import fill_by_day
from tidyledger.plans.cleaning import clean_property_sales
from tidyledger.plans.feed import ingest_feed
from tidyledger.plans.register import PARCEL_FACTS
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_bucketed
from tidyledger.sources.tables import read_table

REGISTER_BUCKETS = 32  # more for a larger register: a bucket is read by one task


def fill_parcel_facts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its missing property facts taken from the parcel's nearest sale in time, see :func:`fill_by_day`."""
    return fill_by_day(read_table(spark, folder, "housing"), PARCEL_FACTS, "ParcelID", F.col("SaleDate").cast("date"), "UniqueID")


def previous_sales(records: DataFrame, register: DataFrame) -> DataFrame:
    """Add to each record ``parcel_sales``, the sales of its parcel in ``register``, and
    ``previous``, its parcel's last sale on an earlier day that has another id.

    ``previous`` has ``day``, ``id`` and ``price``, and is NULL without such a
    sale. Of several on one day the greatest id counts; sales without a date
    are never previous ones.

    At most two sales of each day can be the answer, since one may be the
    record's own. With these and the days that records ask for, a busy parcel
    has no more rows in the windows below than the calendar has days, times three.
    """
    parcel = Window.partitionBy("ParcelID")
    sales = register.where("ParcelID is not null").select(
        "ParcelID", F.col("SaleDates").alias("day"), F.struct(F.col("SaleDates").alias("day"), F.col("UniqueID").alias("id"), F.col("SalePrice").alias("price")).alias("sale")
    )
    latest = Window.partitionBy("ParcelID", "day").orderBy(F.col("sale.id").desc())
    last_two = sales.where("day is not null").withColumn("rank", F.row_number().over(latest)).where("rank <= 2")
    in_order = parcel.orderBy("day", "sale.id")
    known = last_two.select("ParcelID", "day", F.struct("sale", F.lag("sale").over(in_order).alias("before")).alias("pair"))
    days = records.select("ParcelID", F.col("SaleDate").cast("date").alias("day")).distinct()
    asked = add_columns(days, {"pair": known.schema["pair"].dataType})
    # A day's question comes before its sales, and of these the greatest id comes last.
    earlier = parcel.orderBy("day", F.col("pair.sale.id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    answers = known.unionByName(asked).withColumn("last", F.last("pair", ignorenulls=True).over(earlier)).where("pair is null")
    answers = answers.select(F.col("ParcelID").alias("__parcel"), F.col("day").alias("__day"), "last")
    sizes = sales.groupBy(F.col("ParcelID").alias("__p")).agg(F.count(F.lit(1)).alias("parcel_sales"))
    own = F.col("last.sale.id") == F.col("UniqueID")
    same = (F.col("ParcelID") == F.col("__parcel")) & (F.col("SaleDate").cast("date") == F.col("__day"))
    return (
        records.join(answers, same, "left")
        .join(sizes, F.col("ParcelID") == F.col("__p"), "left")
        .select(
            *records.columns,
            F.coalesce("parcel_sales", F.lit(0)).alias("parcel_sales"),
            F.when(own, F.col("last.before")).otherwise(F.col("last.sale")).alias("previous"),
        )
    )


def match_feed_to_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid feed record beside its parcel's previous sale, to spot mistyped parcels and prices.

    The cleaned register is stored in buckets by parcel first, so that this and
    any later matching reads it as it lies.
    """
    cleaned = clean_property_sales(read_table(spark, folder, "housing"))
    name = f"clean_register_{uuid.uuid4().hex}"
    register = write_bucketed(cleaned, name, fresh_path(spark, name), "ParcelID", REGISTER_BUCKETS)
    typed, _ = ingest_feed(read_table(spark, folder, "sale_feed"), fresh_path(spark, "feed_ingest"))
    matched = previous_sales(typed.select("record_id", "UniqueID", "ParcelID", "SaleDate", "SalePrice"), register)
    price = F.col("previous.price")
    return matched.select(
        "record_id", "UniqueID", "ParcelID", "SalePrice", "parcel_sales",
        F.col("previous.id").alias("previous_id"), F.col("previous.day").alias("previous_date"), price.alias("previous_price"),
        F.when(price != 0, F.col("SalePrice") / price).alias("price_ratio"),
    )
