"""Price statistics on the cleaned sale table: how prices moved, and how well
assessments follow them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.operators.normalize import recode_from_table
from tidyledger.operators.ranking import group_medians, with_previous
from tidyledger.plans.cleaning import clean_property_sales
from tidyledger.sources.tables import read_table

LOWEST_PRICE = 1000.0  # lower ones are nominal transfers, not market sales
PROPERTY = ["ParcelID", "PropertyAuxAddress", "PropertyAuxCity"]


def market_price(price: str = "SalePrice") -> Column:
    """Whether a price can be a market price: finite and not nominal."""
    return (F.col(price) >= LOWEST_PRICE) & (F.col(price) < float("inf"))


def fit_levels(changes: list[tuple[dt.date, dt.date, int, float]]) -> dict[dt.date, float | None]:
    """The log price level of each quarter, by least squares over pairs of sales.

    ``changes`` has, for two quarters, the number of pairs that start in the
    first and end in the second, and the sum of their log price changes. The
    earliest quarter has level 0; quarters that no chain of pairs links to it
    have none.
    """
    quarters = sorted({quarter for change in changes for quarter in change[:2]})
    place = {quarter: i for i, quarter in enumerate(quarters)}
    normal, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for start, end, pairs, change in changes:
        i, j = place[start], place[end]
        normal[[i, j], [i, j]] += pairs
        normal[[i, j], [j, i]] -= pairs
        right[[i, j]] += [-change, change]
    linked, new = set(), {0} if quarters else set()
    while new:
        linked |= new
        new = {int(j) for i in new for j in np.flatnonzero(normal[i])} - linked
    free = sorted(linked - {0})
    levels: dict[dt.date, float | None] = dict.fromkeys(quarters)
    if quarters:
        levels[quarters[0]] = 0.0
        solved = np.linalg.solve(normal[np.ix_(free, free)], right[free]) if free else []
        levels.update({quarters[i]: float(level) for i, level in zip(free, solved)})
    return levels


def repeat_sales_index(cleaned: DataFrame) -> DataFrame:
    """The quarterly price index of properties sold more than once.

    Neighbouring sales of one property (parcel and address) form pairs; those
    within one quarter say nothing about change. Pairs are summed by their two
    quarters in Spark, so what is solved on the driver has one row for every two
    quarters at most. Returns ``quarter`` (its first day), ``pairs``, the number
    of pairs that start or end in it, and ``price_index``, 100 in the earliest
    quarter and NULL where no chain of pairs leads to it.
    """
    sales = cleaned.where(market_price()).dropna(subset=[*PROPERTY, "SaleDates"])
    sales = sales.select(*PROPERTY, "SaleDates", "UniqueID", "SalePrice")
    pairs = with_previous(sales, PROPERTY, [F.col("SaleDates"), F.col("UniqueID")], ["SaleDates", "SalePrice"])
    start, end = (F.trunc(day, "quarter").alias(name) for day, name in (("prev_SaleDates", "first"), ("SaleDates", "last")))
    rise = F.ln("SalePrice") - F.ln("prev_SalePrice")
    counted = pairs.select(start, end, rise.alias("rise")).where("first != last").groupBy("first", "last")
    changes = [tuple(row) for row in counted.agg(F.count(F.lit(1)), F.sum("rise")).collect()]
    used: dict[dt.date, int] = {}
    for first, last, n, _ in changes:
        used[first], used[last] = used.get(first, 0) + n, used.get(last, 0) + n
    rows = [(q, used[q], None if b is None else float(100 * np.exp(b))) for q, b in fit_levels(changes).items()]
    return cleaned.sparkSession.createDataFrame(rows, "quarter date, pairs long, price_index double")


def repeat_sale_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly price change, from the cleaned sales of properties sold more than once."""
    return repeat_sales_index(clean_property_sales(read_table(spark, folder, "housing")))


def ratio_study(cleaned: DataFrame) -> DataFrame:
    """How level and uniform assessments are against prices, per sale year and land use.

    A sale's ratio is its assessed total value over its price. ``cod`` is the
    mean distance from the median ratio in percent of it (uniformity), and
    ``prd`` the mean ratio over the ratio of the sums, above 1 where dear
    properties are assessed lower. Medians are exact: distances need the group's
    median first, which is joined back, one row per group.
    """
    groups = ["sale_year", "LandUse"]
    assessed = (F.col("TotalValue") > 0) & (F.col("TotalValue") < float("inf"))
    sales = cleaned.where(market_price() & assessed).select(
        F.year("SaleDates").alias("sale_year"), "LandUse", "SalePrice", "TotalValue", (F.col("TotalValue") / F.col("SalePrice")).alias("ratio")
    )
    medians = group_medians(sales, groups, "ratio", "median_ratio")
    medians = medians.select(F.col("sale_year").alias("__year"), F.col("LandUse").alias("__use"), "median_ratio")
    same = F.col("sale_year").eqNullSafe(F.col("__year")) & F.col("LandUse").eqNullSafe(F.col("__use"))
    return (
        sales.join(medians, same)
        .groupBy(*groups, "median_ratio")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.mean(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("apart"),
            (F.mean("ratio") / (F.sum("TotalValue") / F.sum("SalePrice"))).alias("prd"),
        )
        .select(*groups, "sales", "median_ratio", (100 * F.col("apart") / F.col("median_ratio")).alias("cod"), "prd")
    )


def assessment_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    """The ratio study of the cleaned register, with land-use spellings unified."""
    recoded = recode_from_table(read_table(spark, folder, "housing"), read_table(spark, folder, "value_map"))
    return ratio_study(clean_property_sales(recoded))
