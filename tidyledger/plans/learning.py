"""Learned and statistical jobs on the sale table: duplicate matching,
record-linkage weights, imputing the vacant flag and scoring unusual prices.

Models are Spark ML pipelines trained and applied on the cluster; only
fitted coefficients and, for the linkage weights, a table of at most
``2 ** fields`` agreement patterns reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.functions.text import loose_key, normalized_text
from tidyledger.operators.linkage import compare_fields, estimate_weights, key_pairs
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_snapshot
from tidyledger.sources.tables import read_table


def linkage_fields() -> dict:
    """Fields compared between two sale records, each as the value compared."""
    return {
        "parcel": F.col("ParcelID"),
        "address": normalized_text("PropertyAddress"),
        "sale_day": F.col("SaleDate").cast("date"),
        "price": F.col("SalePrice"),
        "legal_reference": F.col("LegalReference"),
        "owner": normalized_text("OwnerName"),
    }


def housing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing")


def candidate_pairs(df: DataFrame) -> DataFrame:
    """Sales under one deed, of one parcel with equal day and price, or of one
    parcel at all, each paired with the lowest id of its group."""
    parcel, day = F.col("ParcelID"), F.col("SaleDate").cast("date")
    return key_pairs(df, "UniqueID", [[F.col("LegalReference")], [parcel, day, F.col("SalePrice")], [parcel]])


def record_linkage_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fellegi-Sunter agreement weights per field, estimated by expectation
    maximization on candidate pairs until the estimates stop moving."""
    df = housing(spark, folder)
    fields = linkage_fields()
    comparisons = compare_fields(candidate_pairs(df), df, "UniqueID", fields)
    estimates, share, rounds, pairs = estimate_weights(comparisons, list(fields))
    rows = [
        (
            name,
            m,
            u,
            math.log2(m / u),
            math.log2((1 - m) / (1 - u)),
            share,
            rounds,
            pairs,
        )
        for name, (m, u) in estimates.items()
    ]
    return spark.createDataFrame(
        rows,
        "field string, m double, u double, agree_weight double, disagree_weight double, "
        "match_share double, rounds int, pairs long",
    )


def labelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed pairs with a usable verdict: label 1 for 'same', 0 for 'different'."""
    reviews = read_table(spark, folder, "dup_reviews").where(F.col("verdict").isin("same", "different"))
    return reviews.select(
        F.col("left_id"),
        F.col("right_id"),
        (F.col("verdict") == "same").cast("double").alias("label"),
    )


def pair_features(pairs: DataFrame, df: DataFrame) -> DataFrame:
    fields = linkage_fields()
    compared = compare_fields(pairs, df, "UniqueID", fields)
    return VectorAssembler(inputCols=list(fields), outputCol="features").transform(compared)


def fit_pair_classifier(train: DataFrame):
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(train)


def duplicate_pair_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a matcher on reviewer verdicts; score the candidate pairs.

    Returns ``left_id``, ``right_id``, ``score`` (probability of being the
    same sale) and ``same`` (score at least one half).
    """
    df = housing(spark, folder)
    labelled = labelled_pairs(spark, folder)
    train = pair_features(labelled, df)
    model = fit_pair_classifier(train)
    scored = model.transform(pair_features(candidate_pairs(df), df))
    score = vector_to_array("probability")[1]
    return scored.select("left_id", "right_id", score.alias("score"), (score >= 0.5).alias("same"))


FLAG_NUMBERS = ["Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]


def readable_flag(col: str = "SoldAsVacant"):
    """1.0 for a yes spelling, 0.0 for a no spelling, NULL when missing or unreadable."""
    key = loose_key(F.trim(F.col(col)))
    return F.when(key.isin("y", "yes"), F.lit(1.0)).when(key.isin("n", "no"), F.lit(0.0))


def flag_model_pipeline() -> Pipeline:
    filled = [f"{c}_filled" for c in FLAG_NUMBERS]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="LandUse", outputCol="land_use_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["land_use_index"], outputCols=["land_use_vec"], handleInvalid="keep"),
            Imputer(inputCols=[f"{c}_num" for c in FLAG_NUMBERS], outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=["land_use_vec", "has_assessment", *filled], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
        ]
    )


def flag_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "label": readable_flag(),
            "has_assessment": F.col("TotalValue").isNotNull().cast("double"),
            **{f"{c}_num": F.col(c).cast("double") for c in FLAG_NUMBERS},
        }
    )


def impute_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the vacant flag where it is missing or unreadable.

    A logistic model on land use, assessment values and building facts is
    trained on the sales whose flag reads as yes or no, then applied to the
    rest. Returns ``UniqueID``, the raw ``SoldAsVacant``, ``predicted``
    ('Yes' or 'No') and ``probability_yes``.
    """
    df = flag_features(housing(spark, folder))
    model = flag_model_pipeline().fit(df.where(F.col("label").isNotNull()))
    scored = model.transform(df.where(F.col("label").isNull()))
    yes = vector_to_array("probability")[1]
    return scored.select(
        "UniqueID",
        "SoldAsVacant",
        F.when(yes >= 0.5, F.lit("Yes")).otherwise(F.lit("No")).alias("predicted"),
        yes.alias("probability_yes"),
    )


# Prices at or below this are nominal transfers rather than market sales.
NOMINAL_PRICE = 100.0
QUANTILE_ACCURACY = 10_000


# How many sales the spread of a land use counts for beside a group's own.
USUAL_SALES = 20


# Groups of at least so many sales are joined apart from the others.
LARGE_GROUP = 10_000


def join_groups(df: DataFrame, facts: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Add each row's group facts; ``facts`` has one row per group, with its number of ``sales``.

    Large groups are few, one for ``LARGE_GROUP`` sales at most, so their facts
    go to the rows. Shuffled, all rows of such a group would meet in one task.
    Both ``df`` and ``facts`` are read twice.
    """
    large = F.broadcast(facts.where(F.col("sales") >= LARGE_GROUP))
    others = df.join(large, groups, "left_anti").join(facts.where(F.col("sales") < LARGE_GROUP), groups, how)
    return df.join(large, groups).unionByName(others)


def _spreads(sales: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Per group, the median of ``value``, the median distance from it and the
    number of sales, from mergeable quantile sketches. Stored, as it is read several times."""
    spark = sales.sparkSession
    medians = sales.groupBy(*groups).agg(
        F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("median"), F.count(value).alias("sales")
    )
    medians = write_snapshot(medians, fresh_path(spark, "price-medians"))
    distance = F.abs(F.col(value) - F.col("median"))
    spreads = join_groups(sales, medians, groups).groupBy(*groups).agg(
        F.first("median").alias("median"),
        F.percentile_approx(distance, 0.5, QUANTILE_ACCURACY).alias("spread"),
        F.count(value).alias("sales"),
    )
    return write_snapshot(spreads, fresh_path(spark, "price-spreads"))


def _robust_z(df: DataFrame, sales: DataFrame, value: str, groups: list[str], usual: DataFrame, into: str) -> DataFrame:
    """Add ``into``: the distance of ``value`` from its group's median, in
    units of the group's spread; NULL where nothing varies.

    The spread is averaged with ``usual``, that of the land use, which weighs as much as
    ``USUAL_SALES`` sales, so two close prices don't make a third look extreme.
    """
    usual = usual.select("LandUse", F.col("spread").alias("usual"))
    spread = (F.col("sales") * F.col("spread") + USUAL_SALES * F.col("usual")) / (F.col("sales") + USUAL_SALES)
    facts = _spreads(sales, value, groups)
    # Parcels are many and one can be busy; the other groups are few.
    joined = join_groups(df, facts, groups, "left") if "ParcelID" in groups else df.join(facts, groups, "left")
    return (
        joined.join(usual, "LandUse", "left")
        .withColumn(into, F.when(spread > 0, (F.col(value) - F.col("median")) / (1.4826 * spread)))
        .drop("median", "spread", "sales", "usual")
    )


def score_prices(df: DataFrame) -> DataFrame:
    """Score every sale with a price for how unusual the price is.

    Log prices are compared, by robust z-scores, with other sales of the
    same land use and year, with other sales of the same parcel, and with
    the sale's own assessment (log price-to-value ratio within its land
    use). Nominal transfers are left out of what prices are compared with, and
    a sale recorded more than once counts once.
    ``score`` is the largest absolute z-score, 0 where there is nothing to
    compare with, and ``reason`` names it; ``nominal`` marks a price of at
    most 100 (reason 'nominal'), which is a transfer rather than a market
    sale. Sales without a price are left out.
    """
    log_price = F.log10(F.greatest(F.col("SalePrice"), F.lit(0)) + 1)
    df = df.where(F.col("SalePrice").isNotNull()).select(
        "UniqueID",
        "ParcelID",
        F.coalesce("LandUse", F.lit("")).alias("LandUse"),
        F.col("SaleDate").cast("date").alias("day"),
        F.coalesce(F.year("SaleDate"), F.lit(0)).alias("year"),
        "SalePrice",
        log_price.alias("log_price"),
        F.when(F.col("TotalValue") > 0, log_price - F.log10("TotalValue")).alias("log_ratio"),
    )
    nominal = F.col("SalePrice") <= NOMINAL_PRICE
    sales = df.where(~nominal).dropDuplicates(["ParcelID", "day", "SalePrice"])
    sales = write_snapshot(sales, fresh_path(df.sparkSession, "compared-sales"))
    prices, ratios = _spreads(sales, "log_price", ["LandUse"]), _spreads(sales, "log_ratio", ["LandUse"])
    df = _robust_z(df, sales, "log_price", ["LandUse", "year"], prices, "market")
    df = _robust_z(df, sales, "log_price", ["ParcelID"], prices, "parcel")
    df = _robust_z(df, sales, "log_ratio", ["LandUse"], ratios, "assessment")
    names = ["market", "parcel", "assessment"]
    score = F.greatest(*[F.abs(name) for name in names])
    reason = F.when(nominal, F.lit("nominal"))
    for name in names:
        reason = reason.when(F.abs(name) == score, F.lit(name))
    return df.select(
        "UniqueID", "SalePrice", F.coalesce(score, F.lit(0.0)).alias("score"), reason.alias("reason"), nominal.alias("nominal")
    )


def sale_price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced sale with its score, see :func:`score_prices`."""
    return score_prices(housing(spark, folder))
