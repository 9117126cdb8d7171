"""Learned jobs: candidate pairs against a direct computation, held-out
accuracy of the models, and the weights' basic laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidyledger.plans import learning
from tidyledger.sources.tables import read_table


def test_every_duplicate_group_is_linked(spark, small_dir):
    df = read_table(spark, small_dir, "housing")
    linked = {(r["left_id"], r["right_id"]) for r in learning.candidate_pairs(df).collect()}
    assert len(linked) <= 3 * df.count()
    keys = ["ParcelID", F.col("SaleDate").cast("date"), "SalePrice"]
    groups = df.dropna(subset=["ParcelID", "SaleDate", "SalePrice"]).groupBy(*keys).agg(F.collect_set("UniqueID").alias("ids"))
    for ids in (sorted(group["ids"]) for group in groups.where("size(ids) > 1").collect()):
        assert all((ids[0], other) in linked for other in ids[1:])


def test_pair_classifier_beats_majority_on_held_out_reviews(spark, small_dir):
    df = read_table(spark, small_dir, "housing")
    data = learning.pair_features(learning.labelled_pairs(spark, small_dir), df)
    train, test = data.randomSplit([0.75, 0.25], seed=11)
    model = learning.fit_pair_classifier(train)
    scored = model.transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    assert accuracy > majority


def test_flag_model_beats_majority_on_held_out_rows(spark, small_dir):
    df = learning.flag_features(read_table(spark, small_dir, "housing")).where(F.col("label").isNotNull())
    train, test = df.randomSplit([0.8, 0.2], seed=5)
    scored = learning.flag_model_pipeline().fit(train).transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    assert accuracy > majority


def test_imputation_covers_exactly_unreadable_flags(spark, small_dir):
    out = learning.impute_sold_as_vacant(spark, small_dir)
    raw = read_table(spark, small_dir, "housing")
    unreadable = raw.where(learning.readable_flag().isNull()).count()
    assert out.count() == unreadable
    assert out.where(~F.col("predicted").isin("Yes", "No")).count() == 0


def test_linkage_weights_favour_agreement(spark, tiny_dir):
    weights = {r["field"]: r for r in learning.record_linkage_weights(spark, tiny_dir).collect()}
    assert set(weights) == set(learning.linkage_fields())
    for r in weights.values():
        assert 0 < r["u"] < 1 and 0 < r["m"] < 1
        assert r["rounds"] >= 1
    assert weights["legal_reference"]["m"] > weights["legal_reference"]["u"]


def test_nominal_prices_are_flagged(spark, small_dir):
    out = learning.sale_price_anomaly_scores(spark, small_dir)
    raw = read_table(spark, small_dir, "housing")
    assert out.count() == raw.where(F.col("SalePrice").isNotNull()).count()
    nominal = out.where("nominal").select("UniqueID").collect()
    expected = raw.where(F.col("SalePrice") <= 100).select("UniqueID").collect()
    assert sorted(nominal) == sorted(expected)
    assert out.where("nominal AND reason <> 'nominal'").count() == 0
    assert out.where("score IS NULL").count() == 0


def test_mistyped_prices_rank_above_ordinary_sales(spark, small_dir):
    df = read_table(spark, small_dir, "housing")
    # Made-up typing errors: three zeros too many.
    wrong = (F.col("UniqueID") % 97 == 0) & (F.col("SalePrice") > 10_000)
    typed = df.withColumn("SalePrice", F.when(wrong, F.col("SalePrice") * 1000).otherwise(F.col("SalePrice")))
    scores = learning.score_prices(typed).where("not nominal").join(df.select("UniqueID", wrong.alias("wrong")), "UniqueID")
    lowest = scores.where("wrong").agg(F.min("score")).first()[0]
    assert scores.where(~F.col("wrong") & (F.col("score") >= lowest)).count() < 0.01 * scores.count()


def test_a_busy_parcel_stays_spread_over_tasks(spark):
    # Made-up sales: one parcel holds most of them, one has no facts and one no name.
    parcel = F.when(F.col("id") % 10 > 0, F.lit("busy")).when(F.col("id") % 20 == 0, F.lit("rare")).when(F.col("id") % 30 == 0, F.lit("new"))
    sales = spark.range(0, 20_000, numPartitions=4).select("id", parcel.alias("ParcelID"))
    facts = spark.createDataFrame([("busy", 18_000), ("rare", 1_000), (None, 5)], "ParcelID string, sales long")
    got = learning.join_groups(sales, facts, ["ParcelID"], "left")
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 20_000 and {(r["ParcelID"], r["sales"]) for r in rows} == {("busy", 18_000), ("rare", 1_000), ("new", None), (None, None)}
    assert len({r["task"] for r in rows if r["ParcelID"] == "busy"}) == 4
