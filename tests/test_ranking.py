"""Balanced numbering must equal window numbering, also when groups cross
partition and batch boundaries."""

from __future__ import annotations

import datetime
import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidyledger.operators.ranking import number_rows_balanced, running_total


@pytest.mark.parametrize("partitions,batch", [(3, 10000), (17, 5), (40, 3)])
def test_matches_window_numbering(spark, partitions, batch):
    # Made-up rows: one key holds most of them, NULL keys form a group too.
    rows = [(i, "hot" if i % 4 else (None if i % 8 == 0 else f"k{i % 13}"), i % 7) for i in range(1, 700)]
    df = spark.createDataFrame(rows, "id long, key string, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    before = (spark.conf.get("spark.sql.shuffle.partitions"),
              spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = number_rows_balanced(df, ["key"], order, "n").select("id", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before[1])
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected.select("id", "n").collect()))


def test_rows_keep_every_value(spark):
    # Made-up rows with values that other representations would change.
    day = datetime.date(9999, 12, 31)
    rows = [
        (i, 2**53 + i % 3, None if i % 5 else 2**60 + 1, float("nan") if i % 2 else None, day, [i, None])
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id long, key long, big long, real double, day date, list array<int>")
    got = number_rows_balanced(df, ["key"], [F.col("id")], "n")
    window = Window.partitionBy("key").orderBy("id")
    expected = df.withColumn("n", F.row_number().over(window).cast("long"))
    assert got.schema.simpleString() == expected.schema.simpleString()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_running_total_of_a_group_over_many_partitions(spark):
    df = spark.range(2000).select(F.lit("hot").alias("key"), "id", (F.col("id") % 7).alias("v"))
    got = running_total(df, ["key"], [F.col("id")], F.col("v"), "total").collect()
    totals = list(itertools.accumulate(i % 7 for i in range(2000)))
    assert {r["id"]: r["total"] for r in got} == dict(enumerate(totals))


@pytest.mark.parametrize("partitions", [2, 9])
def test_floating_keys_keep_null_nan_and_zero_groups(spark, partitions):
    # Made-up rows whose keys are NULL, NaN, -0.0, 0.0 and ordinary values.
    values = [None, float("nan"), -0.0, 0.0, 1.5, 2.5]
    rows = [(i, values[i % len(values)], i % 4) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, key double, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = number_rows_balanced(df, ["key"], order, "n").select("id", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected.select("id", "n").collect()))
