"""Register and price jobs on small tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidyledger.operators.audit import column_null_counts, sort_rows
from tidyledger.operators.compare import table_changes
from tidyledger.operators.dedup import number_rows, remove_duplicates
from tidyledger.operators.impute import fill_by_day, latest_values, match_peers
from tidyledger.operators.ranking import group_medians, with_previous
from tidyledger.plans import prices
from tidyledger.plans.cleaning import clean_property_sales
from tidyledger.plans.feed import apply_changes, apply_sources, latest_versions, merge_records, typed_records, validate, winning_records
from tidyledger.plans.housing import clean_snapshot_profile, write_with_profile
from tidyledger.plans.learning import impute_sold_as_vacant
from tidyledger.plans.register import rebuild_register, sale_versions
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_bucketed
from tidyledger.sources.tables import DUPLICATE_KEYS, HOUSING_SCHEMA, SALE_COLUMNS, read_table

SALES = "ParcelID string, PropertyAuxAddress string, PropertyAuxCity string, SaleDates date, UniqueID long, SalePrice double"


def quarter(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def made_up_sales(seed: int, months: range) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for i in range(400):
        day = dt.date(2014 + pick.choice(months) // 12, pick.choice(months) % 12 + 1, pick.randrange(1, 28))
        rows.append((f"P{pick.randrange(60)}", pick.choice(["1 A ST", "2 B ST"]), "X", day, seed * 1000 + i, pick.uniform(2e4, 9e5)))
    return rows


def test_price_index_equals_a_fit_over_all_pairs(spark):
    rows = made_up_sales(1, range(0, 30))
    odd = [("P1", "1 A ST", "X", dt.date(2014, 5, 5), 1, price) for price in (999.0, float("inf"), float("nan"), None)]
    odd += [(None, "1 A ST", "X", dt.date(2014, 1, 1), 2, 5e4), ("P1", None, "X", dt.date(2014, 1, 1), 3, 5e4), ("P1", "1 A ST", "X", None, 4, 5e4)]
    # Two quarters that are linked with one another only.
    alone = [("Q", "9", "Y", dt.date(2030, 1, 1), 9001, 1e5), ("Q", "9", "Y", dt.date(2030, 8, 1), 9002, 2e5)]
    got = {r["quarter"]: r for r in prices.repeat_sales_index(spark.createDataFrame(rows + odd + alone, SALES)).collect()}

    pairs, last = [], {}
    for row in sorted(rows, key=lambda r: (r[3], r[4])):
        before = last.get(row[:3])
        if before and quarter(before[3]) != quarter(row[3]):
            pairs.append((quarter(before[3]), quarter(row[3]), np.log(row[5] / before[5])))
        last[row[:3]] = row
    quarters = sorted({q for pair in pairs for q in pair[:2]})
    design = np.zeros((len(pairs), len(quarters)))
    for i, (start, end, _) in enumerate(pairs):
        design[i, quarters.index(start)], design[i, quarters.index(end)] = -1, 1
    levels = np.linalg.lstsq(design[:, 1:], np.array([rise for *_, rise in pairs]), rcond=None)[0]
    expected = dict(zip(quarters, 100 * np.exp(np.r_[0.0, levels])))
    assert len(pairs) > 200 and set(got) == {*quarters, dt.date(2030, 1, 1), dt.date(2030, 7, 1)}
    for q in quarters:
        assert got[q]["price_index"] == pytest.approx(expected[q], rel=1e-9)
        assert got[q]["pairs"] == sum(q in pair[:2] for pair in pairs)
    assert got[dt.date(2030, 1, 1)]["price_index"] is None and got[dt.date(2030, 7, 1)]["pairs"] == 1


def test_price_index_ignores_a_common_factor(spark, tiny_dir):
    cleaned = clean_property_sales(read_table(spark, tiny_dir, "housing")).where("SalePrice >= 1000")
    index = [
        {r["quarter"]: r["price_index"] for r in prices.repeat_sales_index(df).collect()}
        for df in (cleaned, cleaned.withColumn("SalePrice", F.col("SalePrice") * 3))
    ]
    assert index[0] and index[0] == pytest.approx(index[1])
    assert prices.repeat_sales_index(cleaned.limit(0)).collect() == []


def test_previous_rows_and_medians_in_large_and_small_groups(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["big"] * 30 + ["a", "b", None]), i, pick.choice([None, *range(50)])) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    got = {(r["i"], r["prev_i"]) for r in with_previous(df, ["k"], [F.col("i")], ["i"]).collect()}
    expected, medians = set(), {}
    for key in {k for k, _, _ in rows}:
        ids = [i for k, i, _ in rows if k == key]
        expected |= set(zip(ids[1:], ids))
        medians[key] = float(np.median([v for k, _, v in rows if k == key and v is not None]))
    assert got == expected
    assert {r["k"]: r["median"] for r in group_medians(df, ["k"], "v").collect()} == medians


def test_latest_value_of_each_column(spark):
    rows = [
        ("a", 1, 2, "old", 1.0), ("a", 2, 1, None, None), ("a", None, 9, "undated", float("nan")), ("a", 1, 3, "", None),
        ("b", None, 1, None, None), ("b", None, 2, None, 0.0), (None, 1, 1, "x", 1.0),
    ]
    df = spark.createDataFrame(rows, "k string, day int, id long, t string, n double")
    got = latest_values(df, ["k"], [F.col("day"), F.col("id")]).select("k", "t", "n").collect()
    assert {tuple(r) for r in got} == {("a", "", 1.0), ("b", None, 0.0)}


def test_table_changes_name_the_columns(spark):
    schema = "id long, t string, n double, d date"
    nan, day = float("nan"), dt.date(2020, 1, 1)
    old = spark.createDataFrame([(1, "a", 1.0, day), (2, None, nan, None), (3, "x", 1.0, day), (4, "e", None, None)], schema)
    new = spark.createDataFrame([(1, "a ", 2.0, day), (2, None, nan, None), (5, None, None, None), (4, "E", None, day)], schema)
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in table_changes(old, new, "id").collect()}
    assert got == {1: ("changed", ["t", "n"]), 3: ("removed", None), 4: ("changed", ["t", "d"]), 5: ("added", None)}


def test_open_versions_are_the_updated_table(spark, tiny_dir):
    housing, changes = read_table(spark, tiny_dir, "housing"), read_table(spark, tiny_dir, "housing_changes")
    open_ones = sale_versions(housing, changes).where("valid_to is null").select("UniqueID", *SALE_COLUMNS)
    updated = apply_changes(housing, changes).select("UniqueID", *SALE_COLUMNS)
    assert open_ones.exceptAll(updated).count() == 0 and updated.exceptAll(open_ones).count() == 0


def test_rebuild_refuses_an_existing_target(spark, tiny_dir):
    tables = [read_table(spark, tiny_dir, name) for name in ("housing", "sale_feed", "housing_changes", "value_map")]
    path = fresh_path(spark, "rebuild-test")
    first = rebuild_register(*tables, path)
    before = first.count()
    with pytest.raises(AnalysisException):
        rebuild_register(*tables, path)
    assert spark.read.parquet(f"{path}/clean").count() == before
    shuffled = [df.unionByName(df.limit(0)).repartition(5) for df in tables]
    again = rebuild_register(*shuffled, fresh_path(spark, "rebuild-test"))
    assert again.exceptAll(first).count() == 0 and again.count() == before


def test_loose_cleaning_ignores_case_and_trailing_blanks(spark, tiny_dir):
    housing = read_table(spark, tiny_dir, "housing")
    changed = housing.withColumns({
        "ParcelID": F.when(F.col("UniqueID") % 2 == 0, F.concat(F.lower("ParcelID"), F.lit("  "))).otherwise(F.col("ParcelID")),
        "LegalReference": F.when(F.col("UniqueID") % 3 == 0, F.concat("LegalReference", F.lit(" "))).otherwise(F.col("LegalReference")),
    })
    ids = [clean_property_sales(df, loose=True).select("UniqueID") for df in (housing, changed)]
    assert ids[0].exceptAll(ids[1]).count() == 0 and ids[0].count() == ids[1].count()
    assert clean_property_sales(changed).count() > ids[0].count()


def test_facts_come_from_the_nearest_day(spark, tiny_dir):
    facts = ["PropertyAddress", "YearBuilt"]
    pick = random.Random(3)
    rows = []
    for i in range(500):
        day = pick.choice([None, *[dt.datetime(2015, 1, d, pick.randrange(24)) for d in range(1, 12)]])
        rows.append((pick.choice(["busy"] * 8 + ["a", "b", None]), i, day, pick.choice([None, None, f"s{i}"]), pick.choice([None, None, None, i])))
    df = spark.createDataFrame(rows, "ParcelID string, id long, SaleDate timestamp_ntz, PropertyAddress string, YearBuilt int")
    got = fill_by_day(df, facts, "ParcelID", F.col("SaleDate").cast("date"), "id")
    assert got.columns == df.columns

    def nearest(row: tuple, column: int):
        day = row[2].toordinal() if row[2] else 0
        others = [(r[2].toordinal() if r[2] else 0, r[1], r[column]) for r in rows if r[0] == row[0] and r[0] and r[column] is not None]
        before, after = [o for o in others if o[0] <= day], [(-o[0], *o[1:]) for o in others if o[0] > day]
        return max(before or after, default=(None,))[-1]

    expected = {r[1]: tuple(r[c] if r[c] is not None else nearest(r, c) for c in (3, 4)) for r in rows}
    assert {r["id"]: (r["PropertyAddress"], r["YearBuilt"]) for r in got.collect()} == expected


def test_bucketed_register_is_joined_as_it_lies(spark, tiny_dir):
    cleaned = clean_property_sales(read_table(spark, tiny_dir, "housing"))
    path = fresh_path(spark, "bucketed")
    stored = write_bucketed(cleaned, "bucketed_sales", path, "ParcelID", 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        asked = spark.createDataFrame([("x",)], "ParcelID string").union(cleaned.select("ParcelID").limit(20))
        plan = stored.join(asked, "ParcelID")._jdf.queryExecution().sparkPlan().toString()
        joined = stored.join(asked, "ParcelID")
        executed = joined._jdf.queryExecution().executedPlan().toString()
        bucketed = executed[: executed.index("FileScan parquet spark_catalog.default.bucketed_sales")].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and not any("Exchange" in line for line in bucketed)
    with pytest.raises(FileExistsError):
        write_bucketed(cleaned, "other_sales", path, "ParcelID", 8)
    assert stored.count() == cleaned.count()


def test_profile_counts_what_was_written(spark, tiny_dir):
    path, housing = fresh_path(spark, "profiled"), read_table(spark.newSession(), tiny_dir, "housing")
    profile = {r["column_name"]: r for r in write_with_profile(housing, path).collect()}
    written = spark.read.parquet(path)
    nulls = {r["column_name"]: (r["rows"], r["nulls"]) for r in column_null_counts(written).collect()}
    assert {name: (r["rows"], r["nulls"]) for name, r in profile.items()} == nulls
    with pytest.raises(AnalysisException):
        write_with_profile(housing, path)


def test_models_work_after_a_profiled_write(spark, tiny_dir):
    assert clean_snapshot_profile(spark, tiny_dir).count() == 21
    assert impute_sold_as_vacant(spark, tiny_dir).count() > 0


def test_loose_keys_in_numbering_and_matching(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "A ", None), (3, " a", "y"), (4, None, None)], "i long, k string, v string")
    assert {r["i"]: r["row_num"] for r in number_rows(df, ["k"], ["i"], loose=True).collect()} == {1: 1, 2: 2, 3: 1, 4: 1}
    assert [(r["a_i"], r["b_i"], r["fill"]) for r in match_peers(df, "v", ["k"], "i", loose=True).collect()] == [(2, 1, "x")]
    assert match_peers(df, "v", ["k"], "i").count() == 0
    mixed = spark.createDataFrame([("b",), ("A",), ("a ",), (None,), ("C",)], "k string")
    assert [r["k"] and r["k"].strip().lower() for r in sort_rows(mixed, "k", loose=True).collect()] == [None, "a", "a", "b", "c"]


def test_sources_are_applied_in_one_join_as_one_after_the_other(spark, small_dir, capsys):
    sales, feed, changes = (read_table(spark, small_dir, name) for name in ("housing", "sale_feed", "housing_changes"))
    typed = typed_records(validate(latest_versions(feed)))
    got = apply_sources(sales, typed, changes)
    expected = apply_changes(merge_records(sales, winning_records(typed)), changes)
    assert got.columns == expected.columns and got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    got.explain()
    assert capsys.readouterr().out.count("FullOuter") == 1


def test_only_rows_with_a_partner_are_moved(spark):
    """Sales without a copy or a change stay in the partition that they were read in."""
    part = F.floor(F.col("UniqueID") / 1000).alias("part")
    empty = [F.lit(None).cast(HOUSING_SCHEMA[c].dataType).alias(c) for c in SALE_COLUMNS if c != "ParcelID"]
    sales = spark.range(4000, numPartitions=4).select(F.col("id").alias("UniqueID"), F.concat(F.lit("P"), F.col("id") % 3990).alias("ParcelID"), *empty)
    sales = sales.select("*", part)
    logged = sales.where("UniqueID in (7, 3007)").select(F.lit("delete").alias("op"), F.lit(1).alias("changed_at"), F.lit(1).alias("change_id"), "UniqueID", *SALE_COLUMNS)
    for got, gone in ((remove_duplicates(sales, DUPLICATE_KEYS, ["UniqueID"]), {*range(3990, 4000)}), (apply_changes(sales, logged), {7, 3007})):
        rows = got.select("UniqueID", "part", F.spark_partition_id().alias("at")).collect()
        assert sorted(r["UniqueID"] for r in rows) == [i for i in range(4000) if i not in gone]
        alone = [r for r in rows if 10 <= r["UniqueID"] < 3990]
        assert len({(r["part"], r["at"]) for r in alone}) == len({r["at"] for r in alone}) == 4
