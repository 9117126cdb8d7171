"""Golden rows for the cleaning job and its options, edge cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidyledger.functions.dates import parse_text_timestamp
from tidyledger.functions.numbers import parse_text_id, parse_text_price
from tidyledger.operators.columns import add_columns, drop_columns, update_columns
from tidyledger.operators.dedup import find_duplicates, remove_duplicates
from tidyledger.operators.impute import backfill_from_peers, match_peers
from tidyledger.operators.normalize import derive_date, recode_values, split_at_first
from tidyledger.plans.cleaning import clean_property_sales
from tidyledger.sources.sinks import write_snapshot
from tidyledger.sources.tables import DUPLICATE_KEYS, scan_table, strip_column_names

SCHEMA = (
    "UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, SalePrice double, "
    "LegalReference string, SoldAsVacant string, OwnerAddress string, TaxDistrict string"
)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


# Hand-written sale rows, made up for these tests; each pins one edge case.
F1 = [
    (1, "A", "1 ELM ST, ALTON", ts("2020-01-05 00:00:00"), 100.0, "D1", "Y", "1 ELM ST, ALTON, TN", "T1"),
    (2, "A", None, ts("2020-01-05 13:30:00"), 100.0, "D1", "Yes", "1 ELM ST, ALTON, TN", "T1"),
    (3, "A", None, ts("2021-03-01 00:00:00"), 150.0, "D2", "N", None, None),
    (4, "B", None, None, 200.0, "D3", "No", "BRAY, TN", "T1"),
    (5, "C", "9 OAK AVE, CORY", ts("2020-03-01 00:00:00"), 300.0, "D4", None, "9 ST. ANN RD, CORY, TN", "T2"),
    (6, "C", "7 OAK AVE, CORY", ts("2020-04-01 00:00:00"), 310.0, "D5", "y", "A, B, C, D, E", "T2"),
    (7, "C", None, ts("2020-05-01 00:00:00"), 320.0, "D6", "N ", "7 OAK AVE,,TN", "T2"),
    (8, None, "5 FIR CT, UNIT 2, DALE", ts("2020-06-01 00:00:00"), 400.0, None, "Maybe", "", None),
    (9, None, "5 FIR CT, UNIT 2, DALE", ts("2020-06-01 00:00:00"), 400.0, None, "No", None, None),
    (10, None, None, ts("2020-06-01 00:00:00"), 400.0, None, "No", None, None),
    (11, "D", "NO COMMA RD", ts("2020-07-01 23:59:59"), 500.0, "D7", "No", "TN", "T3"),
    (12, "E", ", ERIE", ts("2020-08-01 00:00:00"), 600.0, "D8", "Yes", None, "T3"),
    (13, "E", ", ERIE", ts("2020-08-01 00:00:00"), 601.0, "D8", "Yes", None, "T3"),
]


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


EXPECTED = [
    (1, "A", 100.0, "D1", "Yes", d("2020-01-05"), " ALTON", "1 ELM ST", " ALTON", "1 ELM ST", " TN"),
    (3, "A", 150.0, "D2", "No", d("2021-03-01"), " ALTON", "1 ELM ST", None, None, None),
    (4, "B", 200.0, "D3", "No", None, None, None, "BRAY", None, " TN"),
    (5, "C", 300.0, "D4", None, d("2020-03-01"), " CORY", "9 OAK AVE", " CORY", " ANN RD", " TN"),
    (6, "C", 310.0, "D5", "y", d("2020-04-01"), " CORY", "7 OAK AVE", None, None, None),
    (7, "C", 320.0, "D6", "N ", d("2020-05-01"), " CORY", "7 OAK AVE", None, "7 OAK AVE", "TN"),
    (8, None, 400.0, None, "Maybe", d("2020-06-01"), " UNIT 2, DALE", "5 FIR CT", None, None, None),
    (10, None, 400.0, None, "No", d("2020-06-01"), None, None, None, None, None),
    (11, "D", 500.0, "D7", "No", d("2020-07-01"), "NO COMMA RD", None, None, None, "TN"),
    (12, "E", 600.0, "D8", "Yes", d("2020-08-01"), " ERIE", "", None, None, None),
    (13, "E", 601.0, "D8", "Yes", d("2020-08-01"), " ERIE", "", None, None, None),
]


@pytest.fixture
def f1(spark):
    return spark.createDataFrame(F1, SCHEMA)


def test_golden_pipeline(f1):
    out = clean_property_sales(f1)
    assert out.columns == [
        "UniqueID", "ParcelID", "SalePrice", "LegalReference", "SoldAsVacant", "SaleDates",
        "PropertyAuxCity", "PropertyAuxAddress", "OwnerAuxCity", "OwnerAuxAddress", "OwnerAuxState",
    ]
    assert sorted(tuple(r) for r in out.collect()) == EXPECTED


def test_pipeline_is_one_plan_without_python(f1):
    plan = clean_property_sales(f1)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_loose_pipeline_recodes_variants(f1):
    out = {r["UniqueID"]: r["SoldAsVacant"] for r in clean_property_sales(f1, loose=True).collect()}
    assert out[6] == "Yes" and out[7] == "No"


def test_trim_option(f1):
    row = clean_property_sales(f1, trim=True).where("UniqueID = 1").first()
    assert row["PropertyAuxCity"] == "ALTON" and row["OwnerAuxState"] == "TN"


def test_strict_split_fails_without_comma(f1):
    with pytest.raises(Exception, match="no ','"):
        split_at_first(f1, "PropertyAddress", "a", "c", strict=True).collect()


def test_strict_split_passes_rows_with_commas(f1):
    ok = f1.where("UniqueID IN (1, 5, 12)")
    assert split_at_first(ok, "PropertyAddress", "a", "c", strict=True).count() == 3


def test_backfill_keeps_rows_and_values(f1):
    out = backfill_from_peers(f1, "PropertyAddress", ["ParcelID"])
    assert out.count() == f1.count()
    got = {r["UniqueID"]: r["PropertyAddress"] for r in out.collect()}
    assert got[2] == "1 ELM ST, ALTON" and got[3] == "1 ELM ST, ALTON"
    assert got[7] == "7 OAK AVE, CORY"  # smallest of two donors
    assert got[4] is None and got[10] is None  # no donor; NULL parcel never matches
    again = backfill_from_peers(out, "PropertyAddress", ["ParcelID"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_match_peers_keeps_null_peers(f1):
    pairs = {(r["a_UniqueID"], r["b_UniqueID"]): r["fill"] for r in match_peers(f1, "PropertyAddress", ["ParcelID"], "UniqueID").collect()}
    assert pairs[(2, 3)] is None and pairs[(2, 1)] == "1 ELM ST, ALTON"
    assert not any(a == 4 or a == 10 for a, _ in pairs)


def test_duplicates_partition_the_input(f1):
    dups = find_duplicates(f1, DUPLICATE_KEYS, ["UniqueID"]).select("UniqueID")
    kept = remove_duplicates(f1, DUPLICATE_KEYS, ["UniqueID"]).select("UniqueID")
    ids = sorted(r[0] for r in dups.union(kept).collect())
    assert ids == list(range(1, 14))
    assert [r[0] for r in dups.collect()] == [9]


def test_dedup_is_idempotent_and_stable_under_repartition(f1):
    once = remove_duplicates(f1.repartition(5), DUPLICATE_KEYS, ["UniqueID"])
    twice = remove_duplicates(once, DUPLICATE_KEYS, ["UniqueID"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_recode_keeps_unlisted_values(f1):
    out = recode_values(f1, "SoldAsVacant", {"Y": "Yes", "N": "No"}, into="r")
    got = {r["UniqueID"]: r["r"] for r in out.collect()}
    assert got[1] == "Yes" and got[3] == "No" and got[5] is None and got[6] == "y" and got[7] == "N "


def test_text_date_needs_a_format(spark):
    df = spark.createDataFrame([("April 9, 2013",)], "t string")
    assert derive_date(df, "t", "d", fmt="MMMM d, yyyy").first()["d"] == dt.date(2013, 4, 9)
    with pytest.raises(Exception):
        derive_date(df, "t", "d").collect()


def test_column_names_are_stripped_and_collisions_rejected(spark, f1):
    renamed = f1.withColumnRenamed("UniqueID", "UniqueID ")
    assert strip_column_names(renamed).columns[0] == "UniqueID"
    clash = renamed.withColumn("UniqueID", F.lit(1))
    with pytest.raises(ValueError):
        strip_column_names(clash)
    renamed.createOrReplaceTempView("f1_with_blank")
    assert scan_table(spark, table="f1_with_blank").columns[0] == "UniqueID"


def test_schema_changes_are_checked(f1):
    with pytest.raises(ValueError):
        add_columns(f1, {"ParcelID": "string"})
    with pytest.raises(ValueError):
        drop_columns(f1, "NoSuchColumn")
    added = add_columns(f1, {"SaleDates": "date"})
    assert dict(added.dtypes)["SaleDates"] == "date"
    updated = update_columns(f1, {"SoldAsVacant": F.lit("Yes")}, where=F.col("SoldAsVacant") == "Y")
    got = {r["UniqueID"]: r["SoldAsVacant"] for r in updated.collect()}
    assert got[1] == "Yes" and got[5] is None and got[3] == "N"


def test_snapshot_refuses_existing_path(spark, f1, tmp_path):
    target = str(tmp_path / "snap")
    back = write_snapshot(clean_property_sales(f1), target)
    assert back.count() == len(EXPECTED)
    with pytest.raises(AnalysisException):
        write_snapshot(f1, target)
    assert spark.read.parquet(target).count() == len(EXPECTED)


def test_by_year_layout_and_refusal(spark, f1, tmp_path):
    import os

    from tidyledger.sources.sinks import write_by_year

    target = str(tmp_path / "by_year")
    cleaned = clean_property_sales(f1)
    back = write_by_year(cleaned, target)
    assert back.columns == cleaned.columns
    assert sorted(map(tuple, back.collect())) == EXPECTED
    folders = sorted(os.listdir(target))
    assert "sale_year=2020" in folders and "sale_year=2021" in folders
    assert any(f.startswith("sale_year=__HIVE_DEFAULT_PARTITION__") for f in folders)
    with pytest.raises(AnalysisException):
        write_by_year(cleaned, target)
    assert sorted(map(tuple, spark.read.parquet(target).drop("sale_year").collect())) == EXPECTED


def test_stored_column_names_are_checked(spark, tmp_path):
    schema = T.StructType([T.StructField("UniqueID", T.LongType()), T.StructField("ParcelID", T.StringType())])
    made_up = spark.createDataFrame([(7, "p")], "`UniqueID ` long, ParcelID string")
    made_up.write.parquet(str(tmp_path / "blank"))
    assert scan_table(spark, path=str(tmp_path / "blank"), schema=schema).first()["UniqueID"] == 7
    made_up.withColumn("UniqueID", F.lit(1)).write.parquet(str(tmp_path / "both"))
    made_up.drop("ParcelID").write.parquet(str(tmp_path / "missing"))
    for name in ("both", "missing"):
        with pytest.raises(ValueError):
            scan_table(spark, path=str(tmp_path / name), schema=schema)


def test_text_values_must_match_to_the_end(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        row = spark.createDataFrame([("123\n", "2014-03-09 02:30:00", "2015-02-30")], "a string, b string, c string").select(
            parse_text_id("a"), parse_text_price("a"), parse_text_timestamp("b").cast("string"), parse_text_timestamp("c")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (None, None, "2014-03-09 02:30:00", None)
