"""Ingesting the raw sale feed and applying it, and the change log, to the
sale table.

The feed arrives as text from register exports and manual entry. Records are
redelivered (identical rows) and resubmitted (same ``record_id``, later
``ingested_at``); only each record's latest version counts. Validation turns
the text into typed values and names every failed check, so invalid records
can be set aside with their reasons instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.functions.dates import parse_text_date, parse_text_timestamp
from tidyledger.functions.numbers import parse_text_id, parse_text_price
from tidyledger.operators.columns import update_columns
from tidyledger.operators.prefilter import key_hash, split_by_hash
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import write_snapshot
from tidyledger.sources.tables import SALE_COLUMNS, read_table

FEED_KEY = ["record_id"]
FEED_TEXT_COLUMNS = ["UniqueID", *SALE_COLUMNS]

# Names of the validation checks, in reporting order.
REASONS = ["bad_unique_id", "bad_parcel_id", "bad_sale_date", "bad_sale_price"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep each key's first row in ``order``.

    Filtering the row number to 1 lets Spark keep one row per key and task
    before the shuffle, so repeated keys cost little to move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``: the version with the latest ``ingested_at``.

    Rows equal in ``record_id`` and ``ingested_at`` are identical
    redeliveries, so any of them may stand for the version.
    """
    return latest_per_key(feed, FEED_KEY, [F.col("ingested_at").desc()])


def validate(records: DataFrame) -> DataFrame:
    """Add typed values and ``reasons``, the failed checks in order.

    Adds ``typed_UniqueID`` (bigint), ``typed_SaleDate`` (timestamp_ntz,
    midnight when no time is given) and ``typed_SalePrice`` (double); each is
    NULL when its text fails its check. ``reasons`` is empty for a valid
    record.
    """
    uid = parse_text_id("UniqueID")
    sale = parse_text_timestamp("SaleDate")
    price = parse_text_price("SalePrice")
    parcel_ok = F.col("ParcelID").isNotNull() & (F.trim("ParcelID") != F.lit(""))
    checks = [uid.isNull(), ~parcel_ok, sale.isNull(), price.isNull()]
    reasons = F.array_compact(
        F.array(*[F.when(failed, F.lit(name)) for failed, name in zip(checks, REASONS)])
    )
    return records.withColumns(
        {
            "typed_UniqueID": uid,
            "typed_SaleDate": sale,
            "typed_SalePrice": price,
            "reasons": reasons,
        }
    )


def typed_records(validated: DataFrame) -> DataFrame:
    """Valid records with typed id, sale time and price; text kept as is."""
    return validated.where(F.size("reasons") == 0).select(
        "record_id",
        "ingested_at",
        "source_file",
        F.col("typed_UniqueID").alias("UniqueID"),
        "ParcelID",
        "PropertyAddress",
        F.col("typed_SaleDate").alias("SaleDate"),
        F.col("typed_SalePrice").alias("SalePrice"),
        "LegalReference",
        "SoldAsVacant",
        "OwnerAddress",
        "TaxDistrict",
    )


def quarantined_records(validated: DataFrame) -> DataFrame:
    """Invalid records with their raw text and the reasons they failed."""
    return validated.where(F.size("reasons") > 0).select(
        "record_id", "ingested_at", "source_file", *FEED_TEXT_COLUMNS, "reasons"
    )


def ingest_feed(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate each record's latest version and write both outcomes.

    One pass writes ``path`` laid out by ``status`` (``valid`` or
    ``quarantine``); returns the typed table and the quarantine table as
    read back. An existing ``path`` raises and is left intact.
    """
    validated = validate(latest_versions(feed)).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    validated.write.mode("errorifexists").partitionBy("status").parquet(path)
    spark = feed.sparkSession
    back = spark.read.schema(validated.schema).parquet(path)
    return typed_records(back.where(F.col("status") == "valid")), quarantined_records(
        back.where(F.col("status") == "quarantine")
    )


def winning_records(typed: DataFrame) -> DataFrame:
    """One valid record per sale id: latest ``ingested_at``, then greatest ``record_id``."""
    return latest_per_key(
        typed, ["UniqueID"], [F.col("ingested_at").desc(), F.col("record_id").desc()]
    )


def merge_records(housing: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert one record per sale id into the sale table.

    A record for an existing id replaces the sale columns it carries; a
    record for a new id adds a row whose other columns are NULL. Rows
    without a record pass through; nothing is deleted. Merging the same
    records again changes nothing.
    """
    carried = [c for c in SALE_COLUMNS if c in winners.columns]
    incoming = winners.select(
        "UniqueID", F.lit(True).alias("__hit"), *[F.col(c).alias(f"__new_{c}") for c in carried]
    )
    joined = housing.join(incoming, "UniqueID", "full_outer")
    new = {c: F.col(f"__new_{c}") for c in carried}
    return update_columns(joined, new, where=F.col("__hit")).select(*housing.columns)


def apply_changes(housing: DataFrame, changes: DataFrame, order: tuple[str, ...] = ("changed_at", "change_id")) -> DataFrame:
    """Apply a change log: per id the change that is greatest in ``order``
    decides; the others have no effect.

    A winning delete removes the row (an unknown id is ignored); a winning
    insert or update sets the eight sale columns to the change's values,
    NULLs included, keeping the sale table's other columns (NULL for a new
    id). Applying the same log again changes nothing. Sales that no change
    names are not shuffled.
    """
    untouched, touched = split_by_hash(housing, ["UniqueID"], changes.select(key_hash(["UniqueID"])))
    incoming = latest_per_key(changes, ["UniqueID"], [F.col(c).desc() for c in order]).select(
        "UniqueID", F.col("op").alias("__op"), *[F.col(c).alias(f"__new_{c}") for c in SALE_COLUMNS]
    )
    joined = touched.join(incoming, "UniqueID", "full_outer")
    changed = F.col("__op").isin("insert", "update")
    new = {c: F.col(f"__new_{c}") for c in SALE_COLUMNS}
    kept = F.col("__op").isNull() | changed
    return untouched.unionByName(update_columns(joined.where(kept), new, where=changed).select(*housing.columns))


def apply_sources(housing: DataFrame, typed: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid feed records into the sale table, then apply the change log, in one join.

    Gives what :func:`merge_records` with the winning records and then
    :func:`apply_changes` give. A record acts as a change that any logged change
    of the same sale overrules, so the sale table is moved once, not twice.
    """
    names = ["UniqueID", "op", "changed_at", "change_id", *SALE_COLUMNS]
    fed = typed.withColumns({"op": F.lit("insert"), "changed_at": F.col("ingested_at"), "change_id": F.col("record_id")})
    events = fed.select(F.lit(0).alias("__logged"), *names).unionByName(changes.select(F.lit(1).alias("__logged"), *names))
    return apply_changes(housing, events, order=("__logged", "changed_at", "change_id"))


def orphans(housing: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes naming an id that is neither in the sale table nor
    inserted by an earlier change, ordered by (``changed_at``, ``change_id``)."""
    first_insert = (
        changes.where(F.col("op") == "insert")
        .groupBy("UniqueID")
        .agg(F.min(F.struct("changed_at", "change_id")).alias("__first_insert"))
    )
    known = housing.select("UniqueID")
    candidates = changes.where(F.col("op").isin("update", "delete"))
    return (
        candidates.join(known, "UniqueID", "left_anti")
        .join(first_insert, "UniqueID", "left")
        .where(
            F.col("__first_insert").isNull()
            | (F.col("__first_insert") >= F.struct("changed_at", "change_id"))
        )
        .select(*changes.columns)
    )


# --------------------------------------------------------------------- jobs


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_feed")


def latest_feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(feed(spark, folder))


def ingest_sale_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid feed records; the quarantine is written beside them."""
    typed, _ = ingest_feed(feed(spark, folder), fresh_path(spark, "feed_ingest"))
    return typed


def quarantine_sale_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed records with reasons; the typed records are written beside them."""
    _, quarantine = ingest_feed(feed(spark, folder), fresh_path(spark, "feed_ingest"))
    return quarantine


def parse_text_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return (
        feed(spark, folder)
        .select("record_id", "ingested_at", "SaleDate")
        .dropDuplicates(["record_id", "ingested_at"])
        .withColumn("sale_date", parse_text_date("SaleDate"))
    )


def parse_text_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    return (
        feed(spark, folder)
        .select("record_id", "ingested_at", "SalePrice")
        .dropDuplicates(["record_id", "ingested_at"])
        .withColumn("sale_price", parse_text_price("SalePrice"))
    )


def feed_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    validated = validate(latest_versions(feed(spark, folder)))
    invalid = (F.size("reasons") > 0).cast("long")
    return (
        validated.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(invalid).alias("invalid"))
        .withColumn("invalid_share", F.col("invalid") / F.col("records"))
    )


def exact_feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return (
        feed(spark, folder)
        .groupBy("record_id", "ingested_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def merge_feed_into_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's valid records into the sale table; store the result."""
    typed = typed_records(validate(latest_versions(feed(spark, folder))))
    merged = merge_records(read_table(spark, folder, "housing"), winning_records(typed))
    return write_snapshot(merged, fresh_path(spark, "housing_merged"))


def upsert_housing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log to the sale table; store the result."""
    updated = apply_changes(
        read_table(spark, folder, "housing"), read_table(spark, folder, "housing_changes")
    )
    return write_snapshot(updated, fresh_path(spark, "housing_changed"))


def orphan_changes(spark: SparkSession, folder: str) -> DataFrame:
    return orphans(read_table(spark, folder, "housing"), read_table(spark, folder, "housing_changes"))




def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text column over every record's latest version.

    One row per feed text column: ``records`` (latest versions), ``nulls``,
    ``blanks`` (empty or only spaces) and ``invalid`` (present but failing
    its check; only the four validated columns can be invalid). All counts
    come from one aggregation pass.
    """
    latest = latest_versions(feed(spark, folder))
    checks = {
        "UniqueID": parse_text_id("UniqueID"),
        "SaleDate": parse_text_timestamp("SaleDate"),
        "SalePrice": parse_text_price("SalePrice"),
    }
    sums = []
    for i, c in enumerate(FEED_TEXT_COLUMNS):
        blank = F.col(c).isNotNull() & (F.trim(F.col(c)) == F.lit(""))
        bad = F.lit(False)
        if c in checks:
            bad = F.col(c).isNotNull() & ~blank & checks[c].isNull()
        sums += [
            F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}"),
            F.sum(blank.cast("long")).alias(f"b{i}"),
            F.sum(bad.cast("long")).alias(f"x{i}"),
        ]
    totals = latest.agg(F.count(F.lit(1)).alias("records"), *sums)
    stack = ", ".join(
        f"'{c}', coalesce(n{i}, 0L), coalesce(b{i}, 0L), coalesce(x{i}, 0L)"
        for i, c in enumerate(FEED_TEXT_COLUMNS)
    )
    return totals.selectExpr(
        f"stack({len(FEED_TEXT_COLUMNS)}, {stack}) as (column_name, nulls, blanks, invalid)", "records"
    ).select("column_name", "records", "nulls", "blanks", "invalid")
