"""Declared schemas of the sale tables and the readers that use them.

The stored column names are checked first and then brought to the declared
schema, so a misspelt or missing column fails instead of reading as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business columns shared by the sale table, the change log and the feed.
SALE_COLUMNS = [
    "ParcelID",
    "PropertyAddress",
    "SaleDate",
    "SalePrice",
    "LegalReference",
    "SoldAsVacant",
    "OwnerAddress",
    "TaxDistrict",
]

# The five columns that identify one sale; equal values mean a duplicate.
DUPLICATE_KEYS = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]

HOUSING_SCHEMA = T.StructType(
    [
        T.StructField("UniqueID", T.LongType()),
        T.StructField("ParcelID", T.StringType()),
        T.StructField("LandUse", T.StringType()),
        T.StructField("PropertyAddress", T.StringType()),
        T.StructField("SaleDate", T.TimestampNTZType()),
        T.StructField("SalePrice", T.DoubleType()),
        T.StructField("LegalReference", T.StringType()),
        T.StructField("SoldAsVacant", T.StringType()),
        T.StructField("OwnerName", T.StringType()),
        T.StructField("OwnerAddress", T.StringType()),
        T.StructField("Acreage", T.DoubleType()),
        T.StructField("TaxDistrict", T.StringType()),
        T.StructField("LandValue", T.DoubleType()),
        T.StructField("BuildingValue", T.DoubleType()),
        T.StructField("TotalValue", T.DoubleType()),
        T.StructField("YearBuilt", T.IntegerType()),
        T.StructField("Bedrooms", T.IntegerType()),
        T.StructField("FullBath", T.IntegerType()),
        T.StructField("HalfBath", T.IntegerType()),
    ]
)

# The feed arrives as text: every business column is read as a string and
# validated before any cast.
SALE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("UniqueID", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in SALE_COLUMNS]
)

HOUSING_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("UniqueID", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
    + [HOUSING_SCHEMA[name] for name in SALE_COLUMNS]
)

DUP_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)

VALUE_MAP_SCHEMA = T.StructType(
    [
        T.StructField("map_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("clean_value", T.StringType()),
    ]
)

SCHEMAS = {
    "housing": HOUSING_SCHEMA,
    "sale_feed": SALE_FEED_SCHEMA,
    "housing_changes": HOUSING_CHANGES_SCHEMA,
    "dup_reviews": DUP_REVIEWS_SCHEMA,
    "lookalike_reviews": DUP_REVIEWS_SCHEMA,
    "value_map": VALUE_MAP_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove leading and trailing blanks from every column name.

    Raises ``ValueError`` when two names become equal, since either choice
    would silently hide a column.
    """
    stripped = [name.strip() for name in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, stripped):
        if name in seen:
            raise ValueError(
                f"column names {seen[name]!r} and {original!r} collide once blanks are stripped"
            )
        seen[name] = original
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def scan_table(
    spark: SparkSession,
    *,
    table: str | None = None,
    path: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a whole table by catalog name or Parquet path, with checked names.

    Give exactly one of ``table`` (``catalog.db.table`` or a view name) or
    ``path``. Column names lose surrounding blanks; a collision raises. With
    ``schema`` the result has its columns and types, and a column that the
    stored table lacks raises.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table= or path=")
    if table is not None:
        df = spark.table(table)
    else:
        df = spark.read.parquet(path)
    df = strip_column_names(df)
    if schema is None:
        return df
    missing = [field.name for field in schema if field.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` by its declared schema."""
    return scan_table(spark, path=table_path(folder, name), schema=SCHEMAS[name])
