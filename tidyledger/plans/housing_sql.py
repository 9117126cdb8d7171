"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tidyledger.plans.housing`.

Each statement restates what a job returns in plain SQL over views named
after the tables (``housing``, ``value_map``). Tests run them in DuckDB and
compare with the Spark jobs. Where practical the SQL is formulated
differently from the Spark plan (correlated subqueries for the address
fill, group minima for duplicate removal) so that both cannot share a
mistake.
"""

from __future__ import annotations

from tidyledger.sources.tables import HOUSING_SCHEMA

KEYS = "ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference"

TRUNCATED = "CAST(CAST(SaleDate AS DATE) AS TIMESTAMP)"

ADDRESS = "CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substring(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) END"
CITY = "substring(PropertyAddress, strpos(PropertyAddress, ',') + 1, length(rtrim(PropertyAddress, ' ')))"
PARTS = "string_split(replace(OwnerAddress, ',', '.'), '.')"


def _part(n: int, parts: str = PARTS, trim: bool = False) -> str:
    piece = f"{parts}[-{n}]"
    if trim:
        piece = f"trim({piece}, ' ')"
    return f"CASE WHEN len({parts}) <= 4 THEN nullif({piece}, '') END"


RECODE = "CASE WHEN SoldAsVacant = 'Y' THEN 'Yes' WHEN SoldAsVacant = 'N' THEN 'No' ELSE SoldAsVacant END"


def _loose(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


LOOSE_RECODE = f"""CASE WHEN {_loose('SoldAsVacant')} = 'y' THEN 'Yes' WHEN {_loose('SoldAsVacant')} = 'n' THEN 'No'
  ELSE SoldAsVacant END"""
LOOSE_KEYS = f"{_loose('ParcelID')}, {_loose('PropertyAddress')}, SalePrice, SaleDate, {_loose('LegalReference')}"


def backfill(rel: str, loose: bool = False) -> str:
    donor, own = (_loose("d.ParcelID"), _loose(f"{rel}.ParcelID")) if loose else ("d.ParcelID", f"{rel}.ParcelID")
    return (
        f"coalesce({rel}.PropertyAddress, (SELECT min(d.PropertyAddress) FROM {rel} AS d "
        f"WHERE {donor} = {own} AND d.PropertyAddress IS NOT NULL))"
    )


def clean_sql(source: str, loose: bool = False) -> str:
    """The whole cleaning job over ``source`` (a table name or subquery)."""
    return f"""
WITH raw AS (SELECT * FROM {source}),
t AS (
  SELECT * REPLACE ({TRUNCATED} AS SaleDate), CAST(SaleDate AS DATE) AS SaleDates FROM raw
),
b AS (SELECT * REPLACE ({backfill('t', loose)} AS PropertyAddress) FROM t),
s AS (
  SELECT * REPLACE ({LOOSE_RECODE if loose else RECODE} AS SoldAsVacant),
    {CITY} AS PropertyAuxCity,
    {ADDRESS} AS PropertyAuxAddress,
    {_part(2)} AS OwnerAuxCity,
    {_part(3)} AS OwnerAuxAddress,
    {_part(1)} AS OwnerAuxState
  FROM b
)
SELECT * EXCLUDE (PropertyAddress, TaxDistrict, OwnerAddress, SaleDate)
FROM s
WHERE UniqueID IN (SELECT min(UniqueID) FROM s GROUP BY {LOOSE_KEYS if loose else KEYS})
"""


def _truncated_backfilled() -> str:
    return f"""t AS (SELECT * REPLACE ({TRUNCATED} AS SaleDate) FROM housing),
tb AS (SELECT * REPLACE ({backfill('t')} AS PropertyAddress) FROM t)"""


_STRING_COLUMNS = [f.name for f in HOUSING_SCHEMA.fields if f.dataType.typeName() == "string"]

_VALUE_MAP_RECODE = ", ".join(
    f"coalesce((SELECT m.clean_value FROM value_map AS m WHERE m.column_name = '{c}' "
    f"AND m.raw_value = h.{c}), h.{c}) AS {c}"
    for c in _STRING_COLUMNS
)

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    f"count(*) AS rows FROM housing"
    for f in HOUSING_SCHEMA.fields
)

HOUSING_QUERIES_SQL = {
    "clean_property_sales": clean_sql("housing"),
    "collation_clean_property_sales": clean_sql("housing", loose=True),
    "write_clean_snapshot": clean_sql("housing"),
    "write_clean_by_year": clean_sql("housing"),
    "scan_housing": "SELECT * FROM housing",
    "list_duplicate_sales": f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY UniqueID) AS row_num FROM housing
) WHERE row_num > 1 ORDER BY PropertyAddress NULLS FIRST""",
    "number_duplicate_groups": f"""
SELECT h.*, (SELECT count(*) FROM housing AS o
  WHERE o.ParcelID IS NOT DISTINCT FROM h.ParcelID
    AND o.PropertyAddress IS NOT DISTINCT FROM h.PropertyAddress
    AND o.SalePrice IS NOT DISTINCT FROM h.SalePrice
    AND o.SaleDate IS NOT DISTINCT FROM h.SaleDate
    AND o.LegalReference IS NOT DISTINCT FROM h.LegalReference
    AND o.UniqueID <= h.UniqueID) AS row_num
FROM housing AS h""",
    "remove_duplicate_sales": f"SELECT * FROM housing WHERE UniqueID IN (SELECT min(UniqueID) FROM housing GROUP BY {KEYS})",
    "backfill_property_address": f"SELECT * REPLACE ({backfill('housing')} AS PropertyAddress) FROM housing",
    "recode_sold_as_vacant": f"SELECT * REPLACE ({RECODE} AS SoldAsVacant) FROM housing",
    "normalize_sale_dates": f"SELECT * REPLACE ({TRUNCATED} AS SaleDate), CAST(SaleDate AS DATE) AS SaleDates FROM housing",
    "split_property_address": f"SELECT *, {ADDRESS} AS PropertyAuxAddress, {CITY} AS PropertyAuxCity FROM housing",
    "split_owner_address": f"SELECT *, {_part(2)} AS OwnerAuxCity, {_part(3)} AS OwnerAuxAddress, {_part(1)} AS OwnerAuxState FROM housing",
    "drop_unused_columns": "SELECT * EXCLUDE (PropertyAddress, TaxDistrict, OwnerAddress, SaleDate) FROM housing",
    "missing_property_addresses": "SELECT * FROM housing WHERE PropertyAddress IS NULL",
    "address_donor_counts": """
SELECT ParcelID, PropertyAddress, missing, count(*) AS donors
FROM housing JOIN (
  SELECT ParcelID, count(*) AS missing FROM housing WHERE PropertyAddress IS NULL GROUP BY ParcelID
) USING (ParcelID)
WHERE PropertyAddress IS NOT NULL
GROUP BY ParcelID, PropertyAddress, missing""",
    "sold_as_vacant_counts": "SELECT SoldAsVacant, count(SoldAsVacant) AS n FROM housing GROUP BY SoldAsVacant ORDER BY n",
    "land_use_value_counts": "SELECT LandUse, count(LandUse) AS n FROM housing GROUP BY LandUse ORDER BY n",
    "sold_as_vacant_recode_preview": f"SELECT UniqueID, SoldAsVacant, {RECODE} AS recoded FROM housing",
    "sale_date_preview": "SELECT UniqueID, SaleDate, CAST(SaleDate AS DATE) AS SaleDates FROM housing",
    "property_address_split_preview": f"SELECT UniqueID, PropertyAddress, {ADDRESS} AS Address, {CITY} AS City FROM housing",
    "owner_address_split_preview": f"SELECT UniqueID, OwnerAddress, {_part(3)} AS OwnerAuxAddress, {_part(2)} AS OwnerAuxCity, {_part(1)} AS OwnerAuxState FROM housing",
    "recode_with_value_map": f"SELECT * REPLACE ({_VALUE_MAP_RECODE}) FROM housing AS h",
    "duplicate_counts_by_stage": f"""
WITH {_truncated_backfilled()}
SELECT 'raw' AS stage, (SELECT count(*) FROM housing) - (SELECT count(*) FROM (SELECT DISTINCT {KEYS} FROM housing)) AS duplicates
UNION ALL
SELECT 'truncated', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT {KEYS} FROM t))
UNION ALL
SELECT 'truncated_backfilled', (SELECT count(*) FROM tb) - (SELECT count(*) FROM (SELECT DISTINCT {KEYS} FROM tb))""",
    "removed_sale_lineage": f"""
WITH {_truncated_backfilled()},
g AS (SELECT {KEYS}, min(UniqueID) AS kept_id FROM tb GROUP BY ALL)
SELECT tb.UniqueID, g.kept_id FROM tb JOIN g
  ON tb.ParcelID IS NOT DISTINCT FROM g.ParcelID
 AND tb.PropertyAddress IS NOT DISTINCT FROM g.PropertyAddress
 AND tb.SalePrice IS NOT DISTINCT FROM g.SalePrice
 AND tb.SaleDate IS NOT DISTINCT FROM g.SaleDate
 AND tb.LegalReference IS NOT DISTINCT FROM g.LegalReference
WHERE tb.UniqueID <> g.kept_id""",
    "duplicate_group_sizes": f"SELECT {KEYS}, count(*) AS rows, min(UniqueID) AS keep_id FROM housing GROUP BY ALL HAVING count(*) >= 2",
    "conflicting_address_donors": """
SELECT a.UniqueID, a.ParcelID, count(DISTINCT b.PropertyAddress) AS candidates, min(b.PropertyAddress) AS chosen
FROM housing AS a JOIN housing AS b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL AND b.PropertyAddress IS NOT NULL
GROUP BY a.UniqueID, a.ParcelID
HAVING count(DISTINCT b.PropertyAddress) >= 2""",
    "unfilled_after_backfill": f"""
SELECT UniqueID, ParcelID, CASE WHEN ParcelID IS NULL THEN 'no_parcel' ELSE 'no_donor' END AS reason
FROM housing WHERE {backfill('housing')} IS NULL""",
    "addresses_without_comma": "SELECT UniqueID, PropertyAddress FROM housing WHERE PropertyAddress IS NOT NULL AND strpos(PropertyAddress, ',') = 0",
    "owner_address_part_counts": f"SELECT CAST(len({PARTS}) AS INTEGER) AS parts, count(*) AS n FROM housing GROUP BY 1",
    "column_null_counts": _NULL_COUNTS,
    "total_value_mismatches": """
SELECT UniqueID, LandValue, BuildingValue, TotalValue, TotalValue - (LandValue + BuildingValue) AS diff
FROM housing WHERE TotalValue <> LandValue + BuildingValue""",
    "collation_remove_duplicates": f"""
SELECT * FROM housing WHERE UniqueID IN (
  SELECT min(UniqueID) FROM housing
  GROUP BY {LOOSE_KEYS})""",
    "collation_recode_sold_as_vacant": f"""
SELECT UniqueID, {LOOSE_RECODE} AS SoldAsVacant FROM housing""",
    "collation_value_counts": f"""
SELECT min(SoldAsVacant) AS SoldAsVacant, count(SoldAsVacant) AS n FROM housing
GROUP BY {_loose('SoldAsVacant')} ORDER BY n""",
    "trimmed_address_split": f"""
SELECT UniqueID, trim({ADDRESS}, ' ') AS PropertyAuxAddress, trim({CITY}, ' ') AS PropertyAuxCity,
  {_part(3, trim=True)} AS OwnerAuxAddress, {_part(2, trim=True)} AS OwnerAuxCity, {_part(1, trim=True)} AS OwnerAuxState
FROM housing""",
    "property_city_counts": f"""
WITH b AS (SELECT {backfill('housing')} AS PropertyAddress FROM housing)
SELECT trim({CITY}, ' ') AS city, count(*) AS n FROM b GROUP BY 1""",
    "owner_state_counts": f"SELECT {_part(1, trim=True)} AS state, count(*) AS n FROM housing GROUP BY 1",
    "top_parcels_by_sales": """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ParcelID) AS INTEGER) AS rank, ParcelID, n FROM (
  SELECT ParcelID, count(*) AS n FROM housing WHERE ParcelID IS NOT NULL GROUP BY ParcelID
  ORDER BY n DESC, ParcelID LIMIT 20)""",
    "latest_sale_per_parcel": """
SELECT * FROM housing AS h WHERE ParcelID IS NOT NULL AND UniqueID = (
  SELECT o.UniqueID FROM housing AS o WHERE o.ParcelID = h.ParcelID
  ORDER BY o.SaleDate DESC NULLS LAST, o.UniqueID DESC LIMIT 1)""",
    "parcel_sale_sequence": """
SELECT UniqueID, ParcelID, SaleDate,
  row_number() OVER (PARTITION BY ParcelID ORDER BY SaleDate ASC NULLS LAST, UniqueID) AS sale_seq,
  count(*) OVER (PARTITION BY ParcelID) AS sales_in_parcel
FROM housing WHERE ParcelID IS NOT NULL""",
    "multi_parcel_deeds": """
SELECT LegalReference, count(DISTINCT ParcelID) AS parcels, count(*) AS rows FROM housing
WHERE LegalReference IS NOT NULL AND ParcelID IS NOT NULL
GROUP BY LegalReference HAVING count(DISTINCT ParcelID) >= 2""",
    "monthly_sale_counts": f"""
SELECT CAST(date_trunc('month', SaleDates) AS DATE) AS month, count(*) AS sales, sum(SalePrice) AS total_price
FROM ({clean_sql('housing')}) GROUP BY 1""",
    "owner_holdings": """
SELECT regexp_replace(upper(trim(OwnerName, ' ')), ' {2,}', ' ', 'g') AS owner,
  count(DISTINCT ParcelID) AS parcels, count(*) AS sales
FROM housing WHERE OwnerName IS NOT NULL AND ParcelID IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT ParcelID) >= 2""",
}

HOUSING_QUERIES_SQL["clean_with_value_map"] = clean_sql(
    f"(SELECT * REPLACE ({_VALUE_MAP_RECODE}) FROM housing AS h)"
)

HOUSING_QUERIES_SQL["parcel_price_history"] = f"""
WITH c AS ({clean_sql('housing')}),
s AS (
  SELECT ParcelID, UniqueID, SaleDates, SalePrice,
    lag(UniqueID) OVER w AS prev_UniqueID, lag(SaleDates) OVER w AS prev_SaleDates,
    lag(SalePrice) OVER w AS prev_SalePrice
  FROM c WHERE ParcelID IS NOT NULL
  WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDates ASC NULLS LAST, UniqueID)
)
SELECT ParcelID, UniqueID, prev_UniqueID, SaleDates, prev_SaleDates,
  CAST(SaleDates - prev_SaleDates AS INTEGER) AS days_between,
  SalePrice, prev_SalePrice, SalePrice - prev_SalePrice AS price_change
FROM s WHERE prev_UniqueID IS NOT NULL"""
