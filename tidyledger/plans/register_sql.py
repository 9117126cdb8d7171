"""Reference SQL (DuckDB dialect) for the jobs on the register as a whole, on
parcels and on prices, where SQL can state what they return."""

from __future__ import annotations

from tidyledger.plans.cleaning import OWNER_PARTS
from tidyledger.plans.feed_sql import FEED_QUERIES_SQL, TYPED
from tidyledger.plans.housing_sql import HOUSING_QUERIES_SQL, LOOSE_KEYS, TRUNCATED, backfill, clean_sql
from tidyledger.plans.register import PARCEL_FACTS
from tidyledger.sources.tables import HOUSING_SCHEMA, SALE_COLUMNS


def _over(source: str, statement: str) -> str:
    """``statement`` with the rows of ``source`` in place of the sale table."""
    return statement.replace("FROM housing AS h", f"FROM ({source}) AS h")


_CHANGED = _over(FEED_QUERIES_SQL["merge_feed_into_housing"], FEED_QUERIES_SQL["upsert_housing_changes"])
REBUILT = clean_sql(f"({_over(_CHANGED, HOUSING_QUERIES_SQL['recode_with_value_map'])})")

CLEAN_COLUMNS = [f.name for f in HOUSING_SCHEMA if f.name not in ("PropertyAddress", "TaxDistrict", "OwnerAddress", "SaleDate")]
CLEAN_COLUMNS += ["SaleDates", "PropertyAuxCity", "PropertyAuxAddress", "OwnerAuxCity", "OwnerAuxAddress", "OwnerAuxState"]
_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in CLEAN_COLUMNS[1:])

_VALUES = ", ".join(SALE_COLUMNS)
_LATEST_FACTS = ", ".join(
    f"""(SELECT s.{c} FROM housing AS s WHERE s.ParcelID = p.ParcelID AND s.{c} IS NOT NULL
  ORDER BY s.SaleDate DESC NULLS LAST, s.UniqueID DESC LIMIT 1) AS {c}"""
    for c in PARCEL_FACTS
)

_VERSIONS = f"""
  SELECT UniqueID, CAST(NULL AS TIMESTAMP) AS valid_from,
    (SELECT min(c.changed_at) FROM housing_changes AS c WHERE c.UniqueID = h.UniqueID) AS valid_to, {_VALUES}
  FROM housing AS h
  UNION ALL
  SELECT UniqueID, changed_at,
    (SELECT min(l.changed_at) FROM housing_changes AS l WHERE l.UniqueID = c.UniqueID AND l.changed_at > c.changed_at), {_VALUES}
  FROM housing_changes AS c
  WHERE op <> 'delete' AND NOT EXISTS (
    SELECT 1 FROM housing_changes AS o
    WHERE o.UniqueID = c.UniqueID AND o.changed_at = c.changed_at AND o.change_id > c.change_id)"""


def _released(year: int) -> str:
    """Monthly counts of one release; empty where no change calls for it."""
    at = f"TIMESTAMP '{year}-01-01'"
    held = f"""(SELECT * FROM ({_VERSIONS}) WHERE (valid_from IS NULL OR valid_from < {at})
  AND (valid_to IS NULL OR valid_to >= {at}) AND (SaleDate IS NULL OR SaleDate < {at}))"""
    return f"""SELECT DATE '{year}-01-01' AS release, CAST(date_trunc('month', SaleDates) AS DATE) AS month, count(*) AS sales,
  sum(SalePrice) AS total_price
FROM ({clean_sql(held)})
WHERE {year} BETWEEN (SELECT year(min(changed_at)) + 1 FROM housing_changes) AND (SELECT year(max(changed_at)) + 1 FROM housing_changes)
GROUP BY 2"""


_KEYS = "ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference"
_DATED = f"(SELECT * REPLACE ({TRUNCATED} AS SaleDate) FROM housing)"


def _grouped(source: str, keys: str) -> str:
    return f"SELECT UniqueID, min(UniqueID) OVER (PARTITION BY {keys}) AS kept FROM {source}"


_RULES = {
    "raw": _grouped("housing", _KEYS),
    "cleaned": _grouped(f"(SELECT * REPLACE ({backfill('t')} AS PropertyAddress) FROM t)", _KEYS),
    "loose": _grouped(f"(SELECT * REPLACE ({backfill('t', loose=True)} AS PropertyAddress) FROM t)", LOOSE_KEYS),
}
_ACCURACY = f"""WITH t AS {_DATED},
v AS (
  SELECT least(left_id, right_id) AS a, greatest(left_id, right_id) AS b, min(verdict) AS verdict
  FROM (SELECT * FROM dup_reviews UNION ALL SELECT * FROM lookalike_reviews)
  WHERE verdict IN ('same', 'different') AND left_id <> right_id
  GROUP BY 1, 2 HAVING min(verdict) = max(verdict)
)
""" + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, w.verdict, count(x.kept) AS pairs, count(*) FILTER (WHERE x.kept = y.kept) AS joined,
  CASE WHEN count(x.kept) > 0 THEN count(*) FILTER (WHERE x.kept = y.kept) / count(x.kept) END AS share
FROM (SELECT 'same' AS verdict UNION ALL SELECT 'different') AS w
LEFT JOIN (v JOIN ({groups}) AS x ON x.UniqueID = a JOIN ({groups}) AS y ON y.UniqueID = b) ON v.verdict = w.verdict GROUP BY w.verdict"""
    for rule, groups in _RULES.items()
)

_DAY = "CAST({}.SaleDate AS DATE)"
_FILLED = ", ".join(
    f"""coalesce(h.{f.name}, (SELECT s.{f.name} FROM housing AS s WHERE s.ParcelID = h.ParcelID AND s.{f.name} IS NOT NULL
  ORDER BY coalesce({_DAY.format('s')} > coalesce({_DAY.format('h')}, DATE '0001-01-01'), FALSE),
    CASE WHEN coalesce({_DAY.format('s')} > coalesce({_DAY.format('h')}, DATE '0001-01-01'), FALSE) THEN {_DAY.format('s')} END,
    {_DAY.format('s')} DESC NULLS LAST, s.UniqueID DESC LIMIT 1)) AS {f.name}"""
    if f.name in PARCEL_FACTS
    else f"h.{f.name}"
    for f in HOUSING_SCHEMA
)

_FAILED = {
    "PropertyAuxAddress": "Filled IS NOT NULL AND PropertyAuxAddress IS NULL",
    **{part: f"OwnerAddress IS NOT NULL AND {part} IS NULL" for part in OWNER_PARTS},
    "SoldAsVacant": "SoldAsVacant NOT IN ('Yes', 'No')",
}
_PROFILE = f"""WITH c AS ({clean_sql('housing')}),
h AS (SELECT UniqueID, OwnerAddress, coalesce(PropertyAddress, (
  SELECT min(d.PropertyAddress) FROM housing AS d WHERE d.ParcelID = h.ParcelID)) AS Filled FROM housing AS h),
w AS (SELECT c.*, h.OwnerAddress, h.Filled FROM c JOIN h USING (UniqueID))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_FAILED.get(c, 'FALSE')}) AS failed FROM w"
    for c in CLEAN_COLUMNS
)

REGISTER_QUERIES_SQL = {
    "rebuild_clean_register": REBUILT,
    "clean_register_delta": f"""
WITH o AS ({clean_sql('housing')}), n AS ({REBUILT}),
d AS (
  SELECT coalesce(o.UniqueID, n.UniqueID) AS UniqueID, o.UniqueID IS NULL AS is_new, n.UniqueID IS NULL AS is_gone,
    list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS columns
  FROM o FULL OUTER JOIN n ON o.UniqueID = n.UniqueID
)
SELECT UniqueID, CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN NOT is_new AND NOT is_gone THEN columns END AS changed_columns
FROM d WHERE is_new OR is_gone OR len(columns) > 0""",
    "housing_version_history": f"""
WITH c AS (
  SELECT * FROM housing_changes AS c WHERE NOT EXISTS (
    SELECT 1 FROM housing_changes AS o
    WHERE o.UniqueID = c.UniqueID AND o.changed_at = c.changed_at AND o.change_id > c.change_id)
)
SELECT UniqueID, CAST(NULL AS TIMESTAMP) AS valid_from,
  (SELECT min(c.changed_at) FROM c WHERE c.UniqueID = h.UniqueID) AS valid_to, {_VALUES}
FROM housing AS h
UNION ALL
SELECT UniqueID, changed_at, (SELECT min(l.changed_at) FROM c AS l WHERE l.UniqueID = c.UniqueID AND l.changed_at > c.changed_at), {_VALUES}
FROM c WHERE op <> 'delete'""",
    "parcel_master_record": f"SELECT ParcelID, {_LATEST_FACTS} FROM (SELECT DISTINCT ParcelID FROM housing WHERE ParcelID IS NOT NULL) AS p",
    "monthly_counts_by_release": " UNION ALL ".join(_released(year) for year in range(2013, 2023)),
    "duplicate_rule_accuracy": _ACCURACY,
    "fill_parcel_facts_by_date": f"SELECT {_FILLED} FROM housing AS h",
    "clean_snapshot_profile": _PROFILE,
    "match_feed_to_parcels": f"""
WITH {TYPED}, c AS ({clean_sql('housing')}),
m AS (
  SELECT t.*, (SELECT count(*) FROM c WHERE c.ParcelID = t.ParcelID) AS parcel_sales,
    (SELECT c.UniqueID FROM c WHERE c.ParcelID = t.ParcelID AND c.UniqueID <> t.UniqueID AND c.SaleDates < CAST(t.SaleDate AS DATE)
     ORDER BY c.SaleDates DESC, c.UniqueID DESC LIMIT 1) AS previous_id
  FROM typed AS t
)
SELECT record_id, m.UniqueID, m.ParcelID, m.SalePrice, parcel_sales, previous_id, c.SaleDates AS previous_date,
  c.SalePrice AS previous_price, CASE WHEN c.SalePrice <> 0 THEN m.SalePrice / c.SalePrice END AS price_ratio
FROM m LEFT JOIN c ON c.UniqueID = previous_id""",
    "assessment_ratio_study": f"""
WITH s AS (
  SELECT CAST(year(SaleDates) AS INTEGER) AS sale_year, LandUse, SalePrice, TotalValue, TotalValue / SalePrice AS ratio
  FROM ({HOUSING_QUERIES_SQL["clean_with_value_map"]})
  WHERE SalePrice >= 1000 AND isfinite(SalePrice) AND TotalValue > 0 AND isfinite(TotalValue)
),
m AS (SELECT *, median(ratio) OVER (PARTITION BY sale_year, LandUse) AS middle FROM s)
SELECT sale_year, LandUse, count(*) AS sales, any_value(middle) AS median_ratio,
  100 * avg(abs(ratio - middle)) / any_value(middle) AS cod, avg(ratio) / (sum(TotalValue) / sum(SalePrice)) AS prd
FROM m GROUP BY sale_year, LandUse""",
}
