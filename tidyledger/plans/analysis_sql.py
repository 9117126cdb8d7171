"""Reference SQL (DuckDB dialect) for the exact jobs in :mod:`tidyledger.plans.analysis`."""

def _norm(c: str) -> str:
    return f"regexp_replace(upper(trim({c}, ' ')), ' {{2,}}', ' ', 'g')"


def _components(keys: str, nodes: str, node_type: str) -> str:
    """Components by reachability over each key's star (key members linked
    to the key's smallest member); a recursive statement, not the Spark
    algorithm."""
    return f"""
WITH RECURSIVE keys AS ({keys}),
hub AS (SELECT k, min(id) AS h FROM keys GROUP BY k),
edges AS (
  SELECT DISTINCT keys.id AS a, hub.h AS b FROM keys JOIN hub USING (k) WHERE keys.id <> hub.h
  UNION SELECT DISTINCT hub.h, keys.id FROM keys JOIN hub USING (k) WHERE keys.id <> hub.h
),
reach(src, dst) AS (
  SELECT DISTINCT id, id FROM ({nodes})
  UNION
  SELECT r.src, e.b FROM reach AS r JOIN edges AS e ON r.dst = e.a
)
SELECT CAST(src AS {node_type}) AS src, min(dst) AS comp, count(*) AS size FROM reach GROUP BY src"""


ANALYSIS_QUERIES_SQL = {
}

_ROW_KEYS = f"""SELECT UniqueID AS id, 'p:' || ParcelID AS k FROM housing WHERE ParcelID IS NOT NULL
  UNION ALL SELECT UniqueID, 'a:' || {_norm('PropertyAddress')} FROM housing WHERE PropertyAddress IS NOT NULL"""

_PARCEL_KEYS = f"""SELECT ParcelID AS id, 'n:' || {_norm('OwnerName')} AS k FROM housing
  WHERE ParcelID IS NOT NULL AND OwnerName IS NOT NULL
  UNION ALL SELECT ParcelID, 'a:' || {_norm('OwnerAddress')} FROM housing
  WHERE ParcelID IS NOT NULL AND OwnerAddress IS NOT NULL"""
