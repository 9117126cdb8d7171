"""Exact-size stratified random samples.

Each row gets a seeded hash of its id as a random key, so a rerun with the
same seed draws the same rows and a lost task recomputes the same keys.
Within a stratum the rows with the smallest keys are drawn. To find each
stratum's cut without sorting a whole (possibly huge) stratum in one task,
keys are first counted in 65,536 buckets per stratum; only rows in the one
bucket holding the cut are ranked individually. The table of cuts has one
row per stratum and is broadcast when that count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_BITS = 62
_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows from each stratum of ``n`` rows,
    drawn uniformly without replacement; NULL is a stratum of its own.

    ``id_col`` must be unique. Returns the drawn rows unchanged.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    key = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << _BITS))
    keyed = df.withColumns(
        {"__key": key, "__bucket": F.shiftright(key, _BITS - _BUCKET_BITS)}
    )
    counts = keyed.groupBy(stratum, "__bucket").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(stratum).orderBy("__bucket")
    cum = counts.withColumns(
        {
            "__upto": F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "__n": F.sum("__c").over(Window.partitionBy(stratum)),
        }
    )
    want = F.ceil(F.col("__n") * F.lit(fraction))
    cut = cum.where((F.col("__upto") - F.col("__c") < want) & (F.col("__upto") >= want)).select(
        F.col(stratum).alias("__s"),
        F.col("__bucket").alias("__cut"),
        (want - (F.col("__upto") - F.col("__c"))).alias("__need"),
    )
    joined = keyed.join(cut, keyed[stratum].eqNullSafe(cut["__s"]))
    below = joined.where(F.col("__bucket") < F.col("__cut"))
    edge = joined.where(F.col("__bucket") == F.col("__cut"))
    rank = F.row_number().over(Window.partitionBy("__s").orderBy("__key", id_col))
    edge = edge.withColumn("__r", rank).where(F.col("__r") <= F.col("__need")).drop("__r")
    return below.unionByName(edge).select(*df.columns)
