"""Shared steps of the operators that compare rows within groups.

A group may hold a large share of all rows. Its rows are dealt into blocks of
bounded size, and tasks compare two blocks at a time, so no task ever holds a
whole group and every two rows of a group meet exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.graph import connected_components
from tidyledger.session import fresh_path


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    ``options`` are those of Spark's Parquet writer.

    Cuts the lineage: a lost executor costs one read, not the work before it.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compare_in_blocks(
    rows: DataFrame,
    size: int,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``compare(left, right)`` so that every two rows of a group meet once.

    ``rows`` has ``key``, the group (long), and ``node``, the row's id in it
    (long, no repeats). ``left`` and ``right`` are blocks of about ``size`` rows
    of one group, and the same object where a block is compared with itself.
    Groups of one row are left out. Small groups travel together, about
    ``size`` rows at a time, since a call for each would cost more than its
    comparisons.
    """
    together = max(1, rows.count() // size)
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / size).cast("int")
    dealt = (
        rows.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn(
            "unit",
            F.when(blocks == 1, F.pmod(F.xxhash64("key"), F.lit(together))).otherwise(F.xxhash64("key", "low", "high")),
        )
        .drop("group_rows", "other")
    )

    def meet(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.sort_values(["key", "low", "high", "block"], ignore_index=True)
        pair = unit[["key", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]).any(axis=1)])
        found = []
        for start, end in zip(starts, np.r_[starts[1:], len(unit)]):
            both = unit.iloc[start:end]
            if both["low"].iat[0] == both["high"].iat[0]:
                found.append(compare(both, both))
            else:
                cut = int((both["block"] == both["low"]).sum())
                found.append(compare(both.iloc[:cut], both.iloc[cut:]))
        return pd.concat(found, ignore_index=True)

    # Few bytes can mean much work here, so the tasks are not merged by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "unit").groupBy("unit").applyInPandas(meet, schema)


def links_to_lowest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between the ids ``left[i]`` and ``right[i]`` by at most one per id.

    Every id that links reach is paired with the lowest id it is linked to,
    directly or through others, so thousands of links among near copies leave
    as many rows as there are copies.
    """
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    labels, before = np.arange(len(ids)), None
    while before is None or not np.array_equal(before, labels):
        before = labels.copy()
        low = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, before[left], low)
        np.minimum.at(labels, before[right], low)
        labels = labels[labels]
    linked = labels != np.arange(len(ids))
    return ids[linked], ids[labels[linked]]


def components(links: DataFrame) -> DataFrame:
    """Label the linked nodes; ``links`` has ``node`` and ``root``, both node ids.

    Returns ``node`` and ``component``, the smallest node that links reach.
    """
    both = links.select("node", F.col("root").alias("key")).unionByName(
        links.select(F.col("root").alias("node"), F.col("root").alias("key"))
    )
    return connected_components(both)
