"""Dealing documents to shards of nearly equal size, with groups kept whole.

Groups go, largest first, to the shard that holds least so far, which a heap
keeps at hand. Only groups that weigh at least as much as an average bundle are
listed one by one; all others are dealt into bundles by their hash first, and a
bundle is scheduled like a group. So the list has at most two entries per
bundle, however many groups there are, and bundles are small enough to even out
what the large groups leave uneven.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import stored
from tidyledger.operators.ranking import number_rows_balanced

BUNDLES = 256  # per shard


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: in falling size, each goes to the least-loaded shard.

    Equal sizes keep their order, and of equally loaded shards the first is taken.
    """
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heapq.heappop(loads)
        chosen[item] = shard
        heapq.heappush(loads, (load + sizes[item], shard))
    return chosen


def assign_shards(docs: DataFrame, shards: int, together: Column, size: Column, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0, to ``docs``.

    Rows that are equal in ``together`` share a shard; rows where it is NULL are
    one group too. A missing ``size`` counts as 0. Slots follow the columns
    ``order``; rows equal in these may swap slots. Shards are as equal as the
    largest group allows: one that holds a third of everything makes its shard
    that large. Columns that are already named ``shard`` or ``slot`` are replaced.
    """
    names = [name for name in docs.columns if name not in ("shard", "slot")]
    rows = stored(
        docs.select(
            F.struct(*docs.columns).alias("row"),
            F.xxhash64(together).alias("group"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        ),
        "sized-documents",
    )
    count = BUNDLES * shards
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    lone = F.when(F.col("size") * count >= max(total, 1), F.col("group"))
    bundle = F.when(lone.isNull(), F.pmod("group", F.lit(count)))
    items = groups.groupBy(lone.alias("lone"), bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda item: (item["lone"] is None, item["lone"], item["bundle"]))
    chosen = [(i["lone"], i["bundle"], s) for i, s in zip(items, schedule([i["size"] for i in items], shards))]
    # At most ``count`` groups reach the size that lists them alone, and there are ``count`` bundles.
    known = docs.sparkSession.createDataFrame(chosen, "lone long, bundle long, shard int")
    alone = F.broadcast(known.where("lone is not null").select(F.col("lone").alias("group"), F.col("shard").alias("own")))
    shared = F.broadcast(known.where("lone is null").select("bundle", F.col("shard").alias("common")))
    placed = (
        rows.withColumn("bundle", F.pmod("group", F.lit(count)))
        .join(alone, "group", "left")
        .join(shared, "bundle", "left")
        .select("row", F.coalesce("own", "common").alias("shard"))
    )
    numbered = number_rows_balanced(placed, ["shard"], [F.col("row")[name] for name in order], "slot")
    return numbered.select(*[F.col("row")[name].alias(name) for name in names], "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write what :func:`assign_shards` returns to a new ``path``, a folder for each shard, in order of slots.

    A large shard is written by several tasks, each a stretch of its slots.
    """
    ranged = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.mode("errorifexists").partitionBy("shard").parquet(path)
