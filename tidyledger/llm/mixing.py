"""Mixing sources to target weights.

Each source is one stream of words, cut into blocks of fixed length. Every
output shard draws how many blocks it takes from each source; a source's draws
are numbered through, and a pseudorandom permutation turns numbers into blocks,
so that no block comes again before all others of its source have come. Blocks
then join the documents that they cover, and the pieces are put in drawn order.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.llm.blocks import stored
from tidyledger.operators.ranking import running_total

BLOCK = 256  # words
SHARDS = 64
MOST = 3  # times that a source may be repeated
STRETCH = 1 << 20  # words of the mix that a partition holds at least
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def document_order(id: str, text: str) -> Column:
    """An order of documents that is the same in every run: by id, then by a hash of the text."""
    return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("hash"))


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = MOST) -> list[float]:
    """Share the total size by weight, with no source above ``most`` times its size.

    What a source cannot take is shared among the others, by weight again.
    """
    capped: dict[int, float] = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = sum(sizes) - sum(capped.values())
        weight = sum(weights[i] for i in free)
        share = {i: left * weights[i] / weight for i in free}
        over = [i for i in free if share[i] > most * sizes[i]]
        if not over:
            return [capped.get(i, share.get(i, 0.0)) for i in range(len(sizes))]
        capped.update({i: float(most * sizes[i]) for i in over})


def draw_counts(quotas: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Multinomial source counts for each shard, as an array (shard, source).

    Each source's chance is its share of what the quotas still leave, and no
    source exceeds its quota, so that the shards together meet the quotas.
    """
    random, left = np.random.default_rng(seed), list(quotas)
    counts = np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        open, rest = -(-sum(left) // (shards - shard)), sum(left)
        for source, quota in enumerate(left):
            if open:
                rest -= quota
                drawn = random.binomial(open, quota / (quota + rest)) if quota else 0
                counts[shard, source] = min(max(drawn, open - rest), quota)
                open -= counts[shard, source]
        left = [quota - int(n) for quota, n in zip(left, counts[shard])]
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` below ``size`` to another, one to one for each ``size`` and ``key``.

    A four-round Feistel network over the next power of four; results that are
    not below ``size`` go through it again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    half = half.astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while todo.size:
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def weigh_sources(sized: DataFrame, weights: list[float]) -> DataFrame:
    """Each source with its size and target, as ``source``, ``number``, ``source_size`` and ``target``.

    Sources are numbered by name in code-point order, NULL last, and take
    ``weights`` in turn. They are listed on the driver: a mix has few sources,
    however many documents.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in rows]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))])
    listed = [(row["source"], i, size, aim) for i, (row, size, aim) in enumerate(zip(rows, sizes, aims))]
    return sized.sparkSession.createDataFrame(listed, "source string, number int, source_size long, target double")


def draw_mix(sized: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Draw the mix as pieces of documents.

    ``sized`` has ``row`` (a unique id), ``order``, ``source`` and ``size``. A
    source's documents stand in the order of ``order``, so the draw doesn't
    depend on how Spark reads them; rows equal in it should be equal documents.
    ``sources`` is what :func:`weigh_sources` returns. Returns ``shard`` and ``slot``, the block's
    place in the mix, ``position``, the same as a fraction of the mix, ``offset``,
    the piece's place in the block, and ``row``, ``start`` and ``length``, the
    words that stand there. Documents without words take no part.
    """
    spark, listed = sized.sparkSession, sources.orderBy("number").collect()
    blocks = [-(-source["source_size"] // BLOCK) for source in listed]
    quotas = [round(n * s["target"] / s["source_size"]) if n else 0 for n, s in zip(blocks, listed)]
    counts = draw_counts(quotas, SHARDS, seed)
    ends, drawn = counts.cumsum(axis=1), counts.cumsum(axis=0)
    runs = [
        (shard, number, int(ends[shard, number] - n), int(ends[shard, number]), int(drawn[shard, number] - n), blocks[number])
        for (shard, number), n in np.ndenumerate(counts)
        if n
    ]
    runs = spark.createDataFrame(runs, "shard int, number int, first long, end long, before long, blocks long")
    sizes = spark.createDataFrame(
        [(shard, int(n)) for shard, n in enumerate(counts.sum(axis=1)) if n], "shard int, slots long"
    )
    most = int(counts.sum(axis=1).max(initial=0))
    # SHARDS times the number of sources bounds both broadcast tables.
    slots = (
        spark.range(SHARDS * most)
        .select((F.col("id") % SHARDS).cast("int").alias("shard"), F.floor(F.col("id") / SHARDS).alias("slot"))
        .join(F.broadcast(sizes), "shard")
        .where("slot < slots")
        .withColumn("place", _permuted("slot", "slots", F.xxhash64("shard", F.lit(seed))))
        .join(F.broadcast(runs), "shard")
        .where("place >= first and place < end")
        .withColumn("draw", F.col("before") + F.col("place") - F.col("first"))
        .withColumn("turn", F.floor(F.col("draw") / F.col("blocks")))
        .select(
            "shard", "slot", "number", ((F.col("shard") + F.col("slot") / F.col("slots")) / SHARDS).alias("position"),
            _permuted(F.col("draw") % F.col("blocks"), "blocks", F.xxhash64("number", "turn", F.lit(seed))).alias("block"),
        )
    )
    placed = (
        running_total(sized.where("size > 0"), ["source"], [F.col("order"), F.col("row")], F.col("size"), "end")
        .join(F.broadcast(sources.select(F.col("source").alias("name"), "number")), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("begin", F.col("end") - F.col("size"))
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {BLOCK}, (end - 1) div {BLOCK})")))
    )
    start = F.greatest(F.col("block") * BLOCK, "begin")
    return slots.join(placed, ["number", "block"]).select(
        "shard", "slot", "position", (start - F.col("block") * BLOCK).alias("offset"), "row", (start - F.col("begin")).alias("start"),
        (F.least((F.col("block") + 1) * BLOCK, "end") - start).alias("length"),
    )


def cut_words(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """The stretches ``(start, length)`` of a text's words, with the white space inside them."""
    data = text.encode()
    spans = [match.span() for match in WORD.finditer(data)]
    return [data[spans[start][0] : spans[start + length - 1][1]].decode() for start, length in pieces]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
    return pd.Series([cut_words(t, [(p["start"], p["length"]) for p in some]) for t, some in zip(texts, pieces)])


def mix_documents(
    docs: DataFrame, weights: list[float], source: str = "source", id: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """Mix documents so that sources come near their targets.

    Returns rows with the columns of ``docs``, one for each piece of a document
    that the mix takes, with the piece as ``text``. They come in drawn order:
    each partition holds one stretch of the mix. A source below its size
    loses words, one above it repeats. Documents without words are left out.
    Repeated ids, NULL sources and further columns need no care: rows are told
    apart by a number of their own.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), document_order(id, text).alias("order"), F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"), F.struct(*docs.columns).alias("doc"),
        ),
        "mixed-documents",
        compression="zstd",  # whole texts, read once more
    )
    sized = rows.select("row", "order", "source", "size")
    sources = weigh_sources(sized, weights)
    pieces = draw_mix(sized, sources, seed)
    taken = pieces.groupBy("row").agg(
        F.collect_list(F.struct("shard", "slot", "offset", "position", "start", "length")).alias("pieces")
    )
    both = F.arrays_zip(F.col("pieces").alias("place"), _cut(f"doc.{text}", "pieces").alias("text"))
    cut = rows.join(taken, "row").withColumn("piece", F.explode(both))
    columns = [F.col("piece.text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns]
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    # Blocks have one size, so their positions deal them evenly, without a sample.
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + words // STRETCH)
    return (
        cut.select("piece.place", F.struct(*columns).alias("doc"))
        .repartitionById(parts, F.floor(F.col("place.position") * parts).cast("int"))
        .sortWithinPartitions("place.shard", "place.slot", "place.offset")
        .select("doc.*")
    )
