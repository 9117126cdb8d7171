"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is 64 bits; documents are near-duplicates when theirs differ in
few bits. Equal fingerprints are merged first, so thousands of copies cost one
comparison. The distinct ones are dealt by bands of bits: fingerprints that
differ in at most ``distance`` bits agree on at least one of ``distance + 1``
bands. Each block of fingerprints that share a band becomes a BK-tree, whose
children are keyed by their Hamming distance to the parent, and is searched by
the fingerprints of every other block of the same band value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import compare_in_blocks, components, links_to_lowest, stored

BLOCK = 4096  # fingerprints in one tree
STEP = 65536  # shingles whose bits are counted at a time


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if set in over half the shingle hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text with fewer words than ``shingle`` is one shingle; a text
    without words, or a missing one, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, STEP):
        some = np.fromiter(hashes, np.uint64, min(STEP, count - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


class Tree:
    """A BK-tree over distinct fingerprints, searched for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        numbers = values.tolist()
        for new in range(1, len(numbers)):
            node = 0
            while (child := self.children[node].setdefault((numbers[node] ^ numbers[new]).bit_count(), new)) != new:
                node = child

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, value) of all pairs at most ``distance`` bits apart."""
        found, todo = [], [(0, np.arange(len(queries)))] if len(self.values) else []
        while todo:
            node, asking = todo.pop()
            bits = np.bitwise_count(queries[asking] ^ self.values[node])
            hits = asking[bits <= distance]
            found.append((hits, np.full(len(hits), node)))
            for edge, child in self.children[node].items():
                near = asking[np.abs(bits.astype(np.int16) - edge) <= distance]
                if near.size:
                    todo.append((child, near))
        if not found:
            return np.empty(0, int), np.empty(0, int)
        return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def _fingerprints(shingle: int):
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return F.pandas_udf(compute, "long")


def _search(distance: int):
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        tree, asking = left["node"].to_numpy(), right["node"].to_numpy()
        asked, found = Tree(tree.view(np.uint64)).within(asking.view(np.uint64), distance)
        nodes, roots = links_to_lowest(asking[asked], tree[found])
        return pd.DataFrame({"node": nodes, "root": roots})

    return compare


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, transitively.

    Returns a row per input row: ``id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``id`` in the group. Documents without words
    all have fingerprint 0 and are grouped like any others. Rows that repeat an
    id stay; a NULL id stays NULL and is never a group's smallest. Other
    columns are not read.
    """
    marked = stored(
        docs.select(F.col(id).alias("id"), _fingerprints(shingle)(F.col(text).cast("binary")).alias("node")), "fingerprints"
    )
    distinct = stored(marked.groupBy("node").agg(F.min("id").alias("first")), "distinct-fingerprints")
    width = -(-64 // (distance + 1))
    bands = [
        F.shiftrightunsigned("node", i * width).bitwiseAND((1 << width) - 1) * (distance + 1) + i
        for i in range(distance + 1)
    ]
    banded = distinct.select("node", F.explode(F.array(*bands)).alias("key"))
    links = compare_in_blocks(banded, BLOCK, _search(distance), "node long, root long")
    groups = components(stored(links.distinct(), "fingerprint-links"))
    named = distinct.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answer = named.join(lowest, "component").select("node", "component_id")
    return marked.join(answer, "node").select(
        F.col("id").alias(id), F.col("node").alias("fingerprint"), "component_id"
    )
