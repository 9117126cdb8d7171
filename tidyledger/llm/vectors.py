"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random lines. A pair collides on a line when one
lies in a window centred on the other; close pairs collide on most lines, and
the number of collisions to ask for follows from the wanted recall. Only pairs
that reach it are compared exactly.

Equal vectors are merged first. Large labels are then cut into cells: further
lines are divided into steps, and a cell holds the vectors that share their steps
on several lines at once. A close pair may be parted by a boundary, so there are
several such divisions, as many as the recall asks for. The larger a label, the
more lines make a cell, which keeps cells small; pairs are counted only in them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.llm.blocks import compare_in_blocks, components, links_to_lowest, stored

LINES = 32
BLOCK = 1024  # vectors compared at a time
RECALL = 0.999
STEP = 5.0  # width of a cell on each line, in the same unit as below
SPREAD = 3.0  # half a window, in standard deviations of a barely similar pair's distance


def half_window(similarity: float) -> float:
    """Half the width of the windows: ``SPREAD`` deviations of the distance on a line."""
    return SPREAD * math.sqrt(2 * (1 - similarity))


def least_collisions(recall: float = RECALL) -> int:
    """The largest count that a barely similar pair reaches with probability ``recall``."""
    hit, below = math.erf(SPREAD / math.sqrt(2)), 0.0
    for count in range(LINES + 1):
        below += math.comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
        if below > 1 - recall:
            return count
    return LINES


def divisions(depth: int, recall: float = RECALL) -> int:
    """How many divisions into cells of ``depth`` lines bring a barely similar pair together with probability ``recall``."""
    together = (1 - math.sqrt(2 / math.pi) / STEP) ** depth
    return 1 if depth == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def lines(dimensions: int) -> np.ndarray:
    """The random lines for vectors of this length, the same in every task."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, LINES))


def collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """For every pair of rows, on how many lines ``right`` lies in the window around ``left``.

    On each line the right side is sorted, so each window is one stretch of it.
    """
    counts = np.zeros((len(left), len(right)), np.int8)
    each = np.arange(len(left))
    for line in range(left.shape[1]):
        order = np.argsort(right[:, line])
        at = right[order, line]
        ends = np.zeros((len(left), len(right) + 1), np.int8)
        ends[each, np.searchsorted(at, left[:, line] - window, "left")] += 1
        ends[each, np.searchsorted(at, left[:, line] + window, "right")] -= 1
        counts[:, order] += ends[:, :-1].cumsum(axis=1, dtype=np.int8)
    return counts


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(unit: np.ndarray, depth: int, similarity: float) -> np.ndarray:
    """The cell of each vector in every division, one column each; equal numbers are one cell."""
    count = divisions(depth)
    random = np.random.default_rng([unit.shape[1], depth])
    on, width = random.standard_normal((unit.shape[1], count * depth)), STEP * math.sqrt(2 * (1 - similarity))
    steps = np.floor(unit @ on / width + random.random(count * depth)).astype(np.int64).reshape(len(unit), count, depth)
    # Mixes the steps into one number; products wrap around.
    return (steps * random.integers(1, 1 << 62, depth)).sum(axis=2) if depth else np.zeros((len(unit), 1), np.int64)


def _compare(similarity: float):
    window, least = half_window(similarity), least_collisions()

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = _unit(left["vector"]), _unit(right["vector"])
        on = lines(a.shape[1])
        i, j = np.nonzero(collisions(a @ on, b @ on, window) >= least)
        here, there = left["node"].to_numpy()[i], right["node"].to_numpy()[j]
        once = (here < there) if left is right else (here != there)
        # A pair may meet in several divisions: it counts in the first of them.
        division = int(left["division"].iat[0])
        if division:
            known = (np.stack(left["cells"].to_numpy())[i, :division] == np.stack(right["cells"].to_numpy())[j, :division]).any(axis=1)
            once &= ~known
        i, j, here, there = i[once], j[once], here[once], there[once]
        near = np.einsum("ij,ij->i", a[i], b[j]) >= similarity
        i, j, here, there = i[near], j[near], here[near], there[near]
        links = pd.DataFrame({
            "node": np.concatenate([here, there]),
            "links": np.concatenate([right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]]),
        }).groupby("node", as_index=False).sum()
        nodes, roots = links_to_lowest(here, there)
        return links.merge(pd.DataFrame({"node": nodes, "root": roots}), "left", "node").astype({"root": "Int64"})

    return compare


def _dealt(distinct: DataFrame, similarity: float) -> DataFrame:
    """The vectors of each cell, as ``key`` with the ``division`` it belongs to.

    A label of up to ``BLOCK`` vectors is one cell. Each line more leaves about
    a quarter of them in a cell.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def find(vectors: pd.Series, depths: pd.Series) -> pd.Series:
        found = {}
        for (_, depth), same in vectors.groupby([vectors.map(len), depths]):
            found.update(zip(same.index, cells(_unit(same), int(depth), similarity)))
        return pd.Series([found[place] for place in vectors.index], dtype=object)

    group = ["label", F.size("vector").alias("length")]
    depth = F.greatest(F.lit(0), F.ceil(F.log(F.count(F.lit(1)) / BLOCK) / math.log(4))).cast("int")
    depths = distinct.groupBy(*group).agg(depth.alias("depth"))
    return (
        distinct.withColumn("length", F.size("vector"))
        .join(depths, ["label", "length"])
        .withColumn("cells", find("vector", "depth"))
        .select("label", "length", "node", "vector", "copies", "cells", F.posexplode("cells").alias("division", "cell"))
        .select(F.xxhash64("label", "length", "division", "cell").alias("key"), "node", "vector", "copies", "cells", "division")
    )


def near_duplicates(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = 0.98
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Returns a row per input row: ``id``, ``n_links``, the number of other rows
    linked directly, ``component_id``, the smallest id that links reach, and
    ``kept``, whether that is the row's own. A row whose label is NULL, or whose
    vector is NULL, empty, all zeros or holds a NULL or non-finite number, links
    with nothing, and neither do vectors of different lengths. Rows that repeat
    an id count as rows of their own. Other columns are not read.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.col(label).isNotNull() & F.coalesce(
        F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(numbers, lambda x: x != 0), F.lit(False)
    )
    # Two hashes, as one would confuse different vectors in a very large table.
    same = F.when(usable, F.struct(F.xxhash64(label, vector).alias("a"), F.xxhash64(F.lit(1), F.reverse(vector), label).alias("b")))
    marked = rows.select(F.col(id).alias("id"), F.col(label).alias("label"), numbers.alias("vector"), same.alias("same"))
    distinct = (
        marked.where("same is not null")
        .groupBy("same")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "distinct-vectors")
    found = compare_in_blocks(_dealt(distinct, similarity), BLOCK, _compare(similarity), "node long, links long, root long")
    found = stored(found, "vector-links")
    groups = components(found.where("root is not null").select("node", "root").distinct())
    named = (
        distinct.select("same", "node", "first", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("lowest"))
    answer = named.join(lowest, "component").select(
        F.col("same").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest"
    )
    component = F.coalesce("lowest", "id")
    return marked.join(answer, F.col("same") == F.col("known"), "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
