"""Finding stretches of text that repeat with a fixed period, and collapsing them.

Two words of a text that are equal lie on a diagonal, named by the distance
between them (the lag). A stretch with period ``q`` is a diagonal of lag ``q``
on which the words keep matching. Following every earlier occurrence of every
word would take the square of the text's length where one word fills it, so
diagonals are kept sparse: a word continues the diagonal of lag ``q`` only if
the last ``q`` words or more occurred before and did so last ``q`` words ago.
Within a stretch, that holds for its smallest period and for no other lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24  # words
REPEATS = 3

FOUND = "text string, n_words long, runs array<struct<start:long,length:long,period:long>>"


def last_lags(ids: np.ndarray) -> np.ndarray:
    """How far back each value occurred last; 0 where it is new."""
    order = np.argsort(ids, kind="stable")
    lags = np.zeros(len(ids), np.int64)
    again = ids[order[1:]] == ids[order[:-1]]
    lags[order[1:][again]] = (order[1:] - order[:-1])[again]
    return lags


def find_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Stretches with a smallest period, as rows of start, length and period.

    ``words`` holds a number for each word. A stretch has at least ``shortest``
    words and ``repeats`` (3 or more) periods, and is as long as its period
    allows. Rows are sorted by start, then period. Periods are looked for in
    steps: those above ``size / 2`` and up to ``size`` by the last ``size``
    words, whose numbers come from those of half the size. The work grows with
    the length times its logarithm.
    """
    found, grams, size = [], words, 1
    while size // 2 < len(words) // repeats:
        lags = last_lags(grams)  # of the ``size`` words that start at each place
        if not lags.any():
            break
        # A diagonal goes on while the lag stays; it ends where the next place has another.
        ends = np.flatnonzero(np.r_[lags[1:] != lags[:-1], True])
        begins = np.r_[0, ends[:-1] + 1]
        period = lags[ends]
        length = ends - begins + size + period
        good = (2 * period > size) & (period <= size) & (length >= np.maximum(shortest, repeats * period))
        found.append(np.stack([begins - period, length, period], axis=1)[good])
        pairs = grams[:-size] * np.int64(grams.max() + 1) + grams[size:]
        grams = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: bytes, shortest: int = SHORTEST, repeats: int = REPEATS) -> tuple[bytes, int, np.ndarray]:
    """The text with one period left of each stretch, its number of words, and the stretches.

    Words are separated by ASCII white space, and the ones left by one blank.
    """
    words = text.split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64), shortest, repeats)
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        return b" ".join([words[i] for i in np.flatnonzero(kept)]), len(words), runs
    return b" ".join(words), len(words), runs


def collapse_loops(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Add ``loops`` to ``docs``: the collapsed ``text``, ``n_words``, and the ``runs`` found.

    Each run has ``start`` (a word's number from 0), ``length`` and ``period``,
    in words. All rows and columns stay; a column already named ``loops`` is
    replaced. A missing text counts as an empty one, which has no words or runs.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [collapse(bytes(data), shortest, repeats) for data in texts]
            yield pd.DataFrame({
                "text": [new.decode() for new, _, _ in rows],
                "n_words": [n for _, n, _ in rows],
                "runs": [[tuple(map(int, r)) for r in runs] for _, _, runs in rows],
            })

    found = F.pandas_udf(run, FOUND)(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.withColumn("loops", found)


def report_loops(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What :func:`collapse_loops` finds in each document, in numbers and digests.

    Returns ``id``, ``n_runs``, the run that repeats most as ``start``,
    ``length``, ``period`` and ``exponent_milli`` (a thousand times its length
    over its period, rounded down), ``runs_sha256`` over all runs as lines of
    ``start,length,period``, and ``collapsed_sha256`` over the collapsed text.
    Of runs that repeat equally often, the first in the text is shown; without
    any run the four are NULL.
    """
    found = collapse_loops(docs.select(id, text), text).select(id, "loops.runs", F.col("loops.text").alias("collapsed"))
    # Whole numbers on both sides, as rounded quotients could tie where the runs don't.
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    )
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        id, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
