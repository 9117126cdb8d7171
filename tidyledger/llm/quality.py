"""Document quality by weak supervision.

Rules look at counts taken from the text and vote good, bad or abstain. How far
each rule can be trusted is estimated without labels: expectation-maximisation
fits, for good and for bad documents, how often each rule gives each vote, so
that agreement between rules decides their weight. A document is kept when its
posterior probability of being good is at least one half, which lets one
failed rule be outvoted.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_stop_words"]
# Frequent words of English, French, German and Spanish.
STOP_WORDS = "the|of|and|la|de|et|der|die|und|que|los"

GOOD, ABSTAIN, BAD = 1, 0, -1


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        _let(words, lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )),
    )

    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))
                     | ((i > 0) & (x["h"] == F.get(o, F.greatest(i - 1, F.lit(0)))["h"]))),
            lambda x: x["i"],
        )))

    def covered(starts: Column) -> Column:
        # Windows that overlap share words: each start adds what the next doesn't cover.
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.coalesce(F.least(F.lit(3), F.get(s, i + 1) - x), F.lit(3))),
            F.lit(0), lambda total, new: total + new,
        ))

    return F.coalesce(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(places(h)))), F.lit(0)
    )


def text_counts(text: Column) -> Column:
    """The counts that rules use, as one struct of longs; all 0 for a missing text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
    values = {
        "n_words": lambda w: F.size(w),
        "word_chars": lambda w: F.length(F.array_join(w, "")),
        "n_symbols": lambda w: F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": lambda w: _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words,
        "n_capital_words": lambda w: F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_stop_words": lambda w: F.regexp_count(text, F.lit(rf" (?:{STOP_WORDS})(?= )")),
    }
    return _let(words, lambda w: F.struct(*[values[name](w).cast("long").alias(name) for name in COUNTS]))


def base_failed(counts: Column) -> Column:
    """Too short, or over half its words repeated: rejected whatever the rules say."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _vote(value: Column, good: float, bad: float) -> Column:
    """Good up to ``good``, bad from ``bad`` on, no vote between; for falling rules swap the signs."""
    return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


def votes(counts: Column) -> Column:
    """The vote of every rule, as an array of 1 (good), 0 (abstains) and -1 (bad)."""
    words = F.greatest(counts["n_words"], F.lit(1))
    share = {name: counts[name] / words for name in COUNTS}
    return F.array(
        _vote(share["n_symbols"], 0.02, 0.1),
        _vote(share["n_repeat_words"], 0.1, 0.3),
        _vote(share["n_dup_lines"], 0.001, 0.02),
        _vote(share["n_capital_words"], 0.05, 0.3),
        _vote(-share["n_stop_words"], -0.05, -0.01),
        _vote(F.abs(share["word_chars"] - 6), 2.0, 4.0),
        _vote(-counts["n_words"], -100, -50),
    )


class VoteModel:
    """How often each rule gives each vote on good and on bad documents."""

    def __init__(self, patterns: dict[tuple[int, ...], int]):
        """Fit on the number of documents with each combination of votes.

        There are at most ``3 ** rules`` combinations, however many documents.
        The fit starts from each combination's majority and runs until no
        posterior moves by more than a millionth.
        """
        rules = range(len(next(iter(patterns), ())))
        posterior = {p: 0.5 + 0.4 * sum(p) / len(p) for p in patterns}
        total = sum(patterns.values())
        moved = 1.0
        self.prior, self.chance = 0.5, [{(v, c): 1 / 3 for v in (GOOD, ABSTAIN, BAD) for c in (0, 1)} for _ in rules]
        while patterns and moved > 1e-6:
            good = sum(n * posterior[p] for p, n in patterns.items())
            self.prior = (good + 1) / (total + 2)
            for r in rules:
                for v in (GOOD, ABSTAIN, BAD):
                    with_vote = [(n, posterior[p]) for p, n in patterns.items() if p[r] == v]
                    self.chance[r][v, 1] = (sum(n * q for n, q in with_vote) + 1) / (good + 3)
                    self.chance[r][v, 0] = (sum(n * (1 - q) for n, q in with_vote) + 1) / (total - good + 3)
            new = {p: self.posterior(p) for p in patterns}
            moved = max(abs(new[p] - posterior[p]) for p in patterns)
            posterior = new

    def _weights(self) -> list[dict[int, float]]:
        return [{v: math.log(c[v, 1] / c[v, 0]) for v in (GOOD, ABSTAIN, BAD)} for c in self.chance]

    def posterior(self, pattern: tuple[int, ...]) -> float:
        """Probability that a document with these votes is good."""
        odds = math.log(self.prior / (1 - self.prior)) + sum(w[v] for w, v in zip(self._weights(), pattern))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))

    def column(self, votes: Column) -> Column:
        """:meth:`posterior` as a column over an array of votes."""
        start = F.lit(math.log(self.prior / (1 - self.prior)))
        terms = [
            F.when(votes[r] == GOOD, w[GOOD]).when(votes[r] == BAD, w[BAD]).otherwise(w[ABSTAIN])
            for r, w in enumerate(self._weights())
        ]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, start)))


def fit_votes(counted: DataFrame, counts: str = "counts") -> VoteModel:
    """Fit the rules' accuracies on every row that passes the base checks."""
    kinds = counted.where(~base_failed(F.col(counts))).groupBy(votes(F.col(counts)).alias("votes")).count()
    return VoteModel({tuple(row["votes"]): row["count"] for row in kinds.collect()})


def kept(counts: Column, model: VoteModel) -> Column:
    """Whether a document passes the base checks and is more likely good than bad."""
    return ~base_failed(counts) & (model.column(votes(counts)) >= 0.5)
