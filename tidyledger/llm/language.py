"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed vocabulary a probability. A word's
probability is the sum over all ways to cut it into pieces, which a forward
pass computes without listing them; a text's is the product over its words.
The pieces' probabilities are fitted to the words of labelled documents by
expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import stored

UNKNOWN = "und"
START = "\u2581"  # marks the start of a word in the vocabulary
ROUNDS = 2
WORDS_HELD = 500_000  # scores a task remembers before it starts afresh
# Probabilities are multiplied by this for each character, so that no word's product leaves the range of doubles.
SCALE = 1e7
WORD = re.compile(r"[^\W\d_]{1,32}")  # letters; a longer run counts as several words


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceModel:
    """A probability for every piece in every language.

    ``chances`` has a row per piece, one for any character outside the
    vocabulary, and a row of zeros for strings that are no piece.
    """

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray | None = None):
        self.languages, self.rows = languages, {piece: row for row, piece in enumerate(pieces)}
        self.other, self.none = len(pieces), len(pieces) + 1
        for piece in pieces:  # what longer pieces start with, so that a search knows when to stop
            for end in range(1, len(piece)):
                self.rows.setdefault(piece[:end], self.none)
        if counts is None:
            counts = np.ones((len(pieces) + 1, len(languages)))
        counts = counts + 0.1
        self.chances = np.vstack([counts / counts.sum(0), np.zeros(len(languages))])

    def _arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Stretches of equally long words that are pieces: start, end, which words, and the pieces' rows."""
        for start in range(len(words[0])):
            places = np.arange(len(words))
            for end in range(start + 1, len(words[0]) + 1):
                parts = [words[i][start:end] for i in places.tolist()]
                rows = np.fromiter(map(self.rows.get, parts, repeat(-1)), np.int64, len(parts))
                going = rows >= 0
                if end == start + 1:
                    rows[(rows < 0) | (rows == self.none)] = self.other
                found = (rows >= 0) & (rows != self.none)
                if found.any():
                    yield start, end, places[found], rows[found]
                places = places[going]
                if not places.size:
                    break

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over its segmentations."""
        scores = np.empty((len(words), len(self.languages)))
        for places, same in by_length(words):
            ways = np.zeros((len(same[0]) + 1, *scores[places].shape))
            ways[0] = 1
            for start, end, which, rows in self._arcs(same):
                ways[end, which] += ways[start, which] * (self.chances[rows] * SCALE ** (end - start))
            scores[places] = np.log(ways[-1]) - len(same[0]) * np.log(SCALE)
        return scores

    def expect(self, words: list[str], languages: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times`` in a language."""
        counts = np.zeros_like(self.chances)
        for places, same in by_length(words):
            language, arcs = languages[places], list(self._arcs(same))
            ways, rest = np.zeros((2, len(same[0]) + 1, len(same)))
            ways[0] = rest[-1] = 1
            for start, end, which, rows in arcs:
                ways[end, which] += ways[start, which] * self.chances[rows, language[which]] * SCALE ** (end - start)
            share = times[places] / ways[-1]
            for start, end, which, rows in reversed(arcs):
                through = self.chances[rows, language[which]] * SCALE ** (end - start) * rest[end, which]
                rest[start, which] += through
                np.add.at(counts, (rows, language[which]), ways[start, which] * through * share[which])
        return counts[:-1]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Group words by length, with their places; each gets the mark that starts a word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, [START + words[i] for i in places]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = Counter(word for text in texts for word in WORD.findall(text.lower()))
            yield pd.DataFrame({"lang": lang, "word": counts.keys(), "times": counts.values()})


def train(labelled: DataFrame, pieces: list[str]) -> PieceModel:
    """Fit piece probabilities to documents with ``text`` and ``lang``; rows missing either are left out.

    Documents are reduced to word counts per language. What reaches the driver
    has one number per piece and language, however many documents there are.
    """
    spark = labelled.sparkSession
    complete = labelled.select("text", "lang").dropna()
    counted = complete.mapInPandas(_count_words, "lang string, word string, times long")
    words = stored(counted.groupBy("lang", "word").agg(F.sum("times").alias("times")), "language-words")
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    model = PieceModel(pieces, languages)
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, total = shared.value, 0
            for batch in batches:
                language = np.searchsorted(model.languages, batch["lang"].to_numpy(str))
                total = total + model.expect(batch["word"].tolist(), language, batch["times"].to_numpy())
            if np.ndim(total):
                piece, language = np.nonzero(total)
                yield pd.DataFrame({"piece": piece, "language": language, "times": total[piece, language]})

        expected = words.mapInPandas(expect, "piece int, language int, times double")
        found = expected.groupBy("piece", "language").agg(F.sum("times").alias("times")).toPandas()
        counts = np.zeros((len(pieces) + 1, len(languages)))
        counts[found["piece"], found["language"]] = found["times"]
        model = PieceModel(pieces, languages, counts)
    return model


def identify(docs: DataFrame, model: PieceModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns a row per input row: ``id``, ``lang_pred`` and ``score``, the
    probability of that language among those learned. A text that is missing or
    has no letter, and any text if no language was learned, is ``und`` with
    score 0. Of equally likely languages the first by name is taken. Other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))
        for texts in batches:
            words = [WORD.findall(text.lower()) if text else [] for text in texts]
            if len(known) > WORDS_HELD:
                known, scores = {}, scores[:0]
            new = list(set().union(*words) - known.keys())
            scores = np.vstack([scores, model.score(new)])
            known.update(zip(new, range(len(known), len(known) + len(new))))
            answers = []
            for some in words:
                if not some or not model.languages:
                    answers.append((UNKNOWN, 0.0))
                    continue
                total = scores[np.fromiter(map(known.__getitem__, some), np.int64, len(some))].sum(0)
                best = int(total.argmax())
                answers.append((model.languages[best], 1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.col(id), guess(lettered).alias("guess")).select(id, "guess.lang_pred", "guess.score")
