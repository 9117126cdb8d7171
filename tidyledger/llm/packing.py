"""Packing tokenised documents into fixed-length sequences, in order.

Documents follow one another as a stream of tokens. A dynamic program chooses
where to cut the stream: at document ends for free, at sentence ends for a
penalty, so that padding plus penalties are least. For each possible cut the
best previous cut is the minimum of a sliding window, which a monotone queue
keeps at hand; the work is linear in the number of sentences.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 0  # id after each document
HORIZON = 1 << 18  # tokens whose cuts are settled together
LONG_SENTENCE = 128  # longer sentences may also be cut at every multiple of this
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# The pattern above gives up on about a million blanks in a row, so the long rows are taken out first.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
MANY = 100_000
BLANKS = re.compile(rf"(?<!{BLANK}){BLANK}{{{MANY},}}")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Byte-level BPE, and which of its tokens can end or start a sentence."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.whole = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.spaced, self.stops = np.zeros(len(ranks) + 1, bool), np.zeros(len(ranks) + 1, bool)
        for token, id in ranks.items():
            self.spaced[id], self.stops[id] = token[:1].isspace(), token[-1:] in b".!?\n"

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids, without the one that ends a document."""
        parts, end = [], 0
        for blanks in BLANKS.finditer(text) if len(text) >= MANY else ():
            # The last blank goes with what follows it.
            stop = blanks.end() - (blanks.end() < len(text))
            parts += [self.bpe.encode_to_numpy(text[end : blanks.start()], allowed_special="all")]
            parts += [self.whole.encode_to_numpy(text[blanks.start() : stop])]
            end = stop
        rest = self.bpe.encode_to_numpy(text[end:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def padding(length: int, room: int) -> int:
    """Sequences are padded to ``room`` tokens, except where their length is a power of two."""
    return 0 if length & (length - 1) == 0 else room - length


def choose_cuts(places: list[int], costs: list[int], room: int) -> list[int]:
    """Cut a stream at some of ``places`` so that padding plus costs are least.

    ``places`` rise from 0 to the end of the stream and are at most ``room``
    apart; ``costs[i]`` is paid for a cut at ``places[i]``. Returns the chosen
    positions in ``places``, both ends included.
    """
    best, came = [0] * len(places), [0] * len(places)
    at = {0: 0}
    powers = [room // 2, room // 4] if room & (room - 1) == 0 else []
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (best + place, position), rising in both
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - room:
            queue.popleft()
        low, i = queue[0]
        low += room - place
        for power in powers:  # need no padding; shorter ones would only add sequences
            k = at.get(place - power)
            if k is not None and best[k] < low:
                low, i = best[k], k
        best[j], came[j] = low + costs[j], i
        at[place] = j
        value = best[j] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """The documents of one task that are not yet cut into sequences."""

    def __init__(self, encoder: Encoder, room: int, penalty: int, first: int):
        self.encoder, self.room, self.penalty, self.sequence = encoder, room, penalty, first
        self.docs: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start of what is left, all tokens, ids left
        self.length = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        ids = np.append(self.encoder.ids(text or ""), np.uint32(END))
        self.docs.append((doc_id, 0, len(ids), ids))
        self.length += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the stream may be cut, and what each cut costs."""
        ids = np.concatenate([ids for *_, ids in self.docs])
        ends = np.cumsum([len(ids) for *_, ids in self.docs])
        inside = np.flatnonzero(self.encoder.stops[ids[:-1]] & self.encoder.spaced[ids[1:]]) + 1
        known = np.union1d(np.r_[0, inside], ends)
        gaps = np.diff(known)
        extra = [np.arange(known[i] + LONG_SENTENCE, known[i + 1], LONG_SENTENCE) for i in np.flatnonzero(gaps > LONG_SENTENCE)]
        places = np.union1d(known, np.concatenate(extra)) if extra else known
        cost = np.full(len(places), 2 * self.penalty)
        cost[np.isin(places, inside)] = self.penalty
        cost[np.isin(places, ends)] = 0
        return places, cost

    def settle(self, last: bool) -> Iterator[tuple]:
        """Cut what is held; all but the last sequences stay open unless this is the end."""
        if not self.docs:
            return
        places, cost = self._places()
        cuts = places[choose_cuts(places.tolist(), cost.tolist(), self.room)].tolist()
        if not last:
            cuts = cuts[:-8]
        doc, used = 0, 0
        for start, end in zip(cuts, cuts[1:]):
            offset = 0
            while offset < end - start:
                doc_id, begin, total, ids = self.docs[doc]
                piece = ids[used : used + end - start - offset]
                yield doc_id, begin + used, len(piece), zlib.crc32(piece), total, self.sequence, offset
                offset, used = offset + len(piece), used + len(piece)
                if used == len(ids):
                    doc, used = doc + 1, 0
            self.sequence += 1
        self.docs = self.docs[doc:]
        if used:
            doc_id, begin, total, ids = self.docs[0]
            self.docs[0] = doc_id, begin + used, total, ids[used:]
        self.length -= cuts[-1]


def pack(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", room: int = 1024, penalty: int = 8) -> DataFrame:
    """Pack documents into sequences of at most ``room`` tokens.

    ``vocabulary`` is a file of base64 tokens and ranks, read once on the
    driver. Each Spark partition is one stream, packed in the order of its rows;
    sort before to fix another order. ``penalty`` is the cost of cutting a
    document at a sentence end, in tokens of padding.

    Returns a row per piece of a document: ``doc_id``, ``start`` and ``length``
    in its tokens, ``ids_crc32`` of the piece's ids as little-endian 32-bit
    numbers, ``doc_tokens``, and ``sequence_id`` and ``offset`` where the piece
    lies. A missing or empty text is only the id that ends a document; rows that
    repeat an id are documents of their own. Other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    names = [field.split()[0] for field in PIECES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = _Stream(Encoder(ranks.value), room, penalty, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"], batch["text"]):
                stream.add(None if pd.isna(doc_id) else int(doc_id), content)
                if stream.length >= HORIZON:
                    yield pd.DataFrame(stream.settle(last=False), columns=names)
        yield pd.DataFrame(stream.settle(last=True), columns=names)

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, PIECES)
