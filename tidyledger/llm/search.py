"""Ranked lexical search by bit-sliced signatures.

Every document has a signature, a Bloom filter of its terms and of how often it
holds them. Signatures of documents of similar length are stored as slices: one
bitmap over the documents for each bit. Ands of slices tell which documents may
hold a term, and how often at most, so weighted sums over a query's terms are
upper bounds of the documents' scores. Documents whose bound lies below the
scores already found are excluded; the texts of all others are read again and
scored exactly.

Scores are those of BM25 in whole numbers, so they don't depend on the order of
adding up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import stored

# Bytes outside letters, digits and everything beyond ASCII separate terms; A-Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

HASHES = 12  # bits set for each entry of a signature
BITS = 20  # per entry; with 12 hashes, one entry in 14,000 is found by mistake
# Entries say that a term occurs at least so often; between steps the next one less 1 is the bound.
STEPS = np.array([1, 2, 3, 4, 6, 8, 12] + [2**k for k in range(4, 41)])
BATCH_TERMS = 1 << 20  # indexed together, unless one text alone has more
BLOCK_ROWS = 1024  # documents whose bounds are worked out together
QUERY_BYTES = 1 << 18  # texts of the queries that are answered in one pass

INDEX = "keys binary, lengths binary, bits long, slices binary, documents long, terms long, term string, holders long"


def terms(text: bytes) -> list[bytes]:
    """The text's terms in order: runs of letters, digits and characters beyond ASCII."""
    return text.translate(FOLD).split()


def positions(hashes: np.ndarray, step: np.ndarray | int, bits: int) -> np.ndarray:
    """The bits that stand for terms occurring at least ``STEPS[step]`` times, one row for each term."""
    mixed = (hashes + np.uint64(1) + np.asarray(step, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    first, stride = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return (first[:, None] + np.arange(HASHES, dtype=np.uint64) * stride[:, None]) % np.uint64(bits)


def _hash(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)


def _index_batch(keys: list[int], texts: list[list[bytes]]) -> Iterator[pd.DataFrame]:
    """Index rows of some documents: their signatures, then how many of them hold each term."""
    lengths = np.array([len(words) for words in texts], np.int64)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for words in texts for word in words), np.int64, lengths.sum())
    held, times = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(numbers) + ids, return_counts=True)
    doc, term = np.divmod(held, len(numbers))
    steps = np.searchsorted(STEPS, times, side="right")
    entries = np.bincount(doc, steps).astype(np.int64)
    hashes, names = _hash(list(numbers)), np.array(keys, np.int64)
    kind = np.frexp(entries)[1]  # documents with up to twice as many entries share a signature size
    blocks = []
    for one in np.unique(kind):
        members = np.flatnonzero(kind == one)
        for start in range(0, len(members), BLOCK_ROWS):
            rows = members[start : start + BLOCK_ROWS]
            column = np.full(len(texts), -1)
            column[rows] = np.arange(len(rows))
            bits = int(entries[rows].max()) * BITS
            slices = np.zeros((bits, len(rows)), bool)
            some = np.flatnonzero(column[doc] >= 0)
            for step in range(int(steps[some].max())):
                some = some[steps[some] > step]
                slices[positions(hashes[term[some]], step, bits), column[doc[some]][:, None]] = True
            packed = np.packbits(slices, axis=1).tobytes()
            blocks.append((names[rows].tobytes(), lengths[rows].tobytes(), bits, packed, len(rows), lengths[rows].sum()))
    yield _rows(pd.DataFrame(blocks, columns=["keys", "lengths", "bits", "slices", "documents", "terms"]))
    yield _rows(pd.DataFrame({"term": [word.decode() for word in numbers], "holders": np.bincount(term)}))


def _rows(some: pd.DataFrame) -> pd.DataFrame:
    return some.reindex(columns=[field.split()[0] for field in INDEX.split(", ")]).astype(object)


def build_index(keyed: DataFrame) -> DataFrame:
    """Index documents given as ``key`` (long) and ``text`` (binary).

    Returns two kinds of rows. Those with ``slices`` hold the signatures of up
    to ``BLOCK_ROWS`` documents; those with ``term`` say that ``holders`` more
    documents have that term. Documents without terms are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                words = terms(bytes(text))
                if words:
                    keys.append(key)
                    texts.append(words)
                    held += len(words)
                if held >= BATCH_TERMS:
                    yield from _index_batch(keys, texts)
                    keys, texts, held = [], [], 0
        if keys:
            yield from _index_batch(keys, texts)

    return keyed.mapInPandas(run, INDEX)


class Queries:
    """Some queries, each with a term at least; terms are weighted by how rare they are in the corpus."""

    def __init__(self, texts: list[list[bytes]]):
        counts = [Counter(words) for words in texts]
        self.numbers = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
        self.ids = [np.array([self.numbers[word] for word in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.int64) for c in counts]
        self.hashes = _hash(list(self.numbers))

    def weigh(self, holders: dict[bytes, int], documents: int, total: int) -> None:
        """Take over the corpus: how many documents hold each term, their number and all their terms."""
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(word, 0) + 1))) for word in self.numbers]
        self.weights = [np.array(rare, np.int64)[ids] * times for ids, times in zip(self.ids, self.times)]
        self.documents, self.total = documents, total

    def _long(self, lengths: np.ndarray) -> np.ndarray:
        """How far longer documents need more occurrences for the same score, in percent."""
        return 75 + 25 * lengths * self.documents // self.total

    def scores(self, words: list[bytes]) -> np.ndarray:
        """The exact score of one document for each query."""
        held = [(self.numbers[word], n) for word, n in Counter(words).items() if word in self.numbers]
        times = np.zeros(len(self.numbers), np.int64)
        for number, n in held:
            times[number] = n
        part = 1_000_000_000 * times // (1000 * times + 12 * self._long(np.array([len(words)])))
        starts = np.cumsum([0] + [len(ids) for ids in self.ids[:-1]])
        return np.add.reduceat(np.concatenate(self.weights) * part[np.concatenate(self.ids)], starts)

    def bounds(self, lengths: np.ndarray, bits: int, slices: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores of some documents, one row for each query."""
        reached = np.zeros((len(self.numbers), len(lengths)), np.int64)
        alive = np.arange(len(self.numbers))
        for step in range(len(STEPS)):
            both = slices[positions(self.hashes[alive], step, bits)]
            found = np.unpackbits(np.bitwise_and.reduce(both, axis=1), axis=1, count=len(lengths)).astype(bool)
            found &= reached[alive] == step
            reached[alive] += found
            alive = alive[found.any(axis=1)]
            if not alive.size:
                break
        times = np.r_[0, STEPS[1:] - 1, STEPS[-1] * 2][reached].astype(float)
        part = 1e9 * times / (1000 * times + 12 * self._long(lengths))
        return np.array([weights @ part[ids] for weights, ids in zip(self.weights, self.ids)])


def _bounded(index: DataFrame, queries: Queries, least: np.ndarray | None, top: int) -> DataFrame:
    """Documents whose bounds reach ``least``, or without it the ``top`` highest bounds of each task, as ``query``, ``key``, ``bound``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "key": [], "bound": []}).astype({"query": "int32", "key": "int64"})
        for batch in batches:
            for keys, lengths, bits, data in batch.itertuples(index=False):
                keys, lengths = np.frombuffer(keys, np.int64), np.frombuffer(lengths, np.int64)
                # A little more than the sum, so that rounding never lowers a bound.
                bounds = queries.bounds(lengths, bits, np.frombuffer(data, np.uint8).reshape(bits, -1)) * (1 + 1e-9)
                if least is None:
                    query, row = np.nonzero(bounds > 0)
                else:
                    query, row = np.nonzero((bounds > 0) & (bounds >= least[:, None]))
                found = pd.DataFrame({"query": query.astype("int32"), "key": keys[row], "bound": bounds[query, row]})
                if least is not None:
                    yield found
                else:
                    found = pd.concat([best, found]).sort_values("bound", ascending=False)
                    best = found.groupby("query").head(top)
        yield best

    return index.where("slices is not null").select("keys", "lengths", "bits", "slices").mapInPandas(
        run, "query int, key long, bound double"
    )


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """Exact scores of the documents whose ``key`` is ``wanted``, where they are above 0 and reach ``least``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([queries.scores(terms(bytes(text))) for text in batch["text"]]).reshape(len(batch), -1)
            row, query = np.nonzero((scores > 0) & (scores >= least))
            yield pd.DataFrame({"id": batch["id"].to_numpy()[row], "query": query, "score": scores[row, query]})

    found = docs.join(wanted.select("key").distinct(), "key", "left_semi").select("id", "text")
    return found.mapInPandas(run, "id long, query int, score long")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each query, with their ``rank``."""
    return scored.selectExpr("*", "row_number() over (partition by query order by score desc, id) as rank").where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``top`` documents of ``docs`` for each row of ``queries``, both with a ``text``.

    Returns ``item`` (the query's id), ``rank`` from 1, ``id`` (a whole number)
    and ``score``. Equal scores are ranked by id, missing ids first. Documents
    without any of the query's terms have no rank, so a missing or empty text is
    never found and finds nothing. Rows that repeat are documents and queries of
    their own. Other columns are not read.

    Queries are answered in passes over the signatures, each with a bounded size
    of query texts.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Equal keys of different documents do no harm: both are scored.
    keyed = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(id, text).alias("key"), data.alias("text"))
    index = stored(build_index(keyed.select("key", "text")), "search-index")
    documents, total = index.agg(F.sum("documents"), F.sum("terms")).first()
    size = queries.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    asked = queries.select(F.col(item).alias("item"), F.col(text).alias("text"))
    schema = f"{item} {queries.schema[item].dataType.simpleString()}, query int"
    results = []
    for part in range(parts if documents else 0):
        some = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        some = [(row["item"], words) for row in some if (words := terms((row["text"] or "").encode()))]
        if not some:
            continue
        block = Queries([words for _, words in some])
        known = spark.createDataFrame([(word.decode(),) for word in block.numbers], "term string")
        holders = index.where("term is not null").join(F.broadcast(known), "term").groupBy("term").agg(F.sum("holders"))
        block.weigh({word.encode(): n for word, n in holders.collect()}, documents, total)
        # The documents with the highest bounds give each query a score that its results must reach.
        ranked = _bounded(index, block, None, top).selectExpr(
            "query", "key", "row_number() over (partition by query order by bound desc) as rank"
        )
        # Stored, so that Spark knows how few they are before it plans the join with all documents.
        likely = stored(ranked.where(F.col("rank") <= top), "search-likely")
        first = _best(_scored(keyed, likely, block, np.ones(len(some), np.int64)), top)
        least = np.ones(len(some), np.int64)
        for row in first.where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        wanted = stored(_bounded(index, block, least, top), "search-candidates")
        best = _best(_scored(keyed, wanted, block, least), top)
        names = F.broadcast(spark.createDataFrame([(name, i) for i, (name, _) in enumerate(some)], schema))
        results.append(best.join(names, "query").select(item, F.col("rank").cast("int"), F.col("id").alias(id), "score"))
    if not results:
        return spark.createDataFrame([], f"{schema.split(',')[0]}, rank int, {id} long, score long")
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    return best
