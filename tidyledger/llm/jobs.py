"""The corpus jobs: each applies one operator to a folder of tables.

``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import language, lines, mixing, packing, quality, search, shards, simhash, surrogates, urls, vectors
from tidyledger.llm.blocks import stored
from tidyledger.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    docs = _read(spark, folder, "documents")
    counted = stored(docs.select("doc_id", quality.text_counts(F.col("text")).alias("counts")), "quality-counts")
    counts, model = F.col("counts"), quality.fit_votes(counted)
    return counted.select(
        "doc_id",
        *[counts[name].alias(name) for name in quality.COUNTS],
        quality.base_failed(counts).alias("base_failed"),
        quality.kept(counts, model).alias("kept"),
    )


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that was not learned from. ``vocabulary`` is a
    sentencepiece file, ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR`` by default.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out), language.read_pieces(vocabulary))
    return language.identify(docs, model).withColumn("held_out", held_out)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens.

    ``vocabulary`` is a file of tokens and ranks, ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR`` by default.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_read(spark, folder, "documents"), vocabulary, room=1024)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes, with sources weighing 1, 2, 3 in turn."""
    docs = _read(spark, folder, "documents")
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), mixing.document_order("doc_id", "text").alias("order"),
            "doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
        ),
        "document-sizes",
    )
    sources = stored(mixing.weigh_sources(sized, [1, 2, 3]), "source-targets")
    pieces = mixing.draw_mix(sized.select("row", "order", "source", "size"), sources)
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    known = sources.withColumnRenamed("source", "name")
    return (
        sized.join(taken, "row", "left")
        .join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path and verdict."""
    return urls.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and group at a cosine of 0.98 within its label."""
    return vectors.near_duplicates(_read(spark, folder, "embeddings"), similarity=0.98)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that others, or itself, had before."""
    return lines.drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def documents_without_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for personal data.

    The key is new in each run unless given, so that surrogates can't be turned back.
    """
    return surrogates.replace_personal_data(_read(spark, folder, "documents"), key or os.urandom(32))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in one of 16 shards of nearly equal size, equal texts together.

    A missing text counts as an empty one. ``grown_shard`` is NULL, as this law
    deals documents anew when the number of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"),
    )
    placed = shards.assign_shards(docs, 16, together=F.col("same"), size=F.col("size"), order=["doc_id", "same"])
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
