"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return them with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import lines, mixing, packing, quality, simhash
from tidyledger.llm.blocks import stored
from tidyledger.session import fresh_path
from tidyledger.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or are more likely bad than good.

    A missing or empty text fails them. Texts are counted once and stored with their counts.
    """
    counts = quality.text_counts(F.col("text"))
    counted = stored(
        docs.select(F.struct(*docs.columns).alias("doc"), counts.alias("counts")), "counted-documents",
        compression="zstd",  # whole texts, read twice more
    )
    model = quality.fit_votes(counted)
    return counted.where(quality.kept(F.col("counts"), model)).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of equal or similar lines.

    All documents stay; a missing text stays missing, and one without lines of its own becomes empty.
    """
    return _measured(lines.drop_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near-duplicates.

    Rows are told apart by id and text, so one of several rows with that id
    stays, and a document without an id stays if its group has no other.
    Documents are read twice rather than stored once more.
    """
    # Two hashes, as one alone would confuse different documents in a very large corpus.
    hashes = F.xxhash64("doc_id", "text").alias("hash"), F.xxhash64(F.lit(1), "doc_id", "text").alias("check")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *hashes).alias("row")
    groups = simhash.near_duplicates(docs.select(row, "text"), id="row", shingle=3, distance=2)
    first = groups.where("row = component_id").select("row.hash", "row.check")
    rows = docs.select(*hashes, F.struct(*docs.columns).alias("doc"))
    return rows.join(first, ["hash", "check"], "left_semi").dropDuplicates(["hash", "check"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw words from the sources so that they weigh 1, 2, 3 in turn.

    Documents whose text is missing or has no words are left out.
    """
    return _measured(mixing.mix_documents(docs, [1, 2, 3]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what the mix took into sequences of at most 1024 tokens.

    A missing or empty text is packed as the token that ends a document.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), room=1024)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir`` and store what each returns."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
