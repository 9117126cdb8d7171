"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Lines within two edits of each other are found by a segment join. Each line is
indexed by three segments: its start, a middle part and its end. Two edits spare
at least one of them. If they spare the start or the end, the similar line has
the same; else one edit lies in each, and the middle part has moved by one
character at most. So every line probes the index with five substrings. Pairs
that meet are verified by Spark's edit distance, which stays within a band.

Only hashes are shuffled for this; the text of a line is read again when it has
met another. In short lines two edits change too much, so these are removed only
where they repeat exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import components, stored

EDITS = 2
SHORTEST = 20  # characters; shorter lines are compared for equality only
WORD = r"[\p{L}\p{N}]"  # lines without any, such as blank ones and rules, only divide a text
LETTERS = "etaonisrhldcumf"


def segment_size(length: Column) -> Column:
    """Length of the segments; steps of about an eighth let similar lengths share it."""
    step = F.pow(F.lit(2), F.floor(F.log2(length)) - 3)
    return F.floor((length - length % step) / 3).cast("int")


def index_keys(line: Column, length: Column) -> Column:
    """The keys under which a line is found: its start, middle and end."""
    size = segment_size(length)
    return F.array(*[_key(i, F.substring(line, start + 1, size)) for i, start in enumerate((F.lit(0), size, length - size))])


def probe_keys(line: Column, length: Column) -> Column:
    """The keys to look up for lines as long as this or up to two characters shorter."""

    def keys(size: Column) -> Column:
        middle = [_key(1, F.substring(line, size + 1 + shift, size)) for shift in (-1, 0, 1)]
        return F.array(_key(0, F.substring(line, F.lit(1), size)), *middle, _key(2, F.substring(line, length - size + 1, size)))

    size, smaller = segment_size(length), segment_size(length - EDITS)
    return F.when(size == smaller, keys(size)).otherwise(F.concat(keys(size), keys(smaller)))


def _key(number: int, part: Column) -> Column:
    return F.xxhash64(F.lit(number), part)


def _measures(line: Column) -> Column:
    """The length and the counts of fifteen frequent letters, modulo 16, in four bits each."""
    size = F.octet_length(line)
    values = [F.length(line), *[size - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS]]
    return reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft((n % 16).cast("long"), 4 * i) for i, n in enumerate(values)])


def _may_match(asked: Column, found: Column) -> Column:
    """Whether the line found can be within reach, and is not the longer one.

    An edit changes two of the measures by one at most.
    """

    def change(i: int) -> Column:
        return F.pmod(F.shiftright(asked, 4 * i).bitwiseAND(15) - F.shiftright(found, 4 * i).bitwiseAND(15), F.lit(16))

    apart = [F.least(change(i), 16 - change(i)) for i in range(len(LETTERS) + 1)]
    return (change(0) <= EDITS) & (reduce(lambda x, y: x + y, apart) <= 2 * EDITS)


def line_keys() -> list[Column]:
    """What :func:`similar_lines` needs to know of each ``line``, with its hash as ``node``."""
    line, length = F.col("line"), F.length("line")
    return [
        F.xxhash64("line").alias("node"), _measures(line).alias("measures"),
        index_keys(line, length).alias("found_by"), probe_keys(line, length).alias("asks"),
    ]


def similar_lines(lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """Pairs of different lines at most ``EDITS`` edits apart, as ``node`` and ``root``.

    ``lines`` has ``line``, at least ``SHORTEST`` characters long; lines may
    repeat. ``keyed`` has the :func:`line_keys` of the same lines. The lines'
    hashes (``xxhash64``) stand for them in the result.
    """
    # However often a line repeats, it is indexed and asks once.
    once = keyed.select("node", "measures", "found_by", "asks").distinct()
    index = once.select(F.explode("found_by").alias("key"), F.col("node").alias("root"), F.col("measures").alias("found"))
    asked = once.select(F.explode("asks").alias("key"), "node", "measures")
    same_length = F.col("measures").bitwiseXOR(F.col("found")).bitwiseAND(15) == 0
    # Lines of one length would find each other; one direction is enough.
    ordered = F.when(same_length, F.col("node") > F.col("root")).otherwise(True)
    met = asked.join(index, "key").where(ordered & _may_match(F.col("measures"), F.col("found")))
    pairs = stored(met.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "line-pairs")
    wanted = pairs.select("node").union(pairs.select("root")).distinct()
    texts = lines.select(F.xxhash64("line").alias("node"), "line").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    texts = stored(texts, "line-texts")
    other = texts.select(F.col("node").alias("root"), F.col("line").alias("other"))
    apart = F.levenshtein(F.col("line"), F.col("other"), EDITS)  # -1 beyond the limit
    return pairs.join(texts, "node").join(other, "root").where(apart >= 0).select("node", "root")


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: all but the first of each group of equal or similar lines.

    First means the lowest ``id``, then the lowest line. Groups are transitive.
    Lines under ``SHORTEST`` characters are grouped only with equal ones.
    Returns ``doc``, which :func:`document_key` gives, and ``repeated``, an
    array of line numbers from 0; documents that keep all lines are left out.
    """
    split = docs.select(document_key(id, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("number", "line"))
    long = F.length("line") >= SHORTEST
    lines = split.where(long | F.col("line").rlike(WORD))
    # A second hash, as one alone would confuse different lines in a very large corpus.
    check, place = F.xxhash64(F.lit(1), "line").alias("check"), F.struct("doc", "number").alias("place")
    places = stored(lines.select(check, place, long.alias("long"), *line_keys()), "line-places")
    groups = components(stored(similar_lines(split.where(long).select("line"), places.where("long")), "similar-lines"))
    equal = places.groupBy("node", "check").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    grouped = equal.join(groups, "node", "left").where("copies > 1 or component is not null")
    alike = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    repeated = grouped.join(alike, "component", "left").select("node", "check", F.coalesce("lowest", "first").alias("first"))
    return (
        places.join(repeated, ["node", "check"])
        .where("place != first")
        .groupBy("place.doc")
        .agg(F.collect_set("place.number").alias("repeated"))
    )


def document_key(id: str, text: str) -> Column:
    """Tells documents apart, also where ids repeat; rows equal in both columns count as one."""
    return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("hash"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove repeated lines from every text; all rows and columns stay.

    A text all of whose lines are repeated becomes empty, and a missing one
    stays missing. Lines without a letter or digit are kept.
    """
    found = repeated_lines(docs, id, text).withColumnRenamed("doc", "key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), document_key(id, text).alias("doc"))
    lines = F.split(F.col("row")[text], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    cleaned = F.when(F.col("repeated").isNull(), F.col("row")[text]).otherwise(
        F.array_join(F.transform(F.arrays_zip(kept.alias("i")), lambda k: F.get(F.col("lines"), k["i"])), "\n")
    )
    joined = rows.join(found, F.col("doc").eqNullSafe(F.col("key")), "left").withColumn("lines", lines)
    return joined.select(*[cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
