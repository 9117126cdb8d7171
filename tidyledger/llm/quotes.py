"""Rebuilding conversations from messages that quote one another.

Mail and forum dumps often lack reply links, but replies quote what they answer.
Quoted passages are parsed with their nesting level, normalised and hashed, and
joined to the messages that first wrote them. A message answers the one that it
quotes at the shallowest level. The quotes are then no longer needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.blocks import stored

QUOTE = re.compile(r"(?:[ \t]*((?:>[ \t]?)+))?(.*)", re.DOTALL)
SAYS = re.compile(r"[^\n>]{0,200}(?:wrote|writes|schrieb|a écrit|escribió)[^\n]{0,40}:[ \t]*")  # introduces a quote
PARSED = "text string, own array<long>, quoted array<struct<level:int,hash:long>>"


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """Split a message into paragraphs with their quote level, 0 for its own words.

    ``>`` marks open levels, with or without blanks between them. A paragraph
    ends at an empty line or where the level changes.
    """
    found: list[tuple[int, list[str]]] = []
    last = None
    for line in text.split("\n"):
        marks, words = QUOTE.fullmatch(line).groups()
        level = (marks or "").count(">")
        if not words.strip():
            last = None
        elif level == last:
            found[-1][1].append(words)
        else:
            found.append((level, [words]))
            last = level
    return [(level, "\n".join(lines)) for level, lines in found]


def own_text(text: str) -> str:
    """The message without quotes and the lines that introduce them; all else stays as written."""
    lines, kept = text.split("\n"), []
    quoted = [bool(QUOTE.fullmatch(line)[1]) for line in lines]
    for i, line in enumerate(lines):
        following = next((j for j in range(i + 1, len(lines)) if lines[j].strip()), None) if SAYS.fullmatch(line) else None
        if not quoted[i] and not (following and quoted[following]):
            kept.append(line)
    return "\n".join(kept).strip("\n") if any(quoted) else text


def passage_hash(passage: str) -> int:
    """Equal for passages that differ only in white space, line breaks or case."""
    return xxhash.xxh64_intdigest(" ".join(passage.casefold().split())) - (1 << 63)


def _parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            parts = parse_quotes(text or "")
            own = [passage for level, passage in parts if not level]
            quoted = {(level, passage_hash(passage)) for level, passage in parts if level}
            rows.append((own_text(text or ""), [passage_hash(passage) for passage in own], sorted(quoted)))
        yield pd.DataFrame(rows, columns=["text", "own", "quoted"])


def _follow(replies: DataFrame) -> DataFrame:
    """The first message above each one, and how far up it is.

    ``replies`` has ``node`` and ``up``, NULL where a message answers none. Each
    round doubles the distance looked up, so a thread of a thousand replies
    takes ten.
    """
    here = replies.select("node", F.coalesce("up", "node").alias("up"), F.col("up").isNotNull().cast("long").alias("depth"))
    while True:
        here = stored(here, "reply-chains")
        # Only messages whose ancestor answers another one have further to go.
        above = here.where("depth > 0").select(F.col("node").alias("middle"), F.col("up").alias("top"), F.col("depth").alias("more"))
        going = here.where("depth > 0").join(above, F.col("up") == F.col("middle"), "left")
        if not going.where("more is not null").limit(1).count():
            return here
        here = here.where("depth = 0").unionByName(
            going.select("node", F.coalesce("top", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        )


def rebuild_conversations(messages: DataFrame, scope: str, order: str, text: str = "text") -> DataFrame:
    """Order messages by reply and remove the quotes.

    ``scope`` is the mailbox or forum in which quotes are looked up, and
    ``order`` a number that rises with time within it; together they identify a
    message. A quote refers to the first earlier message with that passage. Of
    several quoted messages, the parent is the one quoted at the shallowest
    level, then with most passages, then the latest.

    Returns a row per input row: ``scope``, ``order``, ``reply_to`` (NULL for a
    message that answers none), ``conversation``, the ``order`` of its first
    message, ``depth``, the number of replies since then, and ``text`` without
    quotes, empty where it was missing. Rows that repeat an identity are replies
    of their own to the same parent; in a NULL ``scope`` or ``order`` nothing is
    linked. Other columns are not read.
    """
    parse = F.pandas_udf(_parse, PARSED)
    parsed = stored(
        messages.select(F.col(scope).alias("scope"), F.col(order).alias("order"), parse(F.col(text)).alias("parsed")), "messages"
    ).select("scope", "order", "parsed.*")
    first = (
        parsed.select("scope", F.explode("own").alias("hash"), "order")
        .groupBy("scope", "hash")
        .agg(F.min("order").alias("written"))
    )
    quoted = parsed.select("scope", "order", F.explode("quoted").alias("quote")).select("scope", "order", "quote.*").distinct()
    parents = (
        quoted.join(first, ["scope", "hash"])
        .where("written < order")
        .groupBy("scope", "order", "level", "written")
        .count()
        .groupBy("scope", "order")
        .agg(F.max(F.struct(-F.col("level"), "count", "written"))["written"].alias("reply_to"))
    )
    node = F.struct("scope", "order")
    known = parsed.select("scope", "order").dropna().distinct().join(parents, ["scope", "order"], "left")
    replies = known.select(node.alias("node"), F.when(F.col("reply_to").isNotNull(), F.struct("scope", F.col("reply_to").alias("order"))).alias("up"))
    chains = _follow(replies).select("node.scope", "node.order", F.col("up.order").alias("conversation"), "depth")
    placed = known.join(chains, ["scope", "order"])
    return parsed.join(placed, ["scope", "order"], "left").select(
        F.col("scope").alias(scope), F.col("order").alias(order), "reply_to",
        F.coalesce("conversation", "order").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("text").alias(text),
    )
