"""URL filtering: curated rules first, a classifier for the URLs they leave open.

Rules name a host with all its subdomains and the start of a path. URLs that
rules decide also serve as the labelled table from which a logistic regression
on hashed character n-grams of host and path learns to judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LABELLED = 20_000  # URLs to learn from at most
GRAM = 4
BUCKETS = 1 << 14


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty where it is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def best_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, as ``rule`` and ``verdict``; NULL if none fits.

    ``rules`` maps a host followed by the start of a path, like
    ``example.com/en/``, to a verdict. They become one expression, so this suits
    curated lists of up to a few hundred.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules.items(), key=lambda item: len(item[0])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams with the ends marked; digits count as equal."""
    padded = F.concat(F.lit(mark), F.translate(text, "123456789", "000000000"), F.lit(mark))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(GRAM))))


def judge_urls(pages: DataFrame, rules: dict[str, str], id: str = "page_id", url: str = "url") -> DataFrame:
    """Give every URL a verdict, ``allow`` or ``block``.

    Returns a row per input row: ``id``, ``host``, ``path``, ``rule`` (NULL if
    none fits), ``verdict`` and ``block_chance``, the classifier's probability.
    It learns from at most ``LABELLED`` different URLs that rules decide, picked
    by hash. If rules decide none, or all alike, there is nothing to learn and
    the rest is allowed. Other columns are not read.
    """
    host, path = split_url(F.col(url))
    parted = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path"))
    known = best_rule(F.col("host"), F.col("path"), rules)
    parted = parted.withColumn("known", known).withColumn("grams", F.concat(_grams(F.col("host"), "^"), _grams(F.col("path"), "/")))
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(parted)
    labelled = (
        hashed.where("known is not null")
        .select("host", "path", "features", (F.col("known.verdict") == BLOCK).cast("double").alias("label"))
        .dropDuplicates(["host", "path"])
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(LABELLED)
        .cache()
    )
    chance = F.lit(0.0)
    if labelled.select("label").distinct().count() == 2:
        model = LogisticRegression(maxIter=30, regParam=0.001, probabilityCol="chances").fit(labelled)
        hashed = model.transform(hashed)
        chance = vector_to_array("chances")[1]
    labelled.unpersist()
    learned = F.when(F.col("block_chance") >= 0.5, BLOCK).otherwise(ALLOW)
    return hashed.withColumn("block_chance", chance).select(
        F.col("id").alias(id), "host", "path", "known.rule", F.coalesce("known.verdict", learned).alias("verdict"), "block_chance"
    )
