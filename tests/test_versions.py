"""Tables written batch by batch: repeated and interrupted batches change nothing."""

from __future__ import annotations

import os

import pytest

from tests.conftest import canonical
from tidyledger.session import fresh_path
from tidyledger.sources.sinks import read_batches, write_batch
from tidyledger.sources.tables import read_table

VIEWS = ["typed", "late_arrivals", "daily_totals", "flag_counts", "duplicate_alerts", "cleaned", "quarantine"]


def rows(df) -> list:
    return canonical(tuple(r) for r in df.collect())


def test_a_repeated_batch_replaces_itself_only(spark):
    path, schema = fresh_path(spark, "batches"), "k long, v string"
    assert read_batches(spark, path, schema).collect() == []
    for batch_id, row in ((0, (1, "a")), (3, (2, "b")), (0, (1, "c"))):
        write_batch(spark.createDataFrame([row], schema), path, batch_id)
    assert rows(read_batches(spark, path, schema)) == [(1, "c", 0), (2, "b", 3)]
    assert rows(read_batches(spark, path, schema, before=3)) == [(1, "c", 0)]


@pytest.fixture
def halves(spark, tiny_dir):
    feed = read_table(spark, tiny_dir, "sale_feed")
    return feed.where("hash(record_id, ingested_at) % 2 = 0"), feed.where("hash(record_id, ingested_at) % 2 != 0")
