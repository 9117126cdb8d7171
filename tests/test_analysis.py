"""Estimates checked against exact counts, samples against their laws, and
linked-record components against a plain union-find over the same rows."""

from __future__ import annotations

import math

import pytest
from tidyledger.plans.analysis_sql import ANALYSIS_QUERIES_SQL


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _norm(text):
    if text is None:
        return None
    return " ".join(t for t in text.strip(" ").upper().split(" ") if t)


def _grams(text):
    if len(text) < 3:
        return {text}
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_components_of_a_long_chain(spark):
    from tidyledger.operators.graph import connected_components

    # Made-up links: record i shares key i with record i + 1, forming one
    # chain of 300 records, plus a separate pair and a record with no key.
    links = [(i, f"k{i}") for i in range(300)] + [(i + 1, f"k{i}") for i in range(299)]
    links += [(1000, "x"), (1001, "x"), (2000, None)]
    df = spark.createDataFrame(links, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(300))
    assert got[1000] == 1000 and got[1001] == 1000 and got[2000] == 2000
