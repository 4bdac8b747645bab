"""Basket reports against self-join reference SQL."""

from __future__ import annotations

import pytest
from tillpoint import runs


def test_itemset_subsets_are_listed(spark, sf001):
    rows = runs.frequent_itemsets(spark, sf001).collect()
    counts = {tuple(r["items"]): r["invoices"] for r in rows}
    for items, c in counts.items():
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1:]
            if sub:
                assert counts[sub] >= c
