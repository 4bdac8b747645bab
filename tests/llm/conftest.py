"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, size int, row string, band string, line string, "
          "copies int, item_id long, label string")


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def table(spark, rows):
    """Documents from ``(doc_id, text, lang, source)`` with extra columns that share names with helper columns."""
    return spark.createDataFrame([(*r, 7, "x", "x", "x", 9, 5, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, null ids and labels, ties."""
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [None, "", " \n\t ", "one", "two words", " ".join(base), " ".join(base), " ".join(near), "\n".join(base).upper(),
             " ".join(words(2, 40_000)), "%$# &&& ***", "ça va très bien ici 12"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[5], rows[1], (None, " ".join(base), "en", "s1"), (None, None, None, None)]
    return table(spark, rows).checkpoint()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
