"""Repeated passages against a brute-force search on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.conftest import table, words
from tillpoint.llm.repeated_passages import remove_repeated_passages


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = [[tuple(t[i:i + length]) for i in range(len(t) - length + 1)] for t in texts]
    seen = Counter(w for s in starts for w in s)
    result = []
    for text, own in zip(texts, starts):
        gone = {j for i, w in enumerate(own) if seen[w] > 1 for j in range(i, i + length)}
        result.append((len(text), len(gone), " ".join(w for j, w in enumerate(text) if j not in gone)))
    return result


def check(spark, texts, length=12, anchor=4, **how):
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    rows = remove_repeated_passages(docs, length, anchor, **how).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == brute_force(texts, length)


def test_passages_of_many_lengths_and_periods(spark):
    rng = random.Random(5)
    passages = [words(100 + n, n) for n in (11, 12, 13, 25, 40)]
    texts = [None, "", " \n ", "short", " ".join(["tick"] * 30), "tick tock " * 9, "tick tock " * 40]
    for i in range(60):
        text = words(i, rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)[rng.randint(0, 2):]
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    texts += texts[20:24]
    check(spark, texts)
    check(spark, texts, block_bytes=500)


def test_odd_rows(spark, odd_docs, no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
    rows = remove_repeated_passages(odd_docs).collect()
    texts = [r.text for r in odd_docs.collect()]
    assert sorted((r.n_words, r.n_removed, r.text) for r in rows) == sorted(brute_force(texts, 50))
