"""Ranked search against scoring every document; the texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tests.llm.conftest import table
from tillpoint.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_all = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((10 ** 9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:top])]
    return result


def check(spark, docs, items, top, **how):
    found = rank_documents(table(spark, [(i, t, None, None) for i, t in docs]),
                           spark.createDataFrame(items, "item_id long, text string"), top, **how).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(docs, items, top))


def test_ranks_equal_those_of_a_full_scan(spark):
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in "abcdefghijkl" for b in ("", "x", "É", "7", "zz")]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randint(0, 60))) for i in range(900)]
    docs += [(2000 + i, docs[i % 3][1]) for i in range(300)]  # many copies, so many ties
    items = [(i, text(rng.randint(0, 15))) for i in range(12)] + [(50, None), (51, "unknown words"), (None, "a b c")]
    check(spark, docs, items, 10)
    check(spark, docs, items, 25, queries_at_once=4, block_docs=100)


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, odd_docs.filter("doc_id = 5").first()["text"]), (1, "one TWO words"), (2, "")]
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    check(spark, docs, items, 8)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert rank_documents(no_docs, queries).collect() == []
    assert rank_documents(odd_docs, queries.limit(0)).collect() == []
