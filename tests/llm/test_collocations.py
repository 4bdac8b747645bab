"""Collocations against a count of every phrase; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.conftest import table
from tillpoint.llm import collocations
from tillpoint.llm.collocations import mine_collocations


def brute_force(rows, longest, least, top=None):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(f[q] >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q in found if len(q) > len(p)):
                continue
            cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((lang, " ".join(p), a, f[p[:cut[1]]], f[p[cut[1]:]], totals[lang], cut[0]))
        rows.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        result += [(r[0], i + 1, *r[1:]) for i, r in enumerate(rows[:top])]
    return sorted(result)


def check(spark, rows, longest=5, least=6, **how):
    docs = table(spark, [(i, text, lang, None) for i, (text, lang) in enumerate(rows)])
    found = mine_collocations(docs, longest, least, **how).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, longest, least, how.get("top"))
    return found


def test_every_frequent_phrase_is_found_whatever_the_sample_holds(spark):
    rng = random.Random(3)
    rows = [(None, "en"), ("", None), ("one", "en"), (" . ,, ! ", "de"), ("No no NO no no no no no no no.", "de")]
    for _ in range(250):
        words = []
        while rng.random() < 0.9:
            words += rng.choice(["The cat", "sat on the mat,", "a big red bus", "à la carte", "x", "y", "z\t", "red.", "bus\n"]).split(" ")
        rows.append((" ".join(words), rng.choice(["en", "en", "fr", None, "und"])))
    # Phrases of a few documents only, which a sample of documents easily misses.
    rows += [("over the hills and far away " * 7, "fr"), ("over the hills and far away " * 7, "de")]
    for sample in (0.0, 0.2, 1.0):
        assert len(check(spark, rows, sample=sample)) > 20
    check(spark, rows, longest=3, least=9, top=4)


def test_odd_rows(spark, odd_docs, no_docs):
    assert mine_collocations(no_docs).collect() == []
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    found = mine_collocations(odd_docs, longest=3, least=3).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 3, 3)


def test_only_phrases_that_may_get_a_rank_have_their_text_read(spark, monkeypatch):
    asked = []
    read = collocations.phrase_texts

    def counted(docs, keys, longest):
        asked.append(keys.count())
        return read(docs, keys, longest)

    monkeypatch.setattr(collocations, "phrase_texts", counted)
    rows = [(f"a{i} b{i}. " * (6 + i), "en") for i in range(30)]
    check(spark, rows, top=3)
    assert asked == [3]
