"""Near duplicates, shared lines and benchmark leaks against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

from tests.llm.conftest import table, words
from tillpoint.llm.decontamination import find_contained
from tillpoint.llm.line_dedup import remove_widespread_lines
from tillpoint.llm import near_dedup
from tillpoint.llm.near_dedup import near_duplicates


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}
    return runs or ({tuple(found)} if found else set())


def brute_groups(rows, width, percent):
    sets, group = {i: shingles(t, width) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group, sets


def test_near_duplicates_equal_brute_force(spark):
    rows, n = [], 0
    for text in range(12):  # groups of variants of one text, with more and more changed words
        base = words(text, 30 + 20 * text)
        for variant in range(8):
            own = [f"new{variant}" if variant and i % (90 - 10 * variant) == 5 else w for i, w in enumerate(base)]
            rows.append((n := n + 1, " ".join(own)))
    group, sets = brute_groups(rows, 3, 85)
    found = near_duplicates(table(spark, [(i, t, "en", "s") for i, t in rows]), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in found)


def test_near_duplicates_beside_the_hubs_of_a_large_group(spark):
    base = words(3, 200)
    changed = lambda places: " ".join(f"new{i}" if i in places else w for i, w in enumerate(base))
    rows = [(i, changed({10 + i})) for i in range(20)]  # near to each other, and to none of the next
    for pair in range(6):  # near to each other only
        places = {40 + 3 * pair + 20 * i for i in range(7)}
        rows += [(100 + pair, changed(places)), (200 + pair, changed(places | {5}))]
    group, _ = brute_groups(rows, 3, 85)
    assert set(group.values()) == {0, *range(100, 106)}
    # With one value a band, nearly all texts share both bands.
    found = near_duplicates(table(spark, [(i, t, "en", "s") for i, t in rows]), 3, 85, permutations=1, rows=1, hubs=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_near_duplicates_among_texts_made_of_the_same_parts(spark):
    """No shingle tells two similar texts from the others, as each part stands in half of them."""
    parts, rows = [words(50 + part, 60) for part in range(6)], []
    for n, chosen in enumerate(itertools.combinations(parts, 3)):
        text = [w for part in chosen for w in part]
        rows += [(n, " ".join(text)), (100 + n, " ".join(text[:-1]))]
    group, _ = brute_groups(rows, 3, 85)
    assert set(group.values()) == set(range(20))
    found = near_duplicates(table(spark, [(i, t, "en", "s") for i, t in rows]), 3, 85, permutations=1, rows=1, hubs=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_texts_of_one_template_are_not_all_compared(spark, monkeypatch):
    """Forms that differ in seven of 300 words are no near duplicates, but some are filled in alike."""
    base, rng, rows, compared = words(9, 300), random.Random(9), [], []
    for form in range(600):
        own = {p: f"own{form}x{p}" for p in rng.sample(range(300), 7)}
        for copy in range(2 if form % 10 == 0 else 1):
            own |= {rng.randrange(300): "again"} if copy else {}
            rows.append((1000 * copy + form, " ".join(own.get(p, w) for p, w in enumerate(base))))
    confirm = near_dedup.similar_pairs
    monkeypatch.setattr(near_dedup, "similar_pairs", lambda docs, sets, pairs, *how: (
        compared.append(pairs.count()), confirm(docs, sets, pairs, *how))[1])
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, [(i, t, "en", "s") for i, t in rows]), 3, 85).collect()}
    assert sum(compared) < 40 * len(rows)
    assert all(c % 1000 == i % 1000 for i, c in found.items())
    assert sum(found[1000 + form] == form for form in range(0, 600, 10)) >= 54


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs, 3, 85).collect()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert len(found) == odd_docs.count()
    assert groups == {i: 5 if i in (5, 6, 7, 8) else i for i in range(12)}
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is None and r.n_shingles) == \
        [(118, 5, False)]
    assert near_duplicates(no_docs).count() == 0


def test_shared_lines_stay_once(spark, odd_docs, no_docs):
    rows = [(i, f"own {i}\nshared line \n\nrare\nend", "en", f"s{i % 7}") for i in range(30)]
    rows = [(i, t.replace("rare", "rare" if s < "s3" else f"r{i}"), x, s) for i, t, x, s in rows]
    found = {r.doc_id: r for r in remove_widespread_lines(table(spark, rows), "source", 5).collect()}
    for i, text, _, _ in rows:
        lines = [x for x in text.split("\n") if i == 0 or x.strip() not in ("shared line", "end")]
        assert (found[i].text, found[i].n_lines, found[i].n_removed) == ("\n".join(lines), 5, 5 - len(lines))
    odd = remove_widespread_lines(odd_docs, "source", 5).collect()
    assert Counter((r.doc_id, r.text) for r in odd) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert remove_widespread_lines(no_docs, "source").count() == 0


def test_leaks_equal_brute_force(spark, odd_docs, no_docs):
    items = [(i, " ".join(words(100 + i, 8 + 3 * i))) for i in range(12)] + [(50, None), (51, "too short an item"), (3, None)]
    quotes, rows = defaultdict(str), []
    for i, text in items[:12]:
        part = text.split() if i % 3 else text.upper().split()[: len(text.split()) * 9 // 10]
        quotes[i % 5] += "\n" + " ".join(part) + "\n"
    quotes[4] += "too SHORT\nan item "
    for d in range(10):
        rows.append((d, " ".join(words(d, 300)) + quotes.get(d, "") + " ".join(words(d + 50, 200)), "en", "s"))
    table_of_items = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for i, text in items:
        width = min(5, len((text or "").split()))
        own = shingles(text, width) if width else set()
        expected |= {(d, i) for d, t, _, _ in rows if own and len(own & shingles(t, width)) * 100 >= 80 * len(own)}
    found = find_contained(table(spark, rows), table_of_items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 8
    by_shuffle = find_contained(table(spark, rows), table_of_items, most_rows=0)
    assert {(r.doc_id, r.item_id) for r in by_shuffle.collect()} == expected
    assert find_contained(odd_docs, table_of_items).count() == 0
    assert find_contained(no_docs, table_of_items).count() == 0 == find_contained(odd_docs, table_of_items.limit(0)).count()
