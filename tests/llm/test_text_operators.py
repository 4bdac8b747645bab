"""Main text, quality, language, scores, token ids, licences and the mix on small and odd rows."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np

from tests.llm.conftest import table, words
from tillpoint.llm import language_id, token_store
from tillpoint.llm.license_scan import scan_licenses
from tillpoint.llm.lm_scoring import backoff_scores
from tillpoint.llm.main_text import extract_main_text, main_text
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.quality_rules import quality_verdicts
from tillpoint.llm.runs import default_tokenizer
from tillpoint.sources.tables import new_table_path


def test_main_text_leaves_the_article(spark):
    body = "<p>First &amp; best sentence, with   <b>bold</b> text.<p>Second one.\nIt goes on, and on."
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/a>Menu</a></ul></nav>"
            f"<div class=ad>Buy now, it is cheap.</div><article><h1>Title</h1>{body}<div class='comments'><p>Me too, I say."
            f"</div></article><aside>More</aside><form><input>Name</form><footer>&copy; us</footer>")
    text = "Title\nFirst & best sentence, with bold text.\nSecond one. It goes on, and on."
    assert main_text(page) == text
    assert main_text(page.replace("article", "div").replace("<h1>Title</h1>", "")) == text.removeprefix("Title\n")
    pages = spark.createDataFrame([(1, "u", page, 3), (1, "u", page, 3), (2, None, None, 3), (None, "", "", 3)],
                                  "page_id long, url string, html string, text int")
    assert sorted(r.n_chars for r in extract_main_text(pages).collect()) == [0, 0, len(text), len(text)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_main_text_of_articles_with_names_of_other_parts():
    text = "A first sentence, and more of it.\nA second one, which is longer, ends here."
    body = "".join(f"<p>{x}</p>" for x in text.split("\n"))
    rest = "<div class='comments'><article class=comment><p>Me too, I say.</p></article></div>"
    for page in (f"<article class='post has-sidebar'>{body}{rest}</article>",
                 f"<main><article class='post has-sidebar'>{body}</article>{rest}</main>",
                 f"<div class='content with-sidebar'><article>{body}</article></div>{rest}",
                 f"<div id='search-result-page'><div>{body}</div></div><div class=sidebar>More, and more.</div>"):
        assert main_text(f"<html><body>{page}</body></html>") == text


def test_main_text_of_articles_with_short_blocks():
    long = "A sentence of an article, which is long. " * 8
    body = (f"<h1>Soup</h1><p>{long}</p><ul><li>2 eggs<li>salt</ul><div><p>{long}</p></div><table><tr><td>1<td>20</table>"
            "<ul><li><a href=/a>Part one</a><li><a href=/b>Part two</a></ul>")
    text = "\n".join(["Soup", long.strip(), "2 eggs", "salt", long.strip(), "1", "20", "Part one", "Part two"])
    menu = "<div><a href=/>Home</a></div>"
    for tag in ("article", "div"):
        assert main_text(f"<body>{menu}<{tag}>{body}<nav>Next</nav><form>Name</form></{tag}>{menu}</body>") == text


def test_main_text_of_pages_in_forms_with_stray_quotes_and_chapters():
    text = "The first long sentence of the story, with commas and a point. And another one follows it, as they do."
    box = "<form><label>Your mail address</label><input></form>"
    for page in (f"<form action='/'><div class=menu>Home</div><article><p>{text}</p>{box}<p>The end.</p></article></form>",
                 f"<form><nav>Home</nav><div><p>{text}</p><p>The end.</p></div></form>",
                 f"<article><p class=\"x\"\">{text}</p><p title=\"5\" tall\">The end.</p></article>",
                 f"<article><p>{text}</p><section id='social-policy'>The end.</section>"
                 f"<div class='share-buttons'>Tell your friends</div></article>"):
        assert main_text(page) == f"{text}\nThe end."


def test_main_text_of_deep_pages_takes_no_longer():
    for tag in ("div", "article", "p><x"):
        start = time.process_time()
        assert main_text(f"<{tag}>word, " * 100_000).count("word") > 0
        main_text("<div>" * 100_000 + "</em-dash>" * 100_000)
        assert time.process_time() - start < 15


def test_quality_measures_equal_brute_force(spark, odd_docs, no_docs):
    def brute(text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(found, found[1:], found[2:]))
        again = {j for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))

    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_verdicts(odd_docs)
    assert Counter((r[0], tuple(r[1:])) for r in found.select("doc_id", *measures).collect()) == \
        Counter((r.doc_id, brute(r.text)) for r in odd_docs.collect())
    rows = [(i, " ".join(words(i, 80)) + (" ### $$$ %%%" * 20 if i % 20 == 0 else ""), "en", "s") for i in range(200)]
    kept = {r.doc_id for r in quality_verdicts(table(spark, rows)).filter("kept").collect()}
    assert kept == {i for i in range(200) if i % 20}
    assert quality_verdicts(no_docs).count() == 0


def test_languages_of_held_out_documents(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.learn_languages(docs.filter(~language_id.held_out()))
    tested = docs.filter(language_id.held_out()).select("doc_id", "lang")
    pairs = tested.join(language_id.identify_language(docs, model), "doc_id").select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in pairs) >= 0.97 * len(pairs) > 0
    odd = language_id.identify_language(odd_docs, model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {None, 0, 1, 2, 10} and all(0 <= r.score <= 1 for r in odd)
    assert language_id.identify_language(no_docs, model).count() == 0
    untaught = language_id.identify_language(odd_docs, language_id.learn_languages(no_docs))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_suffix_automaton_reads_exactly_the_substrings():
    text = np.array([2, 3, 2, 3, 3, 2, 4, 2, 3], np.uint8)
    automaton, inside = language_id.suffix_automaton(text, 5), {tuple(text[i:j]) for i in range(9) for j in range(i, 10)}
    for run in [(a, b, c) for a in (2, 3, 4) for b in (2, 3, 4) for c in (2, 3, 4)]:
        state, read = 0, 0
        for symbol in run:
            state = int(automaton.step(state, symbol))
            if not state:
                break
            read += 1
        assert (read == 3) == (run in inside)


def test_languages_with_thousands_of_letters(spark):
    """Two made-up languages share a script and differ in rare letters only."""
    script = [chr(0x4E00 + i) for i in range(3000)]
    text = lambda seed, letters: "".join(random.Random(seed).choices(letters, k=4000))
    rows = [(i, text(i, script[i % 2::2]), "ab"[i % 2], "s") for i in range(12)]
    model = language_id.learn_languages(table(spark, rows))
    tested = table(spark, [(i, text(100 + i, script[2000 + i % 2::2])[:20], None, "s") for i in range(20)])
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in language_id.identify_language(tested, model).collect())


def test_phrase_counts_equal_brute_force():
    sample, text = ("".join(random.Random(seed).choices("abc", k=n)) for seed, n in ((1, 60), (2, 250)))
    phrases, begin = 1, 0
    for end in range(1, len(text) + 1):
        if text[begin:end] not in sample:
            phrases, begin = phrases + 1, end - 1
    symbols = lambda letters: np.array([ord(x) - ord("a") + 2 for x in letters], np.int32)
    found = language_id.count_phrases(symbols(text)[:, None], np.array([len(text)]),
                                      language_id.suffix_automaton(symbols(sample), 5))
    assert found.tolist() == [phrases]


def test_backoff_scores_equal_brute_force(spark, odd_docs, no_docs):
    rows = [(i, " ".join(words(i % 4, 30)[: 10 + i]), "en", "s") for i in range(12)]
    for order in (1, 2, 3, 4):
        # Texts begin with as many marks as a context has words.
        texts = {i: [None] * (order - 1) + t.split() for i, t, _, _ in rows}
        own = {i: Counter(tuple(t[end - n:end]) for end in range(order, len(t) + 1) for n in range(1, order + 1))
               for i, t in texts.items()}
        grams = sum(own.values(), Counter())
        total = sum(n for gram, n in grams.items() if len(gram) == 1)

        def score(i, gram):
            if len(gram) == 1:
                return grams[gram] / total
            context = len(rows) if gram[-2] is None else grams[tuple(x for x in gram[:-1])]
            elsewhere = grams[gram] - own[i][gram]
            return elsewhere / context if elsewhere else 0.4 * score(i, gram[1:])

        found = backoff_scores(table(spark, rows), order).collect()
        assert sorted(found) == sorted(backoff_scores(table(spark, rows), order, block_bytes=200).collect())
        assert len(found) == len(rows)
        for r in found:
            text = texts[r.doc_id]
            logs = [math.log(score(r.doc_id, tuple(text[end - order:end]))) for end in range(order, len(text) + 1)]
            assert math.isclose(r.log_score, sum(logs) / r.n_words) and r.n_words == len(logs)
    odd = backoff_scores(odd_docs).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r.doc_id for r in odd_docs.collect())
    assert Counter(r.doc_id for r in odd if r.n_words == 0) == {0: 1, 1: 2, 2: 1, None: 1}
    assert all((r.log_score is None) == (r.n_words == 0) for r in odd)
    assert backoff_scores(no_docs).count() == 0


def test_token_store_round_trip(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = new_table_path(spark, "ids")
    token_store.write_token_store(odd_docs, path, default_tokenizer(), 2, segment_ids=500)
    found = token_store.read_documents(spark, path).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(default_tokenizer()), 0
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    for row, stored in zip(rows, found, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(stored) == (row.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    token_store.write_token_store(no_docs, path + "-none", default_tokenizer(), 2)
    assert token_store.read_documents(spark, path + "-none").count() == 0


def test_any_id_is_read_alone():
    ids = np.random.default_rng(3).integers(0, 70_000, 3_000) * np.random.default_rng(4).integers(0, 2, 3_000)
    levels = token_store.encode_ids(ids)
    assert (token_store.decode_ids(levels) == ids).all()
    assert [token_store.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_license_labels(spark, odd_docs, no_docs):
    texts = ["x All Rights\nReserved. y ALL-rights reserved", "Licensed under CC BY-NC 4.0.", "released under the MIT License!",
             "the license of this software and the work", "under the GNU General Public License, version 3"]
    found = scan_licenses(table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (2, 1, 5, "reserved"), (1, 2, 2, "cc-by"), (0, None, None, ""), (0, None, None, ""), (1, 3, 3, "gpl")]
    assert [r.labels for r in found] == ["reserved", "cc-by,cc-by-nc-4.0", "mit", "", "gpl,gpl-3.0"]
    told_apart = {
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
        "licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "licensed under the GNU Lesser General Public License, version 3": "gpl",
        "Licensed under the Apache License, Version 1.1": ""}
    found = scan_licenses(table(spark, [(i, t, "en", "s") for i, t in enumerate(told_apart)])).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(told_apart.values())
    assert scan_licenses(odd_docs).filter("labels <> ''").count() == 0 == scan_licenses(no_docs).count()


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(words(i, 5 + i % 90)), "en", f"s{min(i % 11, 4)}" if i % 13 else None) for i in range(900)]
    found = mix_sources(table(spark, rows), [5, 2, 1]).select("*", "row.source").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.source_size >= r.size
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 5 for s in sizes)
    free = {s: target[s] / w for s, w in zip(sorted(x for x in sizes if x) + [None], [5, 2, 1] * 3) if target[s] < 1.999 * sizes[s]}
    assert max(free.values()) - min(free.values()) < 1e-6
    again = mix_sources(table(spark, rows[::-1]), [5, 2, 1]).select("doc_id", "copies").collect()
    assert sorted(again) == sorted((r.doc_id, r.copies) for r in found)
    long = [(i, " ".join(["w"] * (150 if i % 13 == 0 else 9)), "en", f"s{i % 10}") for i in range(1200)]
    sums = Counter()
    for r in mix_sources(table(spark, long), [5, 2, 1]).select("*", "row.source").collect():
        sums[r.source, r.target] += r.size * r.copies
    assert len(sums) == 10 and all(abs(taken - aim) <= 5 for (_, aim), taken in sums.items())
    assert mix_sources(odd_docs, [5, 2, 1]).count() == odd_docs.count() and mix_sources(no_docs, [1]).count() == 0


def test_longer_documents_are_mixed_in_more_often(spark):
    """The share of documents taken again at each size follows from inclusion odds by the square root of sizes."""
    rows = [(i, " ".join(["w"] * (16, 64, 256)[i % 3]), "en", "s") for i in range(6000)]
    taken = Counter(r["size"] for r in mix_sources(table(spark, rows), [1], share=1.4).filter("copies = 2").collect())
    low, high = 0.0, 10.0
    for _ in range(50):
        level = (low + high) / 2
        chances = {n: level * n ** 0.5 / (1 + level * n ** 0.5) for n in (16, 64, 256)}
        low, high = (level, high) if sum(n * p for n, p in chances.items()) < 0.4 * sum(chances) else (low, level)
    assert all(abs(taken[n] / 2000 - chances[n]) < 0.05 for n in chances) and chances[256] > 2 * chances[16]
