"""Find licence notices with a generalised suffix automaton of licence texts.

The automaton reads a document's words and knows at every word the longest run ending there that occurs in a
licence text (the matching statistics).  Long runs of one licence text that follow each other are chained into a
span, and the share of the text's words that the span covers decides about the label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillpoint.llm.words import LETTERS_AND_DIGITS, Words, hashed_words, text_slices

#: Phrases that always give their label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_GPL = ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version {} of the License, or (at your option) any later version")
#: Short and long names of the conditions that Creative Commons licences add to attribution.
_CC_CONDITIONS = {"": "", "-nc": "-NonCommercial", "-sa": "-ShareAlike", "-nd": "-NoDerivatives",
                  "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}

#: Notices by which licences are applied, as the licences word them or as is usual, and the words that tell a notice
#: from those of other versions and variants: of each group one phrase must stand in the document without a gap.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", [["license version 2 0", "license 2 0", "license v2 0"]]),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0", [["license 2 0"]]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", []),
    *((f"cc-by{short}-4.0", f"licensed under a Creative Commons Attribution{long} 4.0 International License",
       [[f"attribution{long} 4.0", f"attribution{long} International 4.0"]]) for short, long in _CC_CONDITIONS.items()),
    *((f"cc-by{short}-4.0", f"Licensed under CC BY{short} 4.0", [[f"by{short} 4.0"]]) for short in _CC_CONDITIONS),
    *((f"gpl-{n}.0", text.format(n), [["gnu general public license"], [f"version {n}", f"v{n}", f"license {n}"]])
      for n in (1, 2, 3) for text in ("licensed under the GNU General Public License, version {}", _GPL)),
    ("mit", "Released under the MIT License", []),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction", []),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     [["license v 2 0", "license version 2 0", "license 2 0"]]),
]


class Automaton(NamedTuple):
    """States of the automaton; ``ends`` lists the (text, position) pairs at which a state's runs end."""

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    ends: list[list[tuple[int, int]]]


def build_automaton(texts: list[list[int]]) -> Automaton:
    """The generalised suffix automaton of some sequences of word hashes."""
    moves, links, lengths, ends = [{}], [-1], [0], [[]]

    def state(length: int, own_moves: dict[int, int], link: int) -> int:
        moves.append(own_moves)
        links.append(link)
        lengths.append(length)
        ends.append([])
        return len(moves) - 1

    def split(source: int, word: int) -> int:
        """The state of exactly ``source``'s longest run plus ``word``."""
        target = moves[source][word]
        if lengths[target] == lengths[source] + 1:
            return target
        copy = state(lengths[source] + 1, dict(moves[target]), links[target])
        links[target] = copy
        while source >= 0 and moves[source].get(word) == target:
            moves[source][word] = copy
            source = links[source]
        return copy

    for number, text in enumerate(texts):
        last = 0
        for position, word in enumerate(text):
            if word in moves[last]:
                last = split(last, word)
            else:
                new, source = state(lengths[last] + 1, {}, 0), last
                while source >= 0 and word not in moves[source]:
                    moves[source][word] = new
                    source = links[source]
                if source >= 0:
                    links[new] = split(source, word)
                last = new
            ends[last].append((number, position))
    for s in sorted(range(1, len(moves)), key=lambda s: -lengths[s]):
        ends[links[s]].extend(ends[s])
    return Automaton(moves, links, lengths, ends)


def matching_statistics(words: list[int], automaton: Automaton) -> Iterator[tuple[int, int]]:
    """At every word the length and state of the longest run ending there that a licence text has."""
    at, length = 0, 0
    for word in words:
        while at and word not in automaton.moves[at]:
            at = automaton.links[at]
            length = automaton.lengths[at]
        if word in automaton.moves[at]:
            at, length = automaton.moves[at][word], length + 1
        yield length, at


def covered_shares(words: list[int], automaton: Automaton, texts: list[list[int]], least_run: int,
                   most_gap: int) -> dict[tuple[int, int], tuple[float, int]]:
    """Per licence text and first word of a chain of long runs: the share of the text it covers, and its last word.

    Runs have at least ``least_run`` words.  A chain goes forward in the document and in the licence text, with at
    most ``most_gap`` foreign words in between.
    """
    found = list(matching_statistics(words, automaton))
    chains: dict[int, tuple[int, int, int, int]] = {}
    shares: dict[tuple[int, int], tuple[float, int]] = {}
    for i, (length, at) in enumerate(found):
        if length < least_run or i + 1 < len(found) and found[i + 1][0] > length:
            continue  # too short, or not yet at its end
        for text, end in automaton.ends[at]:
            last_word, last_end, covered, first = chains.get(text, (-1, -1, 0, 0))
            new = min(length, end - last_end, i - last_word)
            if new <= 0 or last_word < 0 or i - length - last_word > most_gap:
                new, covered, first = length, 0, i - length + 1
            chains[text] = (i, end, covered + new, first)
            shares[text, first] = ((covered + new) / len(texts[text]), i)
    return shares


def holds_one_of_each(words: list[int], groups: list[list[list[int]]]) -> bool:
    """Whether of each group of phrases one stands in ``words``."""
    return all(any(words[i:i + len(phrase)] == phrase for phrase in group for i in range(len(words) - len(phrase) + 1))
               for group in groups)


def _text_hashes(texts: list[str]) -> list[list[int]]:
    coded = [text.encode() for text in texts]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in coded])))
    words = hashed_words(np.frombuffer(b"".join(coded), np.uint8), offsets, LETTERS_AND_DIGITS)
    return [words.hashes[words.document == d].tolist() for d in range(len(texts))]


def _phrase_starts(words: Words, phrase: list[int]) -> np.ndarray:
    n = len(words.hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    here = words.document[:n] == words.document[len(phrase) - 1:]
    for i, word in enumerate(phrase):
        here &= words.hashes[i:n + i] == np.uint64(word)
    return np.flatnonzero(here)


def scan_licenses(docs: DataFrame, least_share: float = 0.75, least_run: int = 3, most_gap: int = 5) -> DataFrame:
    """Licence labels of every whole text, one row per row of ``docs``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased.  ``n_base`` counts the places of
    the fixed phrases, ``first_word`` and ``last_word`` are the first and last place (words from 0), ``base_labels``
    their labels.  ``labels`` adds the licences of which one chain of runs covers ``least_share``
    and has the words that tell the licence from its versions and variants; ``score`` is
    the largest share covered of any.  Null or empty text has no words and no labels.
    """
    phrases, texts = _text_hashes(list(PHRASES)), _text_hashes([text for _, text, _ in NOTICES])
    names, automaton = [name for name, _, _ in NOTICES], build_automaton(texts)
    required = [[_text_hashes(group) for group in groups] for _, _, groups in NOTICES]
    vocabulary = np.unique(np.array([w for text in texts for w in text], np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                n, words = rows.num_rows, hashed_words(data, offsets, LETTERS_AND_DIGITS)
                begin = np.searchsorted(words.document, np.arange(n + 1))
                labels, base, places = defaultdict(set), defaultdict(set), defaultdict(list)
                for phrase, label in zip(phrases, PHRASES.values()):
                    for at in _phrase_starts(words, phrase).tolist():
                        d = int(words.document[at])
                        base[d].add(label)
                        places[d].append(at - int(begin[d]))
                # Only stretches of words that licence texts use can hold a long run.
                near = np.searchsorted(vocabulary, words.hashes).clip(max=len(vocabulary) - 1)
                known = vocabulary[near] == words.hashes
                hits = np.ones(max(len(known) - least_run + 1, 0), bool)
                for i in range(least_run):
                    hits &= known[i:len(hits) + i]
                scores = np.zeros(n)
                for d in np.unique(words.document[np.flatnonzero(hits)]).tolist():
                    own = slice(begin[d], begin[d + 1])
                    text_words = words.hashes[own].tolist()
                    shares = covered_shares(text_words, automaton, texts, least_run, most_gap)
                    labels[d] = {names[text] for (text, first), (share, last) in shares.items() if share >= least_share
                                 and holds_one_of_each(text_words[first:last + 1 + most_gap], required[text])}
                    scores[d] = max((share for share, _ in shares.values()), default=0.0)
                joined = lambda x: ",".join(sorted(x))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(begin), pa.int64()),
                    "n_base": pa.array([len(places[d]) for d in range(n)], pa.int64()),
                    "first_word": pa.array([min(places[d], default=None) for d in range(n)], pa.int64()),
                    "last_word": pa.array([max(places[d], default=None) for d in range(n)], pa.int64()),
                    "base_labels": pa.array([joined(base[d]) for d in range(n)]),
                    "labels": pa.array([joined(base[d] | labels[d]) for d in range(n)]),
                    "score": pa.array(scores)})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
