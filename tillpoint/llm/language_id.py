"""Language identification by cross-parsing entropy.

A document is cut from left to right into the longest phrases that occur in a language's sample
text.  The language whose sample explains it with the fewest phrases wins.  A suffix automaton of
the sample recognises exactly its substrings, so one look-up per letter finds where a phrase ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import text_slices

#: Symbols: 0 is a letter that no sample has, 1 is anything between letters, the rest are letters.
_FOREIGN, _GAP = 0, 1
_PIECE = 256
UNDETERMINED = "und"


class Automaton(NamedTuple):
    """Transitions in one table without room for those that do not exist, so that scripts of any size fit.

    A state's entry for a symbol is at ``begin[state] + symbol``, if ``owner`` there is the state.
    """

    begin: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def step(self, state: np.ndarray | int, symbol: np.ndarray | int) -> np.ndarray:
        """The next states; 0, the start, where the substring does not go on, as no transition leads back there."""
        at = self.begin[state] + symbol
        return np.where(self.owner[at] == state, self.target[at], 0)


class LanguageModel(NamedTuple):
    """``symbols`` maps code points to symbols, which the automaton of each language reads."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[Automaton]
    phrase_bits: float


def _packed(moves: list[dict[int, int]], width: int) -> Automaton:
    """Lay the states' rows over each other so that no two entries meet, those with most entries first."""
    size = sum(map(len, moves)) + 2 * width
    begin, taken, free = np.zeros(len(moves), np.int32), bytearray(4 * size), width
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        row = sorted(moves[state])
        if not row:
            continue
        while taken[free]:
            free += 1
        first = free
        while any(taken[first - row[0] + symbol] for symbol in row):
            first = taken.find(0, first + 1)
            if first + width >= len(taken):
                taken.extend(bytes(len(taken)))
        begin[state] = first - row[0]
        for symbol in row:
            taken[first - row[0] + symbol] = 1
    owner = np.full(int(begin.max()) + width, -1, np.int32)
    target = np.zeros(len(owner), np.int32)
    for state, row in enumerate(moves):
        for symbol, to in row.items():
            owner[begin[state] + symbol], target[begin[state] + symbol] = state, to
    return Automaton(begin, owner, target)


def suffix_automaton(text: np.ndarray, width: int) -> Automaton:
    """The smallest automaton that reads exactly the substrings of ``text``, whose symbols are below ``width``."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = moves[state][symbol]
            if lengths[target] != lengths[state] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = split
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = links[state]
                target = split
            links[new] = target
        last = new
    return _packed(moves, width)


def _symbols_of(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all documents without repeated gaps, and the document of each."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    found = symbols[points]
    if len(found):
        again = (found[1:] == _GAP) & (found[:-1] == _GAP) & (document[1:] == document[:-1])
        kept = np.concatenate(([True], ~again))
        found, document = found[kept], document[kept]
    return found, document


def learn_languages(labelled: DataFrame, sample_documents: int = 400, sample_symbols: int = 24_000) -> LanguageModel:
    """Build one automaton per value of ``lang`` from ``doc_id, text, lang`` rows.

    The sample is bounded: per language at most ``sample_documents`` texts, those with the smallest
    hashes, and of these the first ``sample_symbols`` characters in that order.  A longer sample parses
    better but takes more memory in every task.  Every letter of the samples is told apart.  Null labels and
    texts are not learned from.
    """
    labelled = labelled.select("doc_id", "text", "lang")
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.filter("lang is not null and text is not null").select("doc_id", "lang")
           .withColumn("place", F.row_number().over(chosen)).filter(F.col("place") <= sample_documents))
    rows = (labelled.join(F.broadcast(ids), ["doc_id", "lang"])
            .select("lang", "place", F.substring("text", 1, sample_symbols).alias("text")).orderBy("lang", "place"))
    texts: dict[str, str] = {}
    for row in rows.toLocalIterator():
        if len(texts.get(row.lang, "")) < sample_symbols:
            texts[row.lang] = f"{texts.get(row.lang, '')}\n{row.text}"
    letters = sorted({x for text in texts.values() for x in text.lower() if x.isalpha()})
    known = {x: i for i, x in enumerate(letters, start=2)}
    symbols = np.array([_FOREIGN if chr(i).isalpha() else _GAP for i in range(0x110000)], np.int32)
    for letter, symbol in known.items():
        for form in (letter, letter.upper()):
            if len(form) == 1:
                symbols[ord(form)] = symbol
    width = len(known) + 2
    common = labelled.filter("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages, automata = [row.lang for row in common.toLocalIterator() if row.lang in texts], []
    for language in languages:
        data = np.frombuffer(texts[language].encode(), np.uint8)
        found, _ = _symbols_of(data, np.array([0, len(data)]), symbols)
        automata.append(suffix_automaton(found[:sample_symbols], width))
    return LanguageModel(languages, symbols, automata, float(np.log2(sample_symbols)))


def count_phrases(pieces: np.ndarray, lengths: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Phrases that each column of ``pieces`` takes; columns are sorted by falling length."""
    state = np.zeros(pieces.shape[1], np.int32)
    phrases = np.zeros(pieces.shape[1], np.int64)
    opening = automaton.step(0, np.arange(pieces.max(initial=0) + 1))
    going = np.searchsorted(-lengths, -np.arange(len(pieces)), "left")
    for step, n in enumerate(going):
        if not n:
            break
        symbol = pieces[step, :n]
        onward = automaton.step(state[:n], symbol)
        ended = onward == 0
        phrases[:n] += ended
        state[:n] = np.where(ended, opening[symbol], onward)
    return phrases + 1  # the last phrase is cut off by the end


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``doc_id, text``, the only columns read.

    Whole texts are parsed, in pieces of 256 symbols, each of which ends a phrase.  ``score`` is the
    probability of the winner among the learned languages if every phrase costs as many bits as it
    takes to point into a sample.  A null text or one without a letter is ``und`` with score 0.  On a tie,
    the language with more labelled documents wins.  Rows that repeat are predicted one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found, document = _symbols_of(data, offsets, model.symbols)
                n = rows.num_rows
                lettered = np.bincount(document[found != _GAP], minlength=n) > 0
                sizes = np.bincount(document, minlength=n)
                per_document = -(-sizes // _PIECE)
                owner = np.repeat(np.arange(n), per_document)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(per_document) - per_document, per_document)
                begin = np.repeat(np.cumsum(sizes) - sizes, per_document) + place * _PIECE
                lengths = np.minimum(np.repeat(sizes, per_document) - place * _PIECE, _PIECE)
                order = np.argsort(-lengths, kind="stable")
                padded = np.concatenate((found, np.zeros(_PIECE, np.int32)))
                pieces = padded[begin[order] + np.arange(_PIECE)[:, None]]
                counts = np.zeros((max(len(model.languages), 1), n))
                for i, automaton in enumerate(model.automata):
                    counts[i] = np.bincount(owner[order], count_phrases(pieces, lengths[order], automaton), n)
                best = counts.argmin(0)
                odds = np.exp2(-np.minimum((counts - counts.min(0)) * model.phrase_bits, 1000))
                certain = lettered & bool(model.languages)
                names = np.array([*model.languages, UNDETERMINED], object)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "lang_pred": pa.array(names[np.where(certain, best, -1)], pa.string()),
                    "score": pa.array(np.where(certain, 1 / odds.sum(0), 0.0))})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the quarter that models are tested on; null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
