"""Words and word shingles of text columns as numpy arrays of 64-bit hashes.

Tasks receive text as Arrow batches.  The UTF-8 bytes of a whole slice of documents are hashed
at once: a word's hash is the difference of two prefix sums of a polynomial over its bytes, so no
Python code runs per word.  Hashes depend on nothing but the bytes, so every task, retry and
machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class ByteRule(NamedTuple):
    """Which bytes belong to words, and the value each byte counts as."""

    in_word: np.ndarray
    value: np.ndarray


def byte_rule(separators: set[int], fold_case: bool) -> ByteRule:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z."""
    value = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return ByteRule(np.array([b not in separators for b in range(256)]), value)


WHITE_SPACE = {0x20, *range(0x09, 0x0E)}
SPACED_WORDS = byte_rule(WHITE_SPACE, fold_case=False)
SPACED_WORDS_FOLDED = byte_rule(WHITE_SPACE, fold_case=True)
LETTERS_AND_DIGITS = byte_rule(
    {b for b in range(128) if not chr(b).isalnum()}, fold_case=True)


class Words(NamedTuple):
    """The words of some documents in reading order; ``start`` and ``end`` are byte positions."""

    hashes: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str,
                most_bytes: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole documents of about ``most_bytes`` of text, at least one each.

    Yields the rows, their UTF-8 bytes and the offsets of each document in them.  A null counts
    as empty text.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield (batch.slice(begin, end - begin), data[offsets[begin]:offsets[end]],
               offsets[begin:end + 1] - offsets[begin])
        begin = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 21), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 22:  # the tables of one very long document are not kept
            _powers[base] = known
    return known


def _whole_words(data: np.ndarray, rule: ByteRule, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut ``data`` into runs of about ``most_bytes`` that do not end inside a word."""
    begin = 0
    while begin < len(data):
        end = min(begin + most_bytes, len(data))
        while end < len(data) and rule.in_word[data[end]]:
            gaps = np.flatnonzero(~rule.in_word[data[end:end + (1 << 16)]])
            end = min(end + (int(gaps[0]) if len(gaps) else 1 << 16), len(data))
        yield begin, end
        begin = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, rule: ByteRule, most_bytes: int = 1 << 22) -> Words:
    """Find and hash the words of the documents that ``offsets`` cuts ``data`` into.

    A long text is worked through in runs of about ``most_bytes``, so it takes memory for its words only.
    """
    found = []
    for begin, stop in _whole_words(data, rule, most_bytes):
        run, n = data[begin:stop], stop - begin
        inside = rule.in_word[run]
        opens = np.zeros(n + 1, bool)
        opens[offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, stop, "right")] - begin] = True
        before = np.concatenate(([False], inside[:-1]))
        start = np.flatnonzero(inside & (~before | opens[:-1]))
        after = np.concatenate((inside[1:], [False]))
        end = np.flatnonzero(inside & (~after | opens[1:])) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(rule.value[run] * _powers_of(_BASE, n)[:n], out=sums[1:])
        hashes = mixed((sums[end] - sums[start]) * _powers_of(_INVERSE, n)[start])
        found.append((hashes, start + begin, end + begin))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    hashes, start, end = found[0] if len(found) == 1 else map(np.concatenate, zip(*found))
    return Words(hashes, np.searchsorted(offsets, start, "right") - 1, start, end)


def runs_of_words(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbours in ``hashes``, at the same cost for every width."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers_of(_BASE, n)[:n], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * _powers_of(_INVERSE, n)[:n - width + 1] + np.uint64(width))


def _folded(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(first), width, np.uint64)
    for i in range(width):
        total = mixed(total * np.uint64(_BASE) + hashes[first + i])
    return total


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a document, and the index of their first word."""
    last = len(words.hashes) - width + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.document[:last] == words.document[width - 1:])
    return _folded(words.hashes, first, width), first


def shingle_sets(words: Words, n_documents: int, width: int) -> list[np.ndarray]:
    """Per document the sorted distinct shingles of ``width`` words.

    A document of fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, first = windows(words, width)
    bounds = np.searchsorted(words.document[first], np.arange(n_documents + 1))
    word_bounds = np.searchsorted(words.document, np.arange(n_documents + 1))
    sets = []
    for d in range(n_documents):
        own, n_words = hashes[bounds[d]:bounds[d + 1]], word_bounds[d + 1] - word_bounds[d]
        if 0 < n_words < width:
            own = _folded(words.hashes, word_bounds[d:d + 1], n_words)
        own = np.sort(own)
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return sets
