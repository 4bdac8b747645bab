"""Remove passages that occur more than once, found by seed and extend.

Seeds are winnowed anchors: of the short word runs inside every window of the wanted length, the one with the
smallest hash.  Equal windows choose equal anchors, so a repeated passage always has a repeated anchor, and
only about one word in thirteen starts one.  Every repeated seed is extended to both sides as far as another
text with that seed agrees over the full length, and the words of all such stretches are removed.

Documents are dealt into blocks of a few megabytes.  A block sends the distinct hashes of its anchors, later
those of the windows around repeated anchors, to parts that compare them with all other blocks' hashes, and
gets back one bit for each.  A passage copied a million times therefore costs one entry per block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import SPACED_WORDS, hashed_words, runs_of_words, text_slices

_SENT = "part long, block long, keys binary, twice binary"


def _extreme(values: np.ndarray, width: int, of) -> np.ndarray:
    """``of`` (``np.minimum`` or ``np.maximum``) over every ``width`` neighbours."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = of(values[:-span], values[span:])
        span *= 2
    return of(values[:n], values[width - span:width - span + n])


class BlockWindows:
    """All windows of ``length`` words in a block of documents; ``start`` holds their first words."""

    def __init__(self, block: pa.Table, length: int) -> None:
        self.doc_ids, self.texts, hashes, document = [], [], [], []
        for batch in block.combine_chunks().to_batches():
            for rows, data, offsets in text_slices(batch, "text"):
                words = hashed_words(data, offsets, SPACED_WORDS)
                hashes.append(words.hashes)
                document.append(words.document + len(self.texts))
                whole = data.tobytes()
                self.doc_ids.append(rows.column("doc_id"))
                self.texts += [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        self.hashes, self.document, self.length = np.concatenate(hashes), np.concatenate(document), length
        n = max(len(self.hashes) - length + 1, 0)
        self.start = np.flatnonzero(self.document[:n] == self.document[len(self.document) - n:])

    def contents(self) -> np.ndarray:
        """The hash of every window's words."""
        return runs_of_words(self.hashes, self.length)[self.start]

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of every window, and the anchors of the block, each as often as it stands there."""
        if not len(self.start):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        runs, reach = runs_of_words(self.hashes, width), self.length - width + 1
        smallest = np.zeros(len(runs) - reach + 1, np.uint64)
        smallest[self.start] = _extreme(runs, reach, np.minimum)[self.start]
        # A run is an anchor if some window that holds it has no smaller one.
        edge = np.zeros(reach - 1, np.uint64)
        return smallest[self.start], runs[runs == _extreme(np.concatenate((edge, smallest, edge)), reach, np.maximum)]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _sent(block: int, hashes: np.ndarray, bits: int) -> pa.Table:
    """The distinct hashes in ascending order, cut into ``2 ** bits`` parts by their first bits."""
    keys, counts = np.unique(hashes, return_counts=True)
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    parts, first = np.unique(part, return_index=True)
    bounds = list(zip(first, np.append(first[1:], len(part))))
    return pa.table({"part": pa.array(parts, pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in bounds], pa.binary()),
                     "twice": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in bounds], pa.binary())})


def repeated(sent: DataFrame) -> DataFrame:
    """``block, part, keys``: of the hashes each block sent, those that occur twice in it or in another block too."""

    def compare(part: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in part["keys"].to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(part["twice"].to_pylist(), own)]
        everything = np.concatenate(own)
        keys, counts = np.unique(np.concatenate((everything, everything[np.concatenate(twice) > 0])), return_counts=True)
        known = keys[counts > 1]
        return pa.table({"block": part["block"], "part": part["part"],
                         "keys": pa.array([k[_among(k, known)].tobytes() for k in own], pa.binary())})

    return sent.groupBy("part").applyInArrow(compare, "block long, part long, keys binary")


def _keys(found: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(found.sort_by("part")["keys"].to_pylist()), np.uint64)


def remove_repeated_passages(docs: DataFrame, length: int = 50, anchor: int = 12,
                             block_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row of ``docs``: its words outside repeated passages.

    A word is removed if a run of ``length`` words that holds it starts anywhere else too, in the same text or
    another.  Words are runs without ASCII white space, and ``text`` joins the kept ones by one space.  All
    passages are judged on the input, so every copy goes, the first one included.

    A null or blank text has no words and an empty ``text``; one shorter than ``length`` stays whole.  Rows
    that repeat a text or a ``doc_id`` are texts of their own, so both of two equal rows lose their passages.
    Other columns are ignored.  ``anchor`` is the number of words in a seed, below ``length``.  Larger blocks shuffle
    less and need more memory.
    """
    n_blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    bits = max(1, n_blocks.bit_length())
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"), "doc_id", "text")

    def seeds(block: pa.Table) -> pa.Table:
        return _sent(block["block"][0].as_py(), BlockWindows(block, length).anchors(anchor)[1], bits)

    def extended(block: pa.Table, seeds: pa.Table) -> pa.Table:
        own = BlockWindows(block, length)
        return _sent(block["block"][0].as_py(), own.contents()[_among(own.anchors(anchor)[0], _keys(seeds))], bits)

    def kept(block: pa.Table, stretches: pa.Table) -> pa.Table:
        own = BlockWindows(block, length)
        start = own.start[_among(own.contents(), _keys(stretches))]
        edges = np.zeros(len(own.hashes) + 1, np.int64)
        edges[start] += 1
        edges[start + length] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        bounds = np.searchsorted(own.document, np.arange(len(own.texts) + 1))
        removed = np.diff(np.concatenate(([0], np.cumsum(~keep)))[bounds])
        texts = [b" ".join(compress(text.split(), keep[a:b]) if gone else text.split())
                 for text, a, b, gone in zip(own.texts, bounds[:-1].tolist(), bounds[1:].tolist(), removed.tolist())]
        return pa.table({"doc_id": pa.chunked_array(own.doc_ids), "n_words": pa.array(np.diff(bounds), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    found = repeated(blocks.groupBy("block").applyInArrow(seeds, _SENT))
    stretches = repeated(blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(extended, _SENT))
    return (blocks.groupBy("block").cogroup(stretches.groupBy("block"))
            .applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string"))
