"""Score documents with an n-gram model of the corpus and stupid backoff.

Documents are dealt into blocks of a few megabytes.  Each block sends its distinct words and phrases of
up to n words, with their counts, to count tables partitioned by the grams' hashes.  The tables add up the counts of all
blocks, and each block's totals are joined back to its grams, where the logarithms are summed per document.
A gram costs one entry per block however often it occurs, so frequent words make no hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import SPACED_WORDS_FOLDED, hashed_words, mixed, text_slices

#: Bits of a gram's hash.  Among 10^10 different grams, one in seven million shares its hash with another.
_HASH_BITS = 56
#: Grams that stand for the beginning of a text and for any word.
_BEGIN, _ANY = np.uint64(1), np.uint64(2)


class BlockGrams:
    """The words of a block of documents and its distinct grams in ascending order of their hashes."""

    def __init__(self, block: pa.Table, order: int) -> None:
        whole = block.combine_chunks().to_batches()[0]
        (_, data, offsets), = text_slices(whole, "text", most_bytes=1 << 60)
        words = hashed_words(data, offsets, SPACED_WORDS_FOLDED)
        self.document, n = words.document, len(words.hashes)
        self.opens = np.concatenate(([True], self.document[1:] != self.document[:-1]))[:n]
        phrases = [words.hashes]
        for length in range(2, order + 1):
            phrases.append(mixed(mixed(self.after(phrases[-1], _BEGIN)) + words.hashes + np.uint64(length)))
        every = np.concatenate((np.concatenate(phrases) >> np.uint64(64 - _HASH_BITS), [_BEGIN, _ANY]))
        self.grams, at, self.counts = np.unique(every, return_inverse=True, return_counts=True)
        #: Row k has the gram of k + 1 words that ends at each word; before a text's first word there is only its beginning.
        self.ending, (self.begin, self.any) = at[:order * n].reshape(order, n), at[order * n:]
        self.counts[self.begin], self.counts[self.any] = self.opens.sum(), n

    def after(self, of_words: np.ndarray, at_begin: np.generic) -> np.ndarray:
        """For each word the value of the word before it, or ``at_begin`` for a text's first."""
        return np.where(self.opens, at_begin, np.roll(of_words, 1))


def packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with like bytes side by side, so that small numbers take a few bits."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`packed` made ``data`` of."""
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def gram_counts(blocks: DataFrame, bits: int, order: int) -> DataFrame:
    """``part, block, n, grams, counts``: each block's grams, cut into ``2 ** bits`` parts by their first bits.

    Grams ascend and are stored as differences, which are smaller numbers.
    """

    def count(block: pa.Table) -> pa.Table:
        own = BlockGrams(block, order)
        part = (own.grams >> np.uint64(_HASH_BITS - bits)).astype(np.int64)
        parts, first = np.unique(part, return_index=True)
        cut = lambda values: np.split(values, first[1:])
        return pa.table({"part": parts, "block": np.full(len(parts), block["block"][0].as_py()),
                         "n": np.diff(first, append=len(part)),
                         "grams": [packed(np.diff(x, prepend=np.uint64(0))) for x in cut(own.grams)],
                         "counts": [packed(x) for x in cut(own.counts)]})

    return blocks.groupBy("block").applyInArrow(count, "part long, block long, n long, grams binary, counts binary")


def corpus_totals(counts: DataFrame) -> DataFrame:
    """``part, block, n, totals``: for each gram of a block, in the same order, its count in all blocks."""

    def add_up(part: pa.Table) -> pa.Table:
        sizes = part["n"].to_pylist()
        grams = [np.cumsum(unpacked(x, n).view(np.uint64)) for x, n in zip(part["grams"].to_pylist(), sizes)]
        own = [unpacked(x, n) for x, n in zip(part["counts"].to_pylist(), sizes)]
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, at, np.concatenate(own))
        of_blocks = np.split(totals[at], np.cumsum(sizes)[:-1])
        return pa.table({"part": part["part"], "block": part["block"], "n": part["n"],
                         "totals": [packed(x) for x in of_blocks]})

    return counts.groupBy("part").applyInArrow(add_up, "part long, block long, n long, totals binary")


def backoff_scores(docs: DataFrame, order: int = 3, penalty: float = 0.4, block_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id, n_words, log_score``: the mean natural logarithm of the words' scores, per row of ``docs``.

    A word's context is the ``order - 1`` words before it.  A word that follows its context in other documents
    too scores the number of times it does there over the context's count in the corpus.  Any other word scores
    ``penalty`` times what it scores after a context shorter by one word, at last its share of all words.
    Words are runs without ASCII white space, A-Z lower-cased.  A null text or one without words has
    ``n_words`` 0 and a null score.  Rows that repeat a ``doc_id`` are documents of their own, and exact
    copies predict each other.  Other columns are ignored.

    Texts are worked on in blocks of about ``block_bytes``; larger blocks shuffle less and need more memory.
    """

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        own = BlockGrams(block, order)
        found = found.sort_by("part")
        totals = np.concatenate([unpacked(x.as_py(), n.as_py()) for x, n in zip(found["totals"], found["n"])])
        scores = totals[own.ending[0]] / max(totals[own.any], 1)
        for shorter, longer in zip(own.ending, own.ending[1:]):
            _, at, here = np.unique(own.document * len(own.grams) + longer, return_inverse=True, return_counts=True)
            elsewhere = totals[longer] - here[at]
            of_context = own.after(totals[shorter], totals[own.begin])
            scores = np.where(elsewhere > 0, elsewhere / of_context, penalty * scores)
        n_words = np.bincount(own.document, minlength=len(block))
        sums = np.bincount(own.document, np.log(scores), len(block))
        return pa.table({"doc_id": block["doc_id"], "n_words": n_words,
                         "log_score": pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)})

    n_blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    blocks = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"), "doc_id", "text")
    totals = corpus_totals(gram_counts(blocks, max(4, n_blocks.bit_length()), order))
    return (blocks.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, "doc_id long, n_words long, log_score double"))
