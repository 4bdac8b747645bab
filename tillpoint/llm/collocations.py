"""Phrases that occur more often than their parts suggest, mined by Toivonen's sampling.

A sample of the documents proposes the frequent phrases.  One pass over all documents then counts the proposed
phrases and their negative border, the phrases whose two shorter parts (all words but the last, all but the
first) were both proposed.  A border phrase that turns out frequent may have frequent extensions that nobody
counted.  A further pass counts these, with all that extends them in turn, which closes the search.  Every
frequent phrase is then counted over all documents, whatever the sample held.

Tasks know the proposed phrases by a filter of fixed size.  What it lets through by mistake is counted too and
falls to the threshold like any other rare phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.key_filter import key_filter, may_hold
from tillpoint.llm.words import Words, byte_rule, hashed_words, text_slices

_PIECE_ENDS = [ord(c) for c in ".,;:!?\n\x0b\x0c\r"]
_WORDS = byte_rule({0x20, 0x09, *_PIECE_ENDS}, fold_case=True)
_ENDS_PIECE = np.isin(np.arange(256), _PIECE_ENDS)
#: Words whose language is unknown belong to this one.
UNDETERMINED = "und"
#: Phrases that a task gathers before it adds up equal ones and sends them on, a part at a time.
_GATHERED, _SENT = 1 << 20, 1 << 16


class Phrases(NamedTuple):
    """The runs of ``length`` words in some documents, one for each first word, with a hash of words and language."""

    length: int
    whole: np.ndarray
    """Whether all words stand in one piece of one document."""
    keys: np.ndarray

    def named(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen keys with the length in their last three bits."""
        return self.keys[chosen] >> np.uint64(3) << np.uint64(3) | np.uint64(self.length)


def _phrases(words: Words, data: np.ndarray, lang_keys: pa.Array, longest: int) -> Iterator[Phrases]:
    """All phrases of 1 to ``longest`` words, by length."""
    if not len(words.hashes):
        return
    ends = np.concatenate(([0], np.cumsum(_ENDS_PIECE[data], dtype=np.int32)))
    new = (ends[words.start[1:]] != ends[words.end[:-1]]) | (words.document[1:] != words.document[:-1])
    piece = np.concatenate(([0], np.cumsum(new)))
    keys = words.hashes ^ lang_keys.to_numpy().view(np.uint64)[words.document]
    yield Phrases(1, np.ones(len(keys), bool), keys)
    for length in range(2, min(longest, len(keys)) + 1):
        head = keys[:-1]
        keys = (head << np.uint64(21) | head >> np.uint64(43)) ^ words.hashes[length - 1:]
        yield Phrases(length, piece[:1 - length] == piece[length - 1:], keys)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, key, n``: every word of every language with the number of its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words = hashed_words(data, offsets, _WORDS)
                for found in _phrases(words, data, rows.column("lang_key"), 1):
                    keys, first, n = np.unique(found.named(found.whole), return_index=True, return_counts=True)
                    yield pa.record_batch({"lang": rows.column("lang").take(pa.array(words.document[first])),
                                           "key": pa.array(keys.view(np.int64)), "n": pa.array(n, pa.int64())})

    counted = docs.mapInArrow(count, "lang string, key long, n long")
    return counted.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int, known: np.ndarray, before: np.ndarray | None = None,
                  extend: bool = False) -> DataFrame:
    """``key, n`` of the phrases whose two shorter parts are both ``known``.

    Phrases whose parts were both known ``before`` are left out, as an earlier pass has counted them.  With
    ``extend`` a phrase that is counted also counts as known for the longer ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def due(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        known, before = shared.value
        now = old = None
        for found in _phrases(hashed_words(data, offsets, _WORDS), data, rows.column("lang_key"), longest):
            here = found.whole & may_hold(known, found.keys)
            if now is not None:
                counted = found.whole & now[:-1] & now[1:]
                if before is not None:
                    counted &= ~(old[:-1] & old[1:])
                yield found.named(counted)
                here = here | counted if extend else here
            now, old = here, None if before is None else found.whole & may_hold(before, found.keys)

    def added_up(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(gathered), return_counts=True)
        gathered.clear()
        for begin in range(0, len(keys), _SENT):
            yield pa.record_batch({"key": pa.array(keys[begin:begin + _SENT].view(np.int64)),
                                   "n": pa.array(n[begin:begin + _SENT], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for part in text_slices(batch, "text"):
                gathered += due(*part)
                if sum(map(len, gathered)) > _GATHERED:
                    yield from added_up(gathered)
        if gathered:
            yield from added_up(gathered)

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, words: DataFrame, longest: int, least: int, sample: float) -> DataFrame:
    """``key, n`` of all phrases of 2 to ``longest`` words that occur ``least`` times or more.

    ``words`` holds the frequent words.  The sample's threshold is half of what ``least`` means in it, which keeps
    most phrases of about ``least`` occurrences among the proposed ones.
    """
    known = key_filter(words, "key")
    proposed = (phrase_counts(docs.filter(F.rand(7) < sample), longest, known, extend=True)
                .filter(F.col("n") >= max(2, int(least * sample / 2))))
    known = known | key_filter(proposed, "key")
    found = phrase_counts(docs, longest, known).filter(F.col("n") >= least).checkpoint()
    failed = key_filter(found.filter(F.col("key").bitwiseAND(F.lit(7)) < longest), "key") & ~known
    if failed.any():
        missed = phrase_counts(docs, longest, known | failed, before=known, extend=True)
        found = found.union(missed.filter(F.col("n") >= least).checkpoint())
    return found


def _fresh(keys: np.ndarray, recent: np.ndarray) -> np.ndarray:
    """Which of the distinct ``keys`` are not in the table ``recent``; they take the places of older ones there."""
    slot = keys >> np.uint64(64 - len(recent).bit_length() + 1)
    fresh = recent[slot] != keys
    recent[slot] = keys
    return fresh


def phrase_parts(docs: DataFrame, keys: DataFrame, longest: int) -> DataFrame:
    """``key, lang, heads, tails`` of the phrases of two words or more with the given keys.

    Cut after its first ``k`` words, a phrase falls into the phrases with the keys ``heads[k - 1]`` and ``tails[k - 1]``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(keys, "key"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = np.zeros(_GATHERED, np.uint64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, shorter = hashed_words(data, offsets, _WORDS), []
                for found in _phrases(words, data, rows.column("lang_key"), longest):
                    if shorter:
                        at = np.flatnonzero(found.whole & may_hold(shared.value, found.keys))
                        new, first = np.unique(found.named(at), return_index=True)
                        fresh = _fresh(new, recent)
                        new, at = new[fresh], at[first[fresh]]
                        cuts = range(1, found.length)
                        parts = [[shorter[k - 1].named(at) for k in cuts],
                                 [shorter[found.length - k - 1].named(at + k) for k in cuts]]
                        ends = pa.array(np.arange(len(new) + 1, dtype=np.int32) * len(cuts))
                        heads, tails = (pa.ListArray.from_arrays(ends, pa.array(np.stack(part, 1).ravel().view(np.int64)))
                                        for part in parts)
                        yield pa.record_batch({"key": pa.array(new.view(np.int64)),
                                               "lang": rows.column("lang").take(pa.array(words.document[at])),
                                               "heads": heads, "tails": tails})
                    shorter.append(found)

    return docs.mapInArrow(read, "key long, lang string, heads array<long>, tails array<long>").dropDuplicates(["key"])


def phrase_texts(docs: DataFrame, keys: DataFrame, longest: int) -> DataFrame:
    """``key, phrase`` of the phrases with the given keys, their words joined by one space."""
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(keys, "key"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = np.zeros(_GATHERED, np.uint64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, whole = hashed_words(data, offsets, _WORDS), data.tobytes()
                for found in _phrases(words, data, rows.column("lang_key"), longest):
                    at = np.flatnonzero(found.whole & may_hold(shared.value, found.keys))
                    new, first = np.unique(found.named(at), return_index=True)
                    fresh = _fresh(new, recent)
                    new, at = new[fresh], at[first[fresh]]
                    ends = words.end[at + found.length - 1].tolist()
                    texts = [whole[a:b].lower().decode().replace("\t", " ").split(" ") for a, b in zip(words.start[at].tolist(), ends)]
                    yield pa.record_batch({"key": pa.array(new.view(np.int64)),
                                           "phrase": pa.array([" ".join(filter(None, t)) for t in texts], pa.string())})

    return docs.mapInArrow(read, "key long, phrase string").join(keys, "key", "left_semi").dropDuplicates(["key"])


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int | None = None,
                      sample: float = 0.1) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the phrases that hold together best in each language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces and tabs, A-Z
    lower-cased.  A candidate has 2 to ``longest`` words and stands ``a >= least`` times inside pieces.  Cut in two,
    its parts stand ``l`` and ``r`` times, and with ``n`` words in the language it scores ``floor(1000 * a * n / (l * r))``.
    The cut with the lowest score counts, the leftmost of equals.  A candidate that stands in a longer one just as
    often is left out.  ``longest`` is 7 at most.  Ranks go by falling score, falling ``a`` and rising phrase; ``top`` keeps the first ones.

    A null ``lang`` counts as ``und``, a null or empty text has no words, and repeated rows count each time.  Other
    columns are ignored.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    counts = word_counts(docs).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.filter(F.col("n") >= least).select("key", "n")
    found = frequent_phrases(docs, words, longest, least, sample)
    # A few documents show how most frequent phrases fall into parts; all documents are read for the rest.
    parts = phrase_parts(docs.filter(F.rand(11) < 3 / least), found, longest).join(found, "key").checkpoint()
    missing = found.join(parts, "key", "left_anti").checkpoint()
    candidates = parts.union(phrase_parts(docs, missing, longest).join(missing, "key")).checkpoint()

    inner = F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1)))
    absorbed = (candidates.filter(F.size("heads") > 1).select(inner.alias("key"), F.col("n").alias("longer"))
                .groupBy("key").agg(F.max("longer").alias("longer")))
    open_ones = (candidates.join(absorbed, "key", "left")
                 .filter(F.col("longer").isNull() | (F.col("longer") < F.col("n"))))

    cuts = open_ones.select("key", "lang", F.col("n").alias("a"), F.posexplode(F.arrays_zip("heads", "tails")).alias("k", "cut"))
    counted = words.union(found)
    left = counted.select(F.col("key").alias("left"), F.col("n").alias("l"))
    right = counted.select(F.col("key").alias("right"), F.col("n").alias("r"))
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "total", "l", "r")}
    cuts = (cuts.withColumns({"left": F.col("cut.heads"), "right": F.col("cut.tails")}).drop("cut")
            .join(left, "left").join(right, "right").join(F.broadcast(totals), "lang")
            .withColumns({f"{name}_": column for name, column in wide.items()})
            .withColumn("score", F.expr("(1000BD * a_ * total_) div (l_ * r_)")))
    best = (cuts.groupBy("key", "lang", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("key", "lang", "a", "cut.l", "cut.r", "n", "cut.score"))
    by_lang = Window.partitionBy("lang")
    if top is not None:  # only phrases that may get a rank need their text; equals at the end are all kept for now
        best = best.withColumn("place", F.rank().over(by_lang.orderBy(F.desc("score"), F.desc("a")))).filter(F.col("place") <= top)
    best = best.checkpoint()
    order = by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.join(phrase_texts(docs, best.select("key"), longest), "key").withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
