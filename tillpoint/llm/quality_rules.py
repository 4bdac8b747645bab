"""Quality rules whose limits adapt to each language and source.

Shares of symbols, of repeated words and of repeated lines and the mean word length are summarised in
quantile sketches per language and source.  Sketches merge, so a source's sketch also serves its
language.  A document is dropped if one of its shares lies far outside the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.small_joins import join_small
from tillpoint.llm.words import SPACED_WORDS, hashed_words, mixed, text_slices, windows

_WINDOW = 3
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Share, slack beyond the quartiles at least, and whether low values are suspect too.  The slacks let a
#: short text repeat one line even where no other text of the group does.
RULES: dict[str, tuple[str, float, bool]] = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05, False),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.3, False),
    "dup_line_share": ("n_dup_lines / greatest(n_words, 1)", 0.03, False),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.5, True),
}


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with counts over the whole text, all 0 for null or blank text.

    ``n_words`` counts runs without ASCII white space, ``word_chars`` their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside a run of three words that occurs again in the text.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                n, words = rows.num_rows, hashed_words(data, offsets, SPACED_WORDS)
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))
                runs, first = windows(words, _WINDOW)
                own_runs = mixed(runs + words.document[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, which, times = np.unique(own_runs, return_inverse=True, return_counts=True)
                again, repeated = first[times[which] > 1], np.zeros(len(words.hashes), bool)
                for i in range(_WINDOW):
                    repeated[again + i] = True
                whole, dup_lines = data.tobytes(), []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    lines = [line for line in whole[a:b].split(b"\n") if line and not line.isspace()]
                    dup_lines.append(len(lines) - len(set(lines)))
                per_document = lambda weights: np.bincount(words.document, weights, n).astype(np.int64)
                yield pa.record_batch({
                    **{name: rows.column(name) for name in ("doc_id", "lang", "source")},
                    "n_words": per_document(None),
                    "word_chars": per_document(chars[words.end] - chars[words.start]),
                    "n_symbols": np.diff(symbols[offsets]), "n_dup_lines": np.array(dup_lines, np.int64),
                    "n_repeat_words": per_document(repeated)})

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        measure, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                 "n_dup_lines long, n_repeat_words long")


def _limits(sketch: str, slack: float, reach: float) -> tuple[Column, Column]:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    margin = F.greatest(reach * (high - low), F.lit(slack))
    return low - margin, high + margin


def adaptive_limits(measures: DataFrame, reach: float, half_documents: int) -> DataFrame:
    """``lang, source`` with a lower and an upper limit per rule.

    A group's own limits are blended with those of its language, from merged sketches.  Of ``n`` documents, its own
    weigh ``n / (n + half_documents)``, so a small group follows its language and a large one itself.
    """
    shares = measures.select("lang", "source", *[F.expr(e).alias(name) for name, (e, _, _) in RULES.items()])
    own = shares.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(name).alias(name) for name in RULES]).checkpoint()
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in RULES])
    both = own.alias("o").join(whole.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")))
    weight, columns = F.col("documents") / (F.col("documents") + half_documents), []
    for name, (_, slack, _) in RULES.items():
        for side, mine, shared in zip(("low", "high"), _limits(name, slack, reach), _limits(f"all_{name}", slack, reach)):
            columns.append((weight * mine + (1 - weight) * shared).alias(f"{side}_{name}"))
    return both.select("o.lang", "source", *columns)


def quality_verdicts(docs: DataFrame, reach: float = 3.0, half_documents: int = 100) -> DataFrame:
    """Judge every document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words repeated; such texts do not shape the limits.
    ``kept``: the others whose shares lie within ``reach`` interquartile ranges of the middle half of
    their language and source.  Null languages and sources form groups of their own.
    """
    measures = text_measures(docs).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).checkpoint()
    limits = adaptive_limits(measures.filter("not base_failed"), reach, half_documents).checkpoint()
    judged = join_small(measures.alias("m"), limits.alias("l"),
                        F.col("m.lang").eqNullSafe(F.col("l.lang")) & F.col("m.source").eqNullSafe(F.col("l.source")),
                        "left")
    within = F.lit(True)
    for name, (share, _, both_sides) in RULES.items():
        value = F.expr(share)
        within &= value <= F.col(f"high_{name}")
        if both_sides:
            within &= value >= F.col(f"low_{name}")
    return judged.select("m.*", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
