"""Stages of the corpus pipeline on rows whose ids are null or repeated; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import table, words


def test_stages_tell_rows_with_the_same_id_apart(spark, tmp_path):
    clean, more, copied, other, item = (" ".join(words(seed, 60)) for seed in range(11, 16))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, text, "en", "s") for i, own in ((None, clean), (7, more)) for text in (own, "123 456", f"{other} {item}")]
    docs = table(spark, [*rows, (8, copied, "en", "s"), (8, copied, "en", "s"), (None, copied, "en", "s")])
    for stage in (corpus_pipeline.keep_readable, corpus_pipeline.keep_one_of_each, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    found = Counter(r.text for r in docs.collect())
    assert found == Counter([clean, more, copied])
