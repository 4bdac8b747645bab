"""One function per job of the language-model corpus: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (collocations, decontamination, language_id, lexical_search, license_scan, line_dedup,
                           lm_scoring, main_text, mixing, near_dedup, quality_rules, repeated_passages, token_store)
from tillpoint.sources.tables import new_table_path

#: Weights of the sources in the training mix, taken in turn.
SOURCE_WEIGHTS = [5, 2, 1]
#: Id that ends every document in the token store.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), language_id.held_out()
    model = language_id.learn_languages(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_dedup.remove_widespread_lines(_table(spark, data_dir, "documents"), site="source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontamination.find_contained(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return lm_scoring.backoff_scores(_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store and read them back."""
    path = new_table_path(spark, "token-ids")
    token_store.write_token_store(_table(spark, data_dir, "documents"), path, default_tokenizer(), END_ID)
    return token_store.read_documents(spark, path)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 35 words or more that occur elsewhere, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_per_benchmark_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=50)


def phrases_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"), longest=5, least=100, top=2000)
