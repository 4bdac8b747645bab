"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's result as Parquet and
reads it back, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import decontamination, language_id, mixing, near_dedup, token_store
from tillpoint.llm.runs import END_ID, SOURCE_WEIGHTS, default_tokenizer
from tillpoint.llm.small_joins import join_small
from tillpoint.sources.tables import new_table_path


#: Column that tells rows apart from the first stage to the mix, as ids can be null or repeated.
ROW_KEY = "pipeline_row_key"


def _with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key that no two rows share; rows that have one keep it."""
    if ROW_KEY in docs.columns:
        return docs
    path = new_table_path(spark, "keyed-documents")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _by_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key as ``doc_id``."""
    return docs.withColumn("doc_id", F.col(ROW_KEY)).drop(ROW_KEY)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` in ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias(ROW_KEY)).distinct().checkpoint()
    return join_small(docs, keys, ROW_KEY, "left_anti")


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, as they have no letters."""
    docs = _with_row_key(spark, docs)
    languages = language_id.identify_language(_by_row_key(docs), language_id.learn_languages(docs))
    return _without(docs, languages.filter(F.col("lang_pred") == language_id.UNDETERMINED))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    docs = _with_row_key(spark, docs)
    return _without(docs, near_dedup.near_duplicates(_by_row_key(docs)).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _with_row_key(spark, docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contained(_by_row_key(docs), items))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    mixed = mixing.mix_sources(docs.drop(ROW_KEY), SOURCE_WEIGHTS).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and return where each document lies in them."""
    path = new_table_path(spark, "training-ids")
    token_store.write_token_store(docs, path, default_tokenizer(), END_ID)
    return token_store.read_documents(spark, path)


STAGES = [("language", keep_readable), ("near duplicates", keep_one_of_each), ("benchmark leaks", drop_benchmark_leaks),
          ("mix", mix), ("token ids", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
