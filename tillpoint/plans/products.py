"""The product master: stock codes that stand for the same product, brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.aggregates import mode_by
from tillpoint.operators.components import connected_components


def product_master(clean: DataFrame) -> DataFrame:
    """``stockcode, product_id, product_name, codes`` per stock code of the clean lines.

    Codes stand for one product if they differ in upper and lower case only, or if their main descriptions hold
    the same words in any order and case; such matches chain.  ``product_id`` is the product's lowest code,
    ``product_name`` that code's main description and ``codes`` the number of its codes.

    Every code is linked to the lowest code with its spelling or words, so a group of any size takes one link per code.
    """
    names = mode_by(clean.filter(F.col("stockcode").isNotNull()), ["stockcode"], "description", "product_name").checkpoint()
    words = F.array_sort(F.filter(F.split(F.lower("product_name"), r"(?U)[\s\x1c-\x1f]+"), lambda w: w != ""))
    keyed = names.select("stockcode", F.explode(F.array(
        F.struct(F.lit("code").alias("kind"), F.array(F.lower("stockcode")).alias("value")),
        F.struct(F.lit("name").alias("kind"), words.alias("value")))).alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("stockcode").alias("lowest"))
    links = keyed.join(lowest, "key").select(F.col("stockcode").alias("a"), F.col("lowest").alias("b"))
    product = connected_components(links).select(F.col("node").alias("stockcode"), F.col("root").alias("product_id"))
    master = names.select("stockcode").join(product, "stockcode", "left").withColumn(
        "product_id", F.coalesce("product_id", "stockcode"))
    heads = master.groupBy("product_id").agg(F.count(F.lit(1)).alias("codes")).join(
        names.withColumnRenamed("stockcode", "product_id"), "product_id")
    return master.join(heads, "product_id").select("stockcode", "product_id", "product_name", "codes")
