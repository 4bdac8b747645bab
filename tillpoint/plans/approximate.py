"""Approximate reports for very large feeds: sketches instead of exact distinct counts and sorts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch (``percentile_approx``); both merge partial sketches
map-side, so their cost does not depend on how the rows are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import coerce_and_derive, distinct_passing_lines
from tillpoint.plans.sales import dated, invoice_aggregates
from tillpoint.sources.invoice_lines import RAW_COLUMNS

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(clean: DataFrame) -> DataFrame:
    """Per month: estimated distinct customers."""
    return dated(clean).groupBy("invoice_year", "invoice_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("approx_customers"))


def approx_product_reach(clean: DataFrame) -> DataFrame:
    """Per stock code: estimated distinct buying customers.

    A sketch takes 13 KB however few customers it holds.  All customers of a product therefore meet in one task and
    fill one sketch there, as sketches that many tasks begin for each product would be far larger than the lines.
    """
    buyers = clean.select("stockcode", "customer_id").distinct().repartition("stockcode")
    return buyers.groupBy("stockcode").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("approx_customers"))


def approx_order_value_quantiles(clean: DataFrame) -> DataFrame:
    """Per month: invoices and sketched 50th, 90th and 99th percentiles of invoice value."""
    inv = invoice_aggregates(clean).filter(F.col("invoicedate").isNotNull())
    value = (F.col("_rev") / 100).cast("double")
    agg = inv.groupBy(F.year("invoicedate").alias("invoice_year"),
                      F.month("invoicedate").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("invoice_year", "invoice_month", "invoices",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes on most lines, with line counts, ranked.

    Line counts per code are one partial-aggregated group-by (far cheaper than
    any sketch at this cardinality), and the top ``k`` is taken per partition
    before the final merge, so the estimate here is exact.
    """
    counts = clean.groupBy("stockcode").agg(F.count(F.lit(1)).alias("est_lines"))
    top = counts.orderBy(F.desc("est_lines"), F.asc("stockcode")).limit(k)
    w = Window.orderBy(F.desc("est_lines"), F.asc("stockcode"))   # at most k rows
    return top.select("stockcode", "est_lines", F.row_number().over(w).cast("int").alias("rank"))


def sample_lines_by_country(typed: DataFrame, fraction: float = 0.1, seed: int = 20231209) -> DataFrame:
    """A repeatable Bernoulli sample of clean lines, the same fraction in every country.

    Each line's draw is a hash of its full raw content (unique once duplicates
    are removed) and the seed, so the sample does not depend on partitioning
    or task order, and lines that become identical after id cleanup are still
    drawn independently.
    """
    kept = distinct_passing_lines(typed)
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in RAW_COLUMNS], F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    sampled = kept.withColumn("_u", draw).filter(F.col("_u") < fraction).drop("_u")
    return coerce_and_derive(sampled)

