"""Products that customers come back for after buying others, as sequences over their purchase dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.sqltext import CLEAN_LINES_SQL


def purchase_sequences(clean: DataFrame, min_support: tuple[int, int] = (1, 10)) -> DataFrame:
    """Sequences of two or three products bought on ever later dates by at least ``min_support`` of the customers.

    Other purchases may lie between, and a product may recur.  ``next_rate`` is the share of those who made the
    sequence up to its last product that went on to buy it.

    A sequence has no more customers than any part of it, so pairs are sought among frequent products only, and
    triples by joining frequent pairs on their shared product.  Whether a customer makes a pair shows from the first
    date of one product and the last of the other.  So a customer adds one row per pair at most, however often they buy.
    """
    num, den = min_support
    bought = clean.filter(F.col("stockcode").isNotNull() & F.col("invoicedate").isNotNull()).groupBy(
        "customer_id", F.col("stockcode").alias("a")).agg(F.array_sort(F.collect_set(F.to_date("invoicedate"))).alias("days"))
    bought = bought.checkpoint()
    total = bought.select("customer_id").distinct().count()

    def frequent(rows: DataFrame, *products: str) -> DataFrame:
        counts = rows.groupBy(*products).agg(F.count(F.lit(1)).alias("customers"))
        return counts.filter(F.col("customers") * den >= F.lit(total * num)).checkpoint()

    singles = frequent(bought, "a")
    kept = bought.join(singles.select("a"), "a")
    later = kept.select("customer_id", F.col("a").alias("b"), F.col("days").alias("later_days"))
    pairs = kept.join(later, "customer_id").filter(F.col("days")[0] < F.element_at("later_days", -1))
    # The earliest date on which the pair is complete, and the last one on which its second product was bought.
    complete = F.get(F.filter("later_days", lambda day: day > F.col("days")[0]), 0)
    pairs = pairs.select("customer_id", "a", "b", complete.alias("complete"), F.element_at("later_days", -1).alias("last"))
    found_pairs = frequent(pairs, "a", "b")
    pairs = pairs.join(found_pairs.select("a", "b"), ["a", "b"])
    follow = pairs.select("customer_id", F.col("a").alias("b"), F.col("b").alias("c"), F.col("last").alias("last_c"))
    found_triples = frequent(pairs.join(follow, ["customer_id", "b"]).filter("complete < last_c"), "a", "b", "c")

    def listed(found: DataFrame, shorter: DataFrame, *products: str) -> DataFrame:
        before = shorter.withColumnRenamed("customers", "_before")
        return found.join(before, list(products[:-1])).select(
            F.array(*products).alias("products"), F.lit(len(products)).alias("length"), "customers",
            (F.col("customers") / F.lit(total)).alias("support"), (F.col("customers") / F.col("_before")).alias("next_rate"))

    return listed(found_pairs, singles, "a", "b").unionByName(listed(found_triples, found_pairs, "a", "b", "c"))


#: Reference SQL (DuckDB, over raw ``invoice_lines``): every purchase date of the middle product is tried.
PURCHASE_SEQUENCES_SQL = "WITH " + CLEAN_LINES_SQL + """,
d AS (SELECT DISTINCT customer_id AS c, stockcode AS p, CAST(invoicedate AS DATE) AS t FROM clean
      WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL),
n AS (SELECT count(DISTINCT c) AS n FROM d),
s AS (SELECT p, count(DISTINCT c) AS k FROM d GROUP BY 1 HAVING count(DISTINCT c) * 10 >= (SELECT n FROM n)),
e AS (SELECT c, p, min(t) AS lo, max(t) AS hi FROM d JOIN s USING (p) GROUP BY 1, 2),
two AS (SELECT x.p AS p1, y.p AS p2, count(*) AS k FROM e x JOIN e y ON x.c = y.c AND x.lo < y.hi GROUP BY 1, 2),
three AS (SELECT x.p AS p1, y.p AS p2, z.p AS p3, count(DISTINCT x.c) AS k
          FROM e x JOIN d y ON x.c = y.c AND x.lo < y.t JOIN e z ON y.c = z.c AND y.t < z.hi
          WHERE y.p IN (SELECT p FROM s) GROUP BY 1, 2, 3)
SELECT [p1, p2] AS products, 2 AS length, two.k AS customers, two.k / (SELECT n FROM n) AS support, two.k / s.k AS next_rate
FROM two JOIN s ON s.p = p1 WHERE two.k * 10 >= (SELECT n FROM n)
UNION ALL
SELECT [p1, p2, p3], 3, three.k, three.k / (SELECT n FROM n), three.k / two.k
FROM three JOIN two USING (p1, p2) WHERE three.k * 10 >= (SELECT n FROM n)"""
