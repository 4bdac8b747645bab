"""Market-basket reports: pair support, association rules and frequent itemsets.

Baskets are the distinct stock codes of each invoice.  Sets are counted level by
level: pairs only among frequent products, triples only from frequent pairs, as no
set is bought more often than its parts.  Counts are summed next to the data before
any shuffle, and the threshold is applied to them with integer arithmetic, so a
support of exactly the cut-off is always kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.sqltext import CLEAN_LINES_SQL


def baskets(clean: DataFrame) -> DataFrame:
    """One row per invoice: the set of its distinct stock codes as ``items``."""
    lines = clean.filter(F.col("invoice").isNotNull() & F.col("stockcode").isNotNull())
    return lines.groupBy("invoice").agg(F.array_sort(F.collect_set("stockcode")).alias("items"))


def _at_least(count_col: str, n: int, ratio: tuple[int, int]) -> F.Column:
    num, den = ratio
    return F.col(count_col) * den >= F.lit(num * n)


def _pairs(lists: DataFrame, keys: list[str], first: str, second: str) -> DataFrame:
    """``keys`` and every two entries of the sorted array ``items``, the smaller one first."""
    placed = lists.select(*keys, "items", F.posexplode("items").alias("_place", first))
    return placed.select(*keys, first, F.explode(F.slice("items", F.col("_place") + 2, F.size("items"))).alias(second))


def _mine(basket_df: DataFrame, min_support: tuple[int, int], max_size: int) -> tuple[DataFrame, int]:
    """``items, freq`` of all sets of up to ``max_size`` (at most 3) products with the support, and the number of baskets."""
    n = basket_df.count()

    def frequent(rows: DataFrame, columns: list[str]) -> DataFrame:
        counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("freq"))
        return counts.filter(_at_least("freq", n, min_support)).checkpoint(eager=True)

    bought = basket_df.select("invoice", F.explode("items").alias("a"))
    levels = [(["a"], frequent(bought, ["a"]))]
    if max_size > 1:
        lists = bought.join(levels[0][1], "a").groupBy("invoice").agg(F.array_sort(F.collect_list("a")).alias("items"))
        pairs = _pairs(lists, ["invoice"], "a", "b")
        levels.append((["a", "b"], frequent(pairs, ["a", "b"])))
    if max_size > 2:
        ends = pairs.join(levels[1][1], ["a", "b"]).groupBy("invoice", "a").agg(
            F.array_sort(F.collect_list("b")).alias("items"))
        levels.append((["a", "b", "c"], frequent(_pairs(ends, ["a"], "b", "c"), ["a", "b", "c"])))
    sets = [found.select(F.array(*columns).alias("items"), "freq") for columns, found in levels]
    return reduce(DataFrame.unionByName, sets), n


def frequent_itemsets(clean: DataFrame, min_support: tuple[int, int] = (2, 1000), max_size: int = 3) -> DataFrame:
    """All sets of 1..``max_size`` codes in at least ``min_support`` (a fraction num/den) of baskets."""
    b = baskets(clean).checkpoint(eager=True)
    sets, n = _mine(b, min_support, max_size)
    out = sets.withColumn("size", F.size("items").cast("int"))
    return out.select(F.array_sort("items").alias("items"), "size", F.col("freq").alias("invoices"),
                      (F.col("freq") / F.lit(n)).alias("support"))


def _pairs_and_singles(clean: DataFrame, min_support: tuple[int, int]) -> tuple[DataFrame, DataFrame, int]:
    b = baskets(clean).checkpoint(eager=True)
    sets, n = _mine(b, min_support, 2)
    singles = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("cnt"))
    pairs = sets.filter(F.size("items") == 2).select(
        F.array_min("items").alias("item_a"), F.array_max("items").alias("item_b"), F.col("freq").alias("both"))
    return pairs, singles, n


def product_pair_support(clean: DataFrame, min_support: tuple[int, int] = (1, 1000)) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_support`` of invoices."""
    pairs, _, n = _pairs_and_singles(clean, min_support)
    return pairs.select("item_a", "item_b", F.col("both").alias("invoices"),
                        (F.col("both") / F.lit(n)).alias("support"))


def association_rules(clean: DataFrame, min_support: tuple[int, int] = (1, 1000),
                      min_confidence: tuple[int, int] = (1, 5)) -> DataFrame:
    """Rules antecedent -> consequent between single products, with support, confidence and lift."""
    pairs, singles, n = _pairs_and_singles(clean, min_support)
    both_ways = pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "both") \
        .unionByName(pairs.select(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"), "both"))
    ant = singles.select(F.col("item").alias("antecedent"), F.col("cnt").alias("_ca"))
    con = singles.select(F.col("item").alias("consequent"), F.col("cnt").alias("_cc"))
    rules = both_ways.join(ant, "antecedent").join(con, "consequent")
    num, den = min_confidence
    rules = rules.filter(F.col("both") * den >= F.col("_ca") * num)
    confidence = F.col("both") / F.col("_ca")
    return rules.select("antecedent", "consequent", (F.col("both") / F.lit(n)).alias("support"),
                        confidence.alias("confidence"),
                        (confidence / (F.col("_cc") / F.lit(n))).alias("lift"))


# -- reference SQL (DuckDB, over raw ``invoice_lines``); pairs by self-join, fine for test sizes ----

_BASKETS_SQL = "WITH " + CLEAN_LINES_SQL + """,
b AS (SELECT DISTINCT invoice, stockcode FROM clean WHERE invoice IS NOT NULL AND stockcode IS NOT NULL),
nb AS (SELECT count(DISTINCT invoice) AS n FROM b),
s AS (SELECT stockcode AS item, count(*) AS cnt FROM b GROUP BY 1),
p AS (SELECT x.stockcode AS item_a, y.stockcode AS item_b, count(*) AS pair_count
      FROM b x JOIN b y ON x.invoice = y.invoice AND x.stockcode < y.stockcode GROUP BY 1, 2)"""

#: Reference SQL for pair support.
PRODUCT_PAIR_SUPPORT_SQL = _BASKETS_SQL + """
SELECT item_a, item_b, pair_count AS invoices, pair_count / (SELECT n FROM nb) AS support
FROM p WHERE pair_count * 1000 >= (SELECT n FROM nb)"""

#: Reference SQL for association rules between single products.
ASSOCIATION_RULES_SQL = _BASKETS_SQL + """,
r AS (SELECT item_a AS antecedent, item_b AS consequent, pair_count FROM p
      UNION ALL SELECT item_b, item_a, pair_count FROM p)
SELECT r.antecedent, r.consequent, r.pair_count / (SELECT n FROM nb) AS support,
       r.pair_count / a.cnt AS confidence,
       (r.pair_count / a.cnt) / (c.cnt / (SELECT n FROM nb)) AS lift
FROM r JOIN s a ON a.item = r.antecedent JOIN s c ON c.item = r.consequent
WHERE r.pair_count * 1000 >= (SELECT n FROM nb) AND r.pair_count * 5 >= a.cnt"""

#: Reference SQL for frequent itemsets of one to three products.
FREQUENT_ITEMSETS_SQL = _BASKETS_SQL + """,
t AS (SELECT x.stockcode AS i1, y.stockcode AS i2, z.stockcode AS i3, count(*) AS c
      FROM b x JOIN b y ON x.invoice = y.invoice AND x.stockcode < y.stockcode
               JOIN b z ON y.invoice = z.invoice AND y.stockcode < z.stockcode
      GROUP BY 1, 2, 3 HAVING count(*) * 1000 >= 2 * (SELECT n FROM nb)),
u AS (SELECT [item] AS items, 1 AS size, cnt AS c FROM s
      UNION ALL SELECT [item_a, item_b], 2, pair_count FROM p
      UNION ALL SELECT [i1, i2, i3], 3, c FROM t)
SELECT items, CAST(size AS INTEGER) AS size, c AS invoices, c / (SELECT n FROM nb) AS support
FROM u WHERE c * 1000 >= 2 * (SELECT n FROM nb)"""
