"""Sales reports over clean lines: by country, product, customer, day, hour and invoice.

Every report is an aggregation with money summed as exact pence and rounded
once at the end.  Shares of a grand total use the total as one collected
scalar; comparisons with earlier periods use windows partitioned by the series
key over aggregated rows (at most one row per period); whole-table orderings
use :mod:`tillpoint.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import (
    div_round,
    growth_pct,
    money_ratio_pct,
    units_to_money,
)
from tillpoint.functions.sqltext import CLEAN_LINES_SQL, div_round_sql, pence_sql
from tillpoint.operators.aggregates import distinct_invoices, grouped_with_distincts, revenue_units
from tillpoint.operators.ordering import ordered_positions
from tillpoint.operators.periods import previous_row_value, running_total
from tillpoint.operators.quantiles import exact_quantiles


def dated(clean: DataFrame) -> DataFrame:
    """Clean lines that carry an invoice date."""
    return clean.filter(F.col("invoicedate").isNotNull())


def total_units(df: DataFrame, column: str = "_rev") -> int:
    """Grand total of an integral column as one driver-side scalar (0 when empty)."""
    value = df.agg(F.sum(column)).first()[0]
    return int(value or 0)


def country_revenue(clean: DataFrame) -> DataFrame:
    """Per country (exact text, null its own group): orders, customers, lines, units, revenue, share."""
    agg = grouped_with_distincts(
        clean, ["country"],
        [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), revenue_units().alias("_rev")],
        {"orders": "invoice", "customers": "customer_id"})
    agg = agg.checkpoint(eager=True)
    total = total_units(agg)
    return agg.select(
        "country", "orders", "customers", "lines", "units",
        units_to_money("_rev").alias("revenue"),
        money_ratio_pct("_rev", F.lit(total)).alias("revenue_share_pct"),
    )


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per (country, month) with sales: orders, customers, revenue and growth on the previous month."""
    agg = grouped_with_distincts(
        dated(clean), ["country", "invoice_year", "invoice_month"], [revenue_units().alias("_rev")],
        {"orders": "invoice", "customers": "customer_id"})
    with_prev = previous_row_value(agg, "_rev", [F.col("invoice_year"), F.col("invoice_month")], "_prev",
                                   partition_by=["country"])
    return with_prev.select(
        "country", "invoice_year", "invoice_month", "orders", "customers",
        units_to_money("_rev").alias("revenue"),
        units_to_money("_prev").alias("prev_revenue"),
        growth_pct("_rev", "_prev").alias("growth_pct"),
    )


def product_monthly_sales(clean: DataFrame) -> DataFrame:
    """Per (stockcode, month) present, null period included: orders, customers, units, revenue."""
    agg = grouped_with_distincts(
        clean, ["stockcode", "invoice_year", "invoice_month"],
        [F.sum("quantity").alias("units"), revenue_units().alias("_rev")],
        {"orders": "invoice", "customers": "customer_id"})
    return agg.select("stockcode", "invoice_year", "invoice_month", "orders", "customers", "units",
                      units_to_money("_rev").alias("revenue"))


def customer_monthly_spend(clean: DataFrame) -> DataFrame:
    """Per (customer, month): orders, lines, units, spend and cumulative spend to date."""
    agg = dated(clean).groupBy("customer_id", "invoice_year", "invoice_month").agg(
        distinct_invoices().alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        revenue_units().alias("_rev"),
    )
    cum = running_total(agg, "_rev", [F.col("invoice_year"), F.col("invoice_month")], "_cum",
                        partition_by=["customer_id"])
    return cum.select("customer_id", "invoice_year", "invoice_month", "orders", "lines", "units",
                      units_to_money("_rev").alias("revenue"),
                      units_to_money("_cum").alias("cumulative_revenue"))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Per shop-time calendar date with sales: orders, customers and revenue in pence."""
    days = dated(clean).withColumn("sale_date", F.to_date("invoicedate"))
    return grouped_with_distincts(days, ["sale_date"], [revenue_units().alias("_rev")],
                                  {"orders": "invoice", "customers": "customer_id"})


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Per date with sales: orders, customers, revenue and the trailing seven-day revenue.

    The trailing window is a range over day numbers, so days without sales
    count as zero.  It runs over one row per calendar day.
    """
    days = daily_totals(clean).withColumn("_day", F.unix_date("sale_date"))
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "sale_date", "orders", "customers",
        units_to_money("_rev").alias("revenue"),
        units_to_money(F.sum("_rev").over(w)).alias("trailing_7d_revenue"),
    )


def weekday_hour_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, orders and lines per (weekday 1=Monday..7, hour), with each cell's share."""
    d = dated(clean)
    weekday = ((F.dayofweek("invoicedate") + 5) % 7 + 1).cast("int")
    agg = d.groupBy(weekday.alias("weekday"), F.hour("invoicedate").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        distinct_invoices().alias("orders"),
        revenue_units().alias("_rev"),
    ).checkpoint(eager=True)
    total = total_units(agg)
    return agg.select("weekday", "hour", "lines", "orders",
                      units_to_money("_rev").alias("revenue"),
                      money_ratio_pct("_rev", F.lit(total)).alias("revenue_share_pct"))


def invoice_aggregates(clean: DataFrame) -> DataFrame:
    """Per non-null invoice: customer, earliest date, lines, products, units and value in pence."""
    return clean.filter(F.col("invoice").isNotNull()).groupBy("invoice").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoicedate").alias("invoicedate"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("stockcode").alias("products"),
        F.sum("quantity").alias("units"),
        revenue_units().alias("_rev"),
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per invoice: customer, time, lines, products, units and invoice value."""
    return invoice_aggregates(clean).select(
        "invoice", "customer_id", "invoicedate", "lines", "products", "units",
        units_to_money("_rev").alias("invoice_value"))


def order_value_percentiles_monthly(clean: DataFrame) -> DataFrame:
    """Per month: invoices and the exact median and 90th percentile of invoice value."""
    inv = invoice_aggregates(clean).filter(F.col("invoicedate").isNotNull()).select(
        F.year("invoicedate").alias("invoice_year"), F.month("invoicedate").alias("invoice_month"), "_rev")
    q = exact_quantiles(inv, ["invoice_year", "invoice_month"], "_rev", {"median": 50, "p90": 90})
    return q.select(
        "invoice_year", "invoice_month", F.col("_n").alias("invoices"),
        div_round("median_num", F.lit(10000), 2).alias("median_value"),
        div_round("p90_num", F.lit(10000), 2).alias("p90_value"),
    )


def basket_size_monthly(clean: DataFrame) -> DataFrame:
    """Per month: invoices and the mean lines, units and distinct products per invoice."""
    inv = invoice_aggregates(clean).filter(F.col("invoicedate").isNotNull())
    agg = inv.groupBy(F.year("invoicedate").alias("invoice_year"),
                      F.month("invoicedate").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("_l"), F.sum("units").alias("_u"), F.sum("products").alias("_p"))
    return agg.select("invoice_year", "invoice_month", "invoices",
                      div_round("_l", "invoices", 2).alias("avg_lines"),
                      div_round("_u", "invoices", 2).alias("avg_units"),
                      div_round("_p", "invoices", 2).alias("avg_products"))


def top_products_monthly(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` products with the highest revenue, ranked (ties by stock code).

    The rank filter lets Spark cut each partition to its local top ``k`` per
    month before the shuffle.
    """
    agg = dated(clean).groupBy("invoice_year", "invoice_month", "stockcode").agg(
        revenue_units().alias("_rev"), F.sum("quantity").alias("units"))
    w = Window.partitionBy("invoice_year", "invoice_month").orderBy(F.desc("_rev"), F.asc("stockcode"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("invoice_year", "invoice_month", "rank", "stockcode",
                         units_to_money("_rev").alias("revenue"), "units")


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: revenue in pence and distinct orders."""
    return clean.groupBy("customer_id").agg(revenue_units().alias("_rev"),
                                            distinct_invoices().alias("orders"))


def top_customers(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest spend, ranked (ties by customer_id), with their orders."""
    top = customer_totals(clean).orderBy(F.desc("_rev"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("_rev"), F.asc("customer_id"))   # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      units_to_money("_rev").alias("revenue"), "orders")


def customer_revenue_pareto(clean: DataFrame) -> DataFrame:
    """Customers by spend with their position and cumulative share of all revenue (4 decimals)."""
    totals = customer_totals(clean).select("customer_id", "_rev")
    ordered = ordered_positions(totals, [("_rev", False), ("customer_id", True)], "position",
                                {"_cum": "_rev"})
    grand = total_units(ordered)
    return ordered.select("position", "customer_id", units_to_money("_rev").alias("revenue"),
                          money_ratio_pct("_cum", F.lit(grand), 4).alias("cumulative_share_pct"))


def product_totals(clean: DataFrame) -> DataFrame:
    """Per stock code: revenue in pence."""
    return clean.groupBy("stockcode").agg(revenue_units().alias("_rev"))


def abc_product_classes(clean: DataFrame, a_cut: int = 80, b_cut: int = 95) -> DataFrame:
    """Class products A/B/C by cumulative revenue share (cut-offs in percent), highest revenue first."""
    ordered = ordered_positions(product_totals(clean), [("_rev", False), ("stockcode", True)], "_pos",
                                {"_cum": "_rev"})
    grand = total_units(ordered)
    cls = (F.when((F.col("_cum") * 100 <= F.lit(a_cut * grand)) | (F.col("_pos") == 1), "A")
           .when(F.col("_cum") * 100 <= F.lit(b_cut * grand), "B").otherwise("C"))
    return ordered.select("stockcode", units_to_money("_rev").alias("revenue"),
                          money_ratio_pct("_cum", F.lit(grand), 4).alias("cumulative_share_pct"),
                          cls.alias("abc_class"))


def product_revenue_rank(clean: DataFrame) -> DataFrame:
    """Every product's revenue, dense rank by rounded revenue (highest first) and revenue share."""
    totals = product_totals(clean).checkpoint(eager=True)
    grand = total_units(totals)
    # Dense rank = position of the product's revenue among the distinct revenues.
    levels = ordered_positions(totals.select("_rev").distinct(), [("_rev", False)], "_rank")
    ranked = totals.join(levels, "_rev", "inner")
    return ranked.select("stockcode", units_to_money("_rev").alias("revenue"),
                         F.col("_rank").cast("int").alias("revenue_rank"),
                         money_ratio_pct("_rev", F.lit(grand), 2).alias("revenue_share_pct"))


def price_history(clean: DataFrame) -> DataFrame:
    """Per (stockcode, price as a number): lines, units, first and last seen."""
    return clean.groupBy("stockcode", "price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.min("invoicedate").alias("first_seen"), F.max("invoicedate").alias("last_seen"))


# -- reference SQL (DuckDB, over raw ``invoice_lines``) ---------------------

_CLEAN = "WITH " + CLEAN_LINES_SQL + """,
dated AS (SELECT * FROM clean WHERE invoicedate IS NOT NULL)"""

#: Reference SQL for the per-country report.
COUNTRY_REVENUE_SQL = _CLEAN + f""",
agg AS (SELECT country, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
               count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(pence) AS p
        FROM clean GROUP BY country)
SELECT country, orders, customers, lines, units, {pence_sql('p')} AS revenue,
       {div_round_sql('p * 100', '(SELECT sum(p) FROM agg)', 2)} AS revenue_share_pct
FROM agg"""

#: Reference SQL for revenue per country and month with growth.
COUNTRY_MONTHLY_REVENUE_SQL = _CLEAN + f""",
agg AS (SELECT country, invoice_year, invoice_month, count(DISTINCT invoice) AS orders,
               count(DISTINCT customer_id) AS customers, sum(pence) AS p
        FROM dated GROUP BY ALL),
w AS (SELECT *, lag(p) OVER (PARTITION BY country ORDER BY invoice_year, invoice_month) AS pp FROM agg)
SELECT country, invoice_year, invoice_month, orders, customers, {pence_sql('p')} AS revenue,
       {pence_sql('pp')} AS prev_revenue, {div_round_sql('(p - pp) * 100', 'pp', 2)} AS growth_pct
FROM w"""

#: Reference SQL for sales per product and month.
PRODUCT_MONTHLY_SALES_SQL = _CLEAN + f"""
SELECT stockcode, invoice_year, invoice_month, count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       {pence_sql('sum(pence)')} AS revenue
FROM clean GROUP BY ALL"""

#: Reference SQL for spend per customer and month with the running total.
CUSTOMER_MONTHLY_SPEND_SQL = _CLEAN + f""",
agg AS (SELECT customer_id, invoice_year, invoice_month, count(DISTINCT invoice) AS orders, count(*) AS lines,
               CAST(sum(quantity) AS BIGINT) AS units, sum(pence) AS p FROM dated GROUP BY ALL)
SELECT customer_id, invoice_year, invoice_month, orders, lines, units, {pence_sql('p')} AS revenue,
       {pence_sql('sum(p) OVER (PARTITION BY customer_id ORDER BY invoice_year, invoice_month)')}
         AS cumulative_revenue
FROM agg"""

#: Reference SQL for daily revenue with the trailing seven days.
DAILY_REVENUE_SQL = _CLEAN + f""",
agg AS (SELECT CAST(invoicedate AS DATE) AS sale_date, count(DISTINCT invoice) AS orders,
               count(DISTINCT customer_id) AS customers, sum(pence) AS p FROM dated GROUP BY 1)
SELECT a.sale_date, a.orders, a.customers, {pence_sql('a.p')} AS revenue,
       {pence_sql('(SELECT sum(b.p) FROM agg b WHERE b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date)')}
         AS trailing_7d_revenue
FROM agg a"""

#: Reference SQL for revenue by weekday and hour.
WEEKDAY_HOUR_REVENUE_SQL = _CLEAN + f""",
agg AS (SELECT CAST(isodow(invoicedate) AS INTEGER) AS weekday, CAST(hour(invoicedate) AS INTEGER) AS hour,
               count(*) AS lines, count(DISTINCT invoice) AS orders, sum(pence) AS p FROM dated GROUP BY 1, 2)
SELECT weekday, hour, lines, orders, {pence_sql('p')} AS revenue,
       {div_round_sql('p * 100', '(SELECT sum(p) FROM agg)', 2)} AS revenue_share_pct
FROM agg"""

_INVOICES = _CLEAN + """,
inv AS (SELECT invoice, min(customer_id) AS customer_id, min(invoicedate) AS invoicedate, count(*) AS lines,
               count(DISTINCT stockcode) AS products, CAST(sum(quantity) AS BIGINT) AS units, sum(pence) AS p
        FROM clean WHERE invoice IS NOT NULL GROUP BY invoice)"""

#: Reference SQL for one row per invoice.
INVOICE_TOTALS_SQL = _INVOICES + f"""
SELECT invoice, customer_id, invoicedate, lines, products, units, {pence_sql('p')} AS invoice_value FROM inv"""

#: Reference SQL for the exact monthly median and 90th percentile of invoice value.
ORDER_VALUE_PERCENTILES_MONTHLY_SQL = _INVOICES + f""",
m AS (SELECT CAST(year(invoicedate) AS INTEGER) AS invoice_year, CAST(month(invoicedate) AS INTEGER) AS invoice_month,
             p FROM inv WHERE invoicedate IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY invoice_year, invoice_month ORDER BY p) - 1 AS k,
             count(*) OVER (PARTITION BY invoice_year, invoice_month) AS n FROM m),
q AS (SELECT invoice_year, invoice_month, any_value(n) AS n,
             max(CASE WHEN k = (50 * (n - 1)) // 100 THEN p END) AS lo50,
             max(CASE WHEN k = ((50 * (n - 1)) + 99) // 100 THEN p END) AS hi50,
             any_value((50 * (n - 1)) % 100) AS f50,
             max(CASE WHEN k = (90 * (n - 1)) // 100 THEN p END) AS lo90,
             max(CASE WHEN k = ((90 * (n - 1)) + 99) // 100 THEN p END) AS hi90,
             any_value((90 * (n - 1)) % 100) AS f90
      FROM r GROUP BY 1, 2)
SELECT invoice_year, invoice_month, n AS invoices,
       {div_round_sql('100 * lo50 + (hi50 - lo50) * f50', '10000', 2)} AS median_value,
       {div_round_sql('100 * lo90 + (hi90 - lo90) * f90', '10000', 2)} AS p90_value
FROM q"""

#: Reference SQL for monthly basket sizes.
BASKET_SIZE_MONTHLY_SQL = _INVOICES + f"""
SELECT CAST(year(invoicedate) AS INTEGER) AS invoice_year, CAST(month(invoicedate) AS INTEGER) AS invoice_month,
       count(*) AS invoices, {div_round_sql('sum(lines)', 'count(*)', 2)} AS avg_lines,
       {div_round_sql('sum(units)', 'count(*)', 2)} AS avg_units,
       {div_round_sql('sum(products)', 'count(*)', 2)} AS avg_products
FROM inv WHERE invoicedate IS NOT NULL GROUP BY 1, 2"""

#: Reference SQL for the monthly top ten products.
TOP_PRODUCTS_MONTHLY_SQL = _CLEAN + f""",
agg AS (SELECT invoice_year, invoice_month, stockcode, sum(pence) AS p, CAST(sum(quantity) AS BIGINT) AS units
        FROM dated GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY invoice_year, invoice_month
                                        ORDER BY p DESC, stockcode) AS INTEGER) AS rank FROM agg)
SELECT invoice_year, invoice_month, rank, stockcode, {pence_sql('p')} AS revenue, units FROM r WHERE rank <= 10"""

#: Reference SQL for the top hundred customers.
TOP_CUSTOMERS_SQL = _CLEAN + f""",
agg AS (SELECT customer_id, sum(pence) AS p, count(DISTINCT invoice) AS orders FROM clean GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY p DESC, customer_id) AS INTEGER) AS rank FROM agg)
SELECT rank, customer_id, {pence_sql('p')} AS revenue, orders FROM r WHERE rank <= 100"""

#: Reference SQL for the customer revenue Pareto table.
CUSTOMER_REVENUE_PARETO_SQL = _CLEAN + f""",
agg AS (SELECT customer_id, sum(pence) AS p FROM clean GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY p DESC, customer_id) AS position,
             sum(p) OVER (ORDER BY p DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum FROM agg)
SELECT position, customer_id, {pence_sql('p')} AS revenue,
       {div_round_sql('cum * 100', '(SELECT sum(p) FROM agg)', 4)} AS cumulative_share_pct FROM r"""

#: Reference SQL for ABC classes.
ABC_PRODUCT_CLASSES_SQL = _CLEAN + f""",
agg AS (SELECT stockcode, sum(pence) AS p FROM clean GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY p DESC, stockcode) AS pos,
             sum(p) OVER (ORDER BY p DESC, stockcode ROWS UNBOUNDED PRECEDING) AS cum,
             (SELECT sum(p) FROM agg) AS tot FROM agg)
SELECT stockcode, {pence_sql('p')} AS revenue, {div_round_sql('cum * 100', 'tot', 4)} AS cumulative_share_pct,
       CASE WHEN cum * 100 <= 80 * tot OR pos = 1 THEN 'A' WHEN cum * 100 <= 95 * tot THEN 'B' ELSE 'C' END
         AS abc_class
FROM r"""

#: Reference SQL for product revenue ranks.
PRODUCT_REVENUE_RANK_SQL = _CLEAN + f""",
agg AS (SELECT stockcode, sum(pence) AS p FROM clean GROUP BY 1)
SELECT stockcode, {pence_sql('p')} AS revenue, CAST(dense_rank() OVER (ORDER BY p DESC) AS INTEGER) AS revenue_rank,
       {div_round_sql('p * 100', '(SELECT sum(p) FROM agg)', 2)} AS revenue_share_pct
FROM agg"""

#: Reference SQL for price history.
PRICE_HISTORY_SQL = _CLEAN + """
SELECT stockcode, price, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       min(invoicedate) AS first_seen, max(invoicedate) AS last_seen
FROM clean GROUP BY stockcode, price"""
