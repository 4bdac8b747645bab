"""Reported revenue over two time axes: the month of sale, and the day on which the lines became known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import units_to_money
from tillpoint.functions.sqltext import CLEAN_LINES_SQL, pence_sql
from tillpoint.operators.aggregates import revenue_units
from tillpoint.operators.cleaning import coerce_and_derive, parsed_date_aggregates, passes_filters
from tillpoint.sources.invoice_lines import RAW_COLUMNS

#: The day on which the feed's first batch began; the historical extract was known the day before.
FEED_START = dt.date(2023, 12, 10)
#: Ten-minute batches in a day.
BATCHES_PER_DAY = 144


def monthly_revenue_revisions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Per month of sale and day ``known_on``: lines that became known that day, their revenue, and the month's to date.

    ``history`` and ``feed`` are typed lines, the feed's with their ``batch_no``.  A line counts from its first delivery
    only.  Lines without a date form a month of nulls.
    """
    both = history.select(*RAW_COLUMNS, F.lit(0).cast("long").alias("batch_no")).unionByName(
        feed.select(*RAW_COLUMNS, "batch_no"))
    first = both.filter(passes_filters()).groupBy(*RAW_COLUMNS).agg(
        F.min("batch_no").alias("batch_no"), *parsed_date_aggregates())
    day = F.ceil(F.col("batch_no") / BATCHES_PER_DAY).cast("int") - 1
    month = ["invoice_year", "invoice_month"]
    added = coerce_and_derive(first).withColumn("known_on", F.date_add(F.lit(FEED_START), day)).groupBy(
        *month, "known_on").agg(F.count(F.lit(1)).alias("lines"), revenue_units().alias("_added"))
    # One row per month and day: at most a few weeks of rows per month.
    to_date = F.sum("_added").over(Window.partitionBy(*month).orderBy("known_on"))
    return added.select(*month, "known_on", "lines", units_to_money("_added").alias("revenue_added"),
                        units_to_money(to_date).alias("revenue_to_date"))


_FIELDS = ", ".join(RAW_COLUMNS)
#: Reference SQL (DuckDB, over ``invoice_lines`` and ``line_arrivals``) for the revisions.
MONTHLY_REVENUE_REVISIONS_SQL = "WITH " + CLEAN_LINES_SQL.replace(
    "  FROM invoice_lines", f"    , batch_no FROM (SELECT {_FIELDS}, 0 AS batch_no FROM invoice_lines "
    f"UNION ALL SELECT {_FIELDS}, batch_no FROM line_arrivals)").replace(
    "SELECT DISTINCT * FROM typed", f"SELECT {_FIELDS}, min(batch_no) AS batch_no FROM typed").replace(
    "\n),\nclean AS (", "\n  GROUP BY ALL\n),\nclean AS (").replace(
    "    CAST(trunc(quantity) AS BIGINT) AS quantity,", "    batch_no, CAST(trunc(quantity) AS BIGINT) AS quantity,") + f""",
added AS (
  SELECT invoice_year, invoice_month,
         CAST(DATE '{FEED_START}' + CAST(ceil(batch_no / {BATCHES_PER_DAY}.0) AS INTEGER) - 1 AS DATE) AS known_on,
         count(*) AS lines, sum(pence) AS pence FROM clean GROUP BY ALL)
SELECT invoice_year, invoice_month, known_on, lines, {pence_sql('pence')} AS revenue_added,
       {pence_sql('sum(pence) OVER (PARTITION BY invoice_year, invoice_month ORDER BY known_on)')} AS revenue_to_date
FROM added"""
