"""The ten cleaning steps, as one ordered rule list shared by cleaning and auditing.

Steps 2 to 6 are row filters, step 7 removes exact duplicates, and steps 8 to
10 coerce types and derive columns.  Keeping the filters in one list lets the
funnel, the quarantine table and the stream ingest charge every removed line
to the *first* rule it fails, exactly as cleaning applies them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.sqltext import CLEAN_LINES_SQL
from tillpoint.functions.text import is_blank, normalize_customer_id
from tillpoint.functions.timeparse import parse_shop_time, parse_shop_time_strict
from tillpoint.sources.csv import normalize_columns
from tillpoint.sources.invoice_lines import RAW_COLUMNS

#: Clean fact columns, in stored order.
CLEAN_COLUMNS = (
    "invoice", "stockcode", "description", "quantity", "invoicedate", "price",
    "customer_id", "country", "line_revenue", "invoice_year", "invoice_month",
)


def _positive(c: str) -> Column:
    # NaN > 0 is true in Spark, and a null comparison is null: guard both.
    col = F.col(c)
    return F.coalesce((col > 0) & ~F.isnan(col), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """A cleaning filter: ``removes()`` is a non-null boolean, true for rows the step drops."""

    step_no: int
    name: str
    removes: Callable[[], Column]


#: Steps 2 to 6, in the order cleaning applies them.
FILTER_RULES = (
    Rule(2, "cancelled", lambda: F.coalesce(F.col("invoice").startswith("C"), F.lit(False))),
    Rule(3, "missing_customer", lambda: F.col("customer_id").isNull()),
    Rule(4, "blank_description", lambda: is_blank("description")),
    Rule(5, "non_positive_quantity", lambda: ~_positive("quantity")),
    Rule(6, "non_positive_price", lambda: ~_positive("price")),
)
#: Step 7: exact duplicates among the rows that pass steps 2 to 6.
DUPLICATE_STEP = (7, "duplicate")
#: Every step that can remove a row, as (step_no, name).
ALL_STEPS = tuple((r.step_no, r.name) for r in FILTER_RULES) + (DUPLICATE_STEP,)


def first_failed_rule(names: bool = True) -> Column:
    """Name (or step number) of the first filter rule a row fails; null when it passes all."""
    expr = None
    for rule in FILTER_RULES:
        value = F.lit(rule.name) if names else F.lit(rule.step_no)
        expr = F.when(rule.removes(), value) if expr is None else expr.when(rule.removes(), value)
    return expr


def passes_filters() -> Column:
    """True for rows that pass steps 2 to 6."""
    cond = None
    for rule in FILTER_RULES:
        keep = ~rule.removes()
        cond = keep if cond is None else cond & keep
    return cond


def drop_cancelled(df: DataFrame, column: str = "invoice", prefix: str = "C") -> DataFrame:
    """Step 2: drop lines whose invoice starts with ``prefix`` (a null invoice is kept)."""
    return df.filter(~F.coalesce(F.col(column).startswith(prefix), F.lit(False)))


def drop_missing_customer(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """Step 3: drop lines without a customer number (white space alone is a number)."""
    return df.filter(F.col(column).isNotNull())


def drop_blank_description(df: DataFrame, column: str = "description") -> DataFrame:
    """Step 4: drop null, empty and white-space-only descriptions (kept ones stay untrimmed)."""
    return df.filter(~is_blank(column))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Steps 5 and 6: keep rows whose value is > 0 (null and NaN dropped)."""
    return df.filter(_positive(column))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Step 7: keep one of each set of rows equal in every column (nulls equal)."""
    return df.dropDuplicates()


def coerce_and_derive(df: DataFrame) -> DataFrame:
    """Steps 8 to 10: normalise ids, cast, parse dates, add line revenue and calendar parts.

    When ``df`` carries ``_ts`` and ``_bad`` (see :func:`dedup_for_parsing`) the
    date comes from them; otherwise ``invoicedate`` text is parsed strictly.
    Either way an unreadable date on a row that reaches this step fails the query.
    """
    helpers = ("_ts", "_bad")
    extra = [c for c in df.columns if c not in RAW_COLUMNS and c not in helpers]
    if all(h in df.columns for h in helpers):
        message = F.concat(F.lit("unparseable invoicedate: "), F.col("invoicedate"))
        date = F.when(F.col("_bad"), F.raise_error(message).cast("timestamp_ntz")).otherwise(F.col("_ts"))
    else:
        date = parse_shop_time_strict("invoicedate")
    out = df.select(
        "invoice", "stockcode", "description",
        F.col("quantity").cast("long").alias("quantity"),
        date.alias("invoicedate"),
        F.col("price").cast("double").alias("price"),
        normalize_customer_id("customer_id").alias("customer_id"),
        "country", *extra,
    )
    out = out.withColumn("line_revenue", F.col("quantity") * F.col("price"))
    out = out.withColumn("invoice_year", F.year("invoicedate"))
    out = out.withColumn("invoice_month", F.month("invoicedate"))
    return out.select(*CLEAN_COLUMNS, *extra)


def parsed_date_aggregates() -> list[Column]:
    """Aggregates carrying the parsed date out of a group-by: ``_ts`` and the ``_bad`` flag."""
    ts = parse_shop_time("invoicedate")
    bad = F.col("invoicedate").isNotNull() & ts.isNull()
    return [F.max(ts).alias("_ts"), F.max(bad).alias("_bad")]


def dedup_for_parsing(kept: DataFrame) -> DataFrame:
    """Step 7, carrying the leniently parsed date (``_ts``) and an unreadable flag (``_bad``) out
    as aggregate outputs.

    The strict date check must only ever see rows that survive steps 2 to 7.
    A filter on the date written downstream could otherwise be pushed by the
    optimizer below the duplicate removal and the rule filters, and fail on a
    cancelled line's unreadable date; filters on an aggregate's outputs are
    never pushed below it.  Both outputs are fixed-width, so the duplicate
    removal stays a hash aggregation.
    """
    return kept.groupBy(*kept.columns).agg(*parsed_date_aggregates())


#: Raw lines per task of the duplicate removal; their hash table takes some 60 MB of memory.
LINES_PER_TASK = 1 << 17


def distinct_passing_lines(typed: DataFrame) -> DataFrame:
    """Steps 2 to 7: the distinct lines that pass the filters, as :func:`dedup_for_parsing` gives them.

    Nearly all lines are distinct, so adding them up before the shuffle would only fill memory and spill.  Lines are
    sent on by invoice instead, which also packs them better, as lines of one invoice share most of their text.  The
    number of tasks follows the number of lines, so that the lines of each one fit into memory.
    """
    kept = typed.filter(passes_filters())
    return dedup_for_parsing(kept.repartition(typed.count() // LINES_PER_TASK + 1, "invoice", "invoicedate", "customer_id"))


def clean_transactions(typed: DataFrame) -> DataFrame:
    """Turn typed raw lines into clean sale lines (steps 2 to 10 in order).

    ``typed`` is the raw extract with null tokens applied and quantity and price
    as double (see :func:`tillpoint.sources.typed_lines`).  The plan is one scan
    with fused filters, one shuffle for the duplicate removal and a
    projection; identical output rows can remain, because ids are normalised
    after duplicates are removed.
    """
    return coerce_and_derive(distinct_passing_lines(normalize_columns(typed)))


#: Reference SQL (DuckDB, over the raw ``invoice_lines`` table) for the clean fact lines.
CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       line_revenue, invoice_year, invoice_month
FROM clean"""
