"""Cancellations matched to sales, the product master, revenue revisions and erased customers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tillpoint import runs
from tillpoint.operators.cleaning import clean_transactions
from tillpoint.plans.products import product_master
from tillpoint.plans.revisions import MONTHLY_REVENUE_REVISIONS_SQL
from tillpoint.sources.invoice_lines import RAW_SCHEMA, typed_lines


def _lines(spark, rows):
    """Typed lines from ``(invoice, stockcode, description, quantity, invoicedate, customer_id)``, made up for the tests."""
    full = [(i, s, d, q, t, "2.5", c, "France") for i, s, d, q, t, c in rows]
    return typed_lines(spark.createDataFrame(full, RAW_SCHEMA))


def test_matched_units_add_up(spark, sf01):
    found = runs.match_cancellations_to_sales(spark, sf01).checkpoint()
    assert found.filter("sale_invoice is not null and sold_at > cancelled_at").isEmpty()
    sold = runs.clean_fact(spark, sf01).groupBy("customer_id", "stockcode", F.col("invoice").alias("sale_invoice"),
                                                F.col("invoicedate").alias("sold_at")).agg(F.sum("quantity").alias("sold"))
    keys = ["customer_id", "stockcode", "sale_invoice", "sold_at"]
    taken = found.filter("sale_invoice is not null").groupBy(*keys).agg(F.sum("units").alias("taken"))
    assert taken.join(sold, keys).filter("taken <= sold").count() == taken.count() > 0


def test_a_chain_of_matches_is_one_product(spark):
    rows = []
    for n in range(50):  # code n shares its words with code n + 1: one by one in turn by spelling and by name
        code = f"P{n // 2:02d}" if n % 2 else f"p{n // 2:02d}"
        rows.append((str(n), code, f"LAMP {(n + 1) // 2} Blue", "1", "2023-01-01 10:00:00", "11"))
        rows.append((str(100 + n), code, f"blue  lamp {(n + 1) // 2}", "1", "2023-01-01 10:00:00", "11"))
    rows += [("1", "Q1", "blue blue lamp 3", "1", "2023-01-01 10:00:00", "11"), ("1", None, "LAMP 3 blue", "1", None, "11")]
    found = {r.stockcode: r for r in product_master(clean_transactions(_lines(spark, rows))).collect()}
    assert len(found) == 51 and found["Q1"].codes == 1
    assert {(r.product_id, r.product_name, r.codes) for c, r in found.items() if c != "Q1"} == {("P00", "LAMP 1 Blue", 50)}


def test_products_of_the_shop(spark, sf01):
    rows = runs.product_master(spark, sf01).collect()
    by_code, groups = {r.stockcode: r for r in rows}, defaultdict(set)
    for r in rows:
        groups[r.stockcode.lower()].add(r.product_id)
        assert by_code[r.product_id].product_id == r.product_id <= r.stockcode
    assert all(len(ids) == 1 for ids in groups.values())
    assert Counter(r.product_id for r in rows) == {r.product_id: r.codes for r in rows}
    assert len(rows) == runs.clean_fact(spark, sf01).filter("stockcode is not null").select("stockcode").distinct().count()
