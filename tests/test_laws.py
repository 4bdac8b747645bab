"""Reports whose result is fixed by laws rather than one exact table."""

from __future__ import annotations

from collections import Counter

from tillpoint import runs


def test_quarantine_accounts_for_every_removed_line(spark, sf01):
    quarantined = runs.quarantine_rejected_lines(spark, sf01)
    by_reason = dict(quarantined.groupBy("reject_reason").count().collect())
    funnel = {r["step"]: r["rows_removed"] for r in runs.cleaning_funnel(spark, sf01).collect()}
    assert {k: v for k, v in funnel.items() if v} == by_reason
    raw = runs.raw_lines(spark, sf01).count()
    assert quarantined.count() + runs.clean_transactions(spark, sf01).count() == raw
    # quarantined rows are raw rows, unchanged
    raw_rows = Counter(map(tuple, runs.raw_lines(spark, sf01).collect()))
    q_rows = Counter(tuple(r)[:8] for r in quarantined.collect())
    assert not q_rows - raw_rows


def test_staging_keys_are_one_to_n(spark, sf01):
    staged = runs.stg_transactions(spark, sf01)
    fact = runs.clean_transactions(spark, sf01)
    rows = staged.collect()
    assert Counter(tuple(r)[1:] for r in rows) == Counter(
        tuple(r) for r in fact.select("invoice", "stockcode", "description", "customer_id", "country",
                                      "invoicedate", "invoice_year", "invoice_month", "quantity", "price",
                                      "line_revenue").collect())
    numbers = sorted(int(r["transaction_id"].rsplit("-", 1)[1]) for r in rows if r["transaction_id"])
    assert len(numbers) == len(set(numbers)) and numbers[-1] <= len(rows) and numbers[0] >= 1
    assert all(r["transaction_id"] is None for r in rows if r["invoice"] is None or r["stockcode"] is None)


def test_quality_checks_all_pass(spark, sf01):
    rows = runs.data_quality_checks(spark, sf01).collect()
    assert {r["check_name"] for r in rows} == {"rows_accounted", "units_agree", "revenue_agree",
                                                "keys_complete", "values_valid", "rerun_stable"}
    assert all(r["passed"] for r in rows)
