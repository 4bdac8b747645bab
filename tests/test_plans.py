"""Physical-plan properties the reports rely on for large inputs."""

from __future__ import annotations

import pytest

from tillpoint import runs


def _executed(df) -> str:
    """The final physical plan after running ``df`` (adaptive re-planning included)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["clean_transactions", "customer_metrics", "country_monthly_revenue",
                                  "customer_country_history", "campaign_revenue_lift", "rfm_scores"])
def test_no_python_evaluation_in_report_plans(spark, sf001, name):
    plan = _executed(getattr(runs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_duplicate_removal_is_a_hash_aggregate(spark, sf001):
    plan = _executed(runs.clean_transactions(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_branches_share_the_cleaning_shuffle(spark, sf001):
    plan = _executed(runs.country_monthly_revenue(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_customer_sketches_stay_in_the_task_that_fills_them(spark, sf001):
    lines = _executed(runs.approx_product_reach(spark, sf001)).splitlines()
    merged = next(i for i, line in enumerate(lines) if "approx_count_distinct" in line)
    assert "partial_approx_count_distinct" in lines[merged + 1]
