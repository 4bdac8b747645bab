"""How the cleaning of large inputs is spread over tasks."""

from __future__ import annotations

from tillpoint import runs
from tillpoint.operators import cleaning


def test_lines_are_not_added_up_before_the_shuffle(spark, sf001):
    clean = runs.clean_transactions(spark, sf001)
    before_shuffle = clean._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1]
    assert "HashAggregate" not in before_shuffle and "hashpartitioning" not in before_shuffle.split("\n", 1)[1]


def test_tasks_follow_the_number_of_lines(spark, sf001, monkeypatch):
    lines = runs.typed_raw_lines(spark, sf001)
    expected = sorted(map(str, cleaning.clean_transactions(lines).collect()))
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 1000)
    many = cleaning.clean_transactions(lines)
    assert many.rdd.getNumPartitions() == lines.count() // 1000 + 1
    assert sorted(map(str, many.collect())) == expected
