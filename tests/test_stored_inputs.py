"""Jobs that need the clean lines many times store them once, in little space."""

from __future__ import annotations

from tillpoint import runs


def test_reports_with_many_passes_clean_the_lines_once(spark, sf001):
    files = runs.cohort_retention(spark, sf001).inputFiles()
    assert files and all("/fact-" in f for f in files)
