"""Joins against tables that are small as a rule but have no bound of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_small(large: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner",
               most_rows: int = 200_000) -> DataFrame:
    """Join ``large`` to ``small``, sending ``small`` to every task only if it has at most ``most_rows`` rows.

    A longer ``small`` is joined by a shuffle of both sides.  ``small`` is counted, so it should be a
    stored or cheap table with narrow rows.
    """
    if small.limit(most_rows + 1).count() <= most_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)
