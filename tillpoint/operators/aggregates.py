"""Reusable aggregate expressions over clean or staged lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import line_units, price_units


def revenue_units() -> Column:
    """Exact sum of line amounts in pence."""
    return F.sum(line_units("quantity", "price"))


def price_units_sum() -> Column:
    """Exact sum of unit prices in pence (for a per-line mean price)."""
    return F.sum(price_units("price"))


def distinct_invoices() -> Column:
    """Distinct non-null invoices."""
    return F.countDistinct("invoice")


def most_frequent(column: str) -> Column:
    """The non-null value on most rows, ties to the lowest value in code-point order."""
    return F.mode(column, deterministic=True)


def distinct_count_by(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Per key, the number of distinct non-null values of ``column``.

    De-duplicating (key, value) pairs first is a plain partial-aggregated
    shuffle; a hot key costs one row per distinct value, not one per line.
    Nulls are left out by ``count(column)`` after the de-duplication rather
    than by a filter before it: a filter would be pushed into the input's own
    plan and stop Spark from sharing that input's shuffle between branches.
    """
    pairs = df.select(*keys, column).distinct()
    return pairs.groupBy(*keys).agg(F.count(column).alias(alias))


def mode_by(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Per key, the non-null value on most rows, ties to the lowest value in code-point order."""
    counts = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    # Null values sort after every real value, so they never win unless nothing else exists.
    smallest = F.struct(F.col(column).isNull().alias("missing"), (-F.col("_n")).alias("n"),
                        F.col(column).alias("v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(column), smallest).alias(alias))


def join_on_keys(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join per-key tables onto the first one; keys match null-safely (a null key is a group)."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                               *[c for c in right.columns if c not in keys])
        cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
        return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
    return reduce(step, frames[1:], frames[0])


def grouped_with_distincts(df: DataFrame, keys: list[str], aggs: list[Column],
                           distincts: dict[str, str]) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus exact distinct counts (``alias -> column``).

    With two or more distinct counts in one aggregate Spark expands every row
    once per counted column; here each count is its own de-duplication and
    the results are joined at key grain.  Keys with no non-null value of a
    counted column get 0.
    """
    base = df.groupBy(*keys).agg(*aggs)
    if len(distincts) < 2:
        extra = [F.countDistinct(c).alias(a) for a, c in distincts.items()]
        return df.groupBy(*keys).agg(*aggs, *extra)
    joined = join_on_keys([base] + [distinct_count_by(df, keys, c, a) for a, c in distincts.items()], keys)
    return joined.withColumns({a: F.coalesce(F.col(a), F.lit(0)).cast("long") for a in distincts})
