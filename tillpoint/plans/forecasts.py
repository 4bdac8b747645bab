"""Forecasts: monthly revenue with prediction intervals, and weekly product demand.

Both fit small closed-form models with DataFrame aggregates.  Monthly revenue
is one series of at most a few hundred months; product demand fits one
least-squares trend per product from per-(product, week) sums, grouped by
product, so the work grows with products and weeks, never with raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import line_units
from tillpoint.functions.timeparse import month_index, period_label
from tillpoint.plans.sales import dated

#: Two-sided 95% normal quantile for prediction intervals.
Z95 = 1.959964


def monthly_revenue_forecast(clean: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month with sales.

    Model: log revenue = level + trend * month + seasonal effect of the
    calendar month (mean detrended residual of that month of year, when the
    history has it).  Intervals use the residual standard deviation with the
    usual widening for distance from the fitted months.
    """
    months = dated(clean).groupBy(month_index("invoice_year", "invoice_month").alias("t")).agg(
        (F.sum(line_units("quantity", "price")) / 100.0).alias("revenue")).filter(F.col("revenue") > 0)
    pts = months.withColumn("y", F.log("revenue")).withColumn("moy", F.col("t") % 12).checkpoint(eager=True)
    s = pts.agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("tb"), F.avg("y").alias("yb"),
                F.max("t").alias("last")).first()
    if not s["n"]:
        return pts.select(F.lit(None).cast("string").alias("year_month"),
                          *[F.lit(None).cast("double").alias(c) for c in ("forecast", "lower_95", "upper_95")]
                          ).limit(0)
    n, tb, yb, last = s["n"], s["tb"], s["yb"], s["last"]
    fit = pts.agg(F.sum((F.col("t") - tb) * (F.col("y") - yb)).alias("sxy"),
                  F.sum((F.col("t") - tb) ** 2).alias("sxx")).first()
    sxx = fit["sxx"] or 0.0
    slope = (fit["sxy"] or 0.0) / sxx if sxx else 0.0
    trend = F.lit(yb) + F.lit(slope) * (F.col("t") - tb)
    resid = pts.withColumn("r", F.col("y") - trend)
    seasonal = resid.groupBy("moy").agg(F.avg("r").alias("season"))
    fitted = resid.join(seasonal, "moy").withColumn("e", F.col("r") - F.col("season"))
    dof = max(n - 2 - seasonal.count(), 1)
    sigma = (fitted.agg(F.sum(F.col("e") ** 2)).first()[0] or 0.0) / dof
    sigma = sigma ** 0.5
    future = months.agg(F.max("t").alias("_last")).select(
        F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("t"))
    future = future.withColumn("moy", F.col("t") % 12).join(seasonal, "moy", "left")
    mean = F.lit(yb) + F.lit(slope) * (F.col("t") - tb) + F.coalesce("season", F.lit(0.0))
    spread = F.lit(Z95 * sigma) * F.sqrt(1 + 1.0 / n + ((F.col("t") - tb) ** 2) / (sxx if sxx else 1.0))
    return future.select(
        period_label(F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int")).alias("year_month"),
        F.round(F.exp(mean), 2).alias("forecast"),
        F.round(F.exp(mean - spread), 2).alias("lower_95"),
        F.round(F.exp(mean + spread), 2).alias("upper_95")).orderBy("year_month")


def weekly_units(clean: DataFrame) -> DataFrame:
    """Units per (product, ISO week starting Monday) over dated lines."""
    return dated(clean).groupBy(
        "stockcode", F.date_trunc("week", "invoicedate").cast("date").alias("week_start")
    ).agg(F.sum("quantity").alias("units"))


def product_demand_forecast(clean: DataFrame, horizon_weeks: int = 4, history_weeks: int = 12) -> DataFrame:
    """Weekly units per product for the ``horizon_weeks`` after the last week with sales.

    Each product gets a least-squares line through its last ``history_weeks``
    weeks (weeks without sales count as zero), fitted from per-product sums;
    forecasts are clipped at zero.  A product without sales in these weeks is
    forecast to sell nothing.
    """
    weeks = weekly_units(clean).filter(F.col("stockcode").isNotNull()).checkpoint(eager=True)
    last_week = weeks.agg(F.max("week_start")).first()[0]
    if last_week is None:
        return weeks.select("stockcode", "week_start", F.lit(0.0).alias("forecast_units")).limit(0)
    first_week = last_week - dt.timedelta(weeks=history_weeks - 1)
    placed = weeks.withColumn("x", (F.datediff("week_start", F.lit(first_week)) / 7).cast("double"))
    recent = F.when(F.col("x") >= 0, F.col("units")).otherwise(0)
    k = float(history_weeks)
    xs = [float(i) for i in range(history_weeks)]
    xbar = sum(xs) / k
    sxx = sum((x - xbar) ** 2 for x in xs)
    per = placed.groupBy("stockcode").agg(F.sum(recent).alias("sy"), F.sum(F.col("x") * recent).alias("sxy"))
    slope = (F.col("sxy") - F.lit(xbar) * F.col("sy")) / F.lit(sxx)
    level = F.col("sy") / F.lit(k)
    model = per.select("stockcode", level.alias("level"), slope.alias("slope"))
    ahead = model.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
    x_future = F.lit(k - 1) + F.col("h") - F.lit(xbar)
    return ahead.select(
        "stockcode",
        F.date_add(F.lit(last_week), (F.col("h") * 7).cast("int")).alias("week_start"),
        F.round(F.greatest(F.col("level") + F.col("slope") * x_future, F.lit(0.0)), 2).alias("forecast_units"))

