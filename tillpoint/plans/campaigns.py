"""Campaign reports: response rates and the spend lift of responders.

The campaign table is tiny and fixed, so it is broadcast after its size is
checked.  Spend after a send is a range condition on time; instead of joining
every response with every line of its customer, lines are first reduced to one
row per (customer, UTC day).  Each response's 30-day window is covered by 29
whole days, joined on (customer, day), plus the two partly covered days at its
ends, whose lines are compared to the exact send time.  Every join key
includes a day, so a customer with a large share of the lines spreads over
many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import div_round, line_units
from tillpoint.functions.sqltext import CLEAN_LINES_SQL, div_round_sql
from tillpoint.functions.timeparse import ntz_as_utc

#: Largest table broadcast without a shuffle join.
BROADCAST_ROW_LIMIT = 100_000
_DAY = 86_400


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def campaign_response_rates(responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per (campaign, channel): name, targeted, responded and response rate."""
    names = broadcast_if_small(campaigns.select("campaign_id", "campaign_name"))
    agg = responses.groupBy("campaign_id", "channel").agg(
        F.count(F.lit(1)).alias("targeted"), F.sum("responded").cast("long").alias("responded"))
    out = agg.join(names, "campaign_id", "inner")
    return out.select("campaign_id", "channel", "campaign_name", "targeted", "responded",
                      div_round(F.col("responded") * 100, "targeted", 2).alias("response_rate_pct"))


def spend_after_send(responses: DataFrame, clean: DataFrame, days: int = 30) -> DataFrame:
    """Per response row: spend in pence of its customer's clean lines in (sent_at, sent_at + days]."""
    lines = clean.filter(F.col("invoicedate").isNotNull()).select(
        "customer_id", F.unix_seconds(ntz_as_utc("invoicedate")).alias("_t"),
        line_units("quantity", "price").alias("_p"))
    by_time = lines.groupBy("customer_id", "_t").agg(F.sum("_p").alias("_p"))
    by_time = by_time.withColumn("_day", F.floor(F.col("_t") / _DAY))
    by_day = by_time.groupBy("customer_id", "_day").agg(F.sum("_p").alias("_p"))

    r = responses.select("response_id", "customer_id",
                         F.unix_seconds("sent_at").alias("_lo")).withColumn("_hi", F.col("_lo") + days * _DAY)
    r = r.withColumn("_d0", F.floor(F.col("_lo") / _DAY)).withColumn("_d1", F.floor(F.col("_hi") / _DAY))
    whole = (r.select("response_id", "customer_id",
                      F.explode(F.sequence(F.col("_d0") + 1, F.col("_d1") - 1)).alias("_day"))
             .join(by_day, ["customer_id", "_day"])
             .groupBy("response_id").agg(F.sum("_p").alias("_whole")))
    edges = (r.select("response_id", "customer_id", "_lo", "_hi",
                      F.explode(F.array_distinct(F.array("_d0", "_d1"))).alias("_day"))
             .join(by_time, ["customer_id", "_day"])
             .filter((F.col("_t") > F.col("_lo")) & (F.col("_t") <= F.col("_hi")))
             .groupBy("response_id").agg(F.sum("_p").alias("_edge")))
    spend = (responses.select("response_id", "campaign_id", "responded")
             .join(whole, "response_id", "left").join(edges, "response_id", "left"))
    return spend.withColumn("_spend", F.coalesce("_whole", F.lit(0)) + F.coalesce("_edge", F.lit(0)))


def campaign_revenue_lift(responses: DataFrame, clean: DataFrame, days: int = 30) -> DataFrame:
    """Per campaign: responders, non-responders, their mean spend after the send, and the lift."""
    spend = spend_after_send(responses, clean, days)
    agg = spend.groupBy("campaign_id").agg(
        F.count_if(F.col("responded") == 1).alias("responders"),
        F.count_if(F.col("responded") == 0).alias("non_responders"),
        F.sum(F.when(F.col("responded") == 1, F.col("_spend"))).alias("_sr"),
        F.sum(F.when(F.col("responded") == 0, F.col("_spend"))).alias("_sn"))
    sr = F.coalesce(F.col("_sr"), F.lit(0)).cast("decimal(38,0)")
    sn = F.coalesce(F.col("_sn"), F.lit(0)).cast("decimal(38,0)")
    nr = F.col("responders").cast("decimal(38,0)")
    nn = F.col("non_responders").cast("decimal(38,0)")
    lift = F.when((F.col("responders") > 0) & (F.col("non_responders") > 0),
                  div_round(sr * nn - sn * nr, nr * nn * 100, 2))
    return agg.select("campaign_id", "responders", "non_responders",
                      div_round(sr, nr * 100, 2).alias("responder_avg_spend"),
                      div_round(sn, nn * 100, 2).alias("non_responder_avg_spend"),
                      lift.alias("lift"))


#: Reference SQL (DuckDB) for response rates per campaign and channel.
CAMPAIGN_RESPONSE_RATES_SQL = f"""
SELECT r.campaign_id, r.channel, any_value(c.campaign_name) AS campaign_name, count(*) AS targeted,
       CAST(sum(r.responded) AS BIGINT) AS responded,
       {div_round_sql('sum(r.responded) * 100', 'count(*)', 2)} AS response_rate_pct
FROM campaign_responses r JOIN campaigns c ON r.campaign_id = c.campaign_id
GROUP BY r.campaign_id, r.channel"""

#: Reference SQL (DuckDB, over raw ``invoice_lines`` and ``campaign_responses``) for the spend lift.
CAMPAIGN_REVENUE_LIFT_SQL = "WITH " + CLEAN_LINES_SQL + f""",
lines AS (SELECT customer_id, epoch(invoicedate) AS t, pence FROM clean WHERE invoicedate IS NOT NULL),
spend AS (SELECT r.response_id, r.campaign_id, r.responded,
                 coalesce((SELECT sum(l.pence) FROM lines l WHERE l.customer_id = r.customer_id
                           AND l.t > epoch(r.sent_at) AND l.t <= epoch(r.sent_at) + 30 * 86400), 0) AS s
          FROM campaign_responses r),
agg AS (SELECT campaign_id, count(*) FILTER (WHERE responded = 1) AS nr, count(*) FILTER (WHERE responded = 0) AS nn,
               coalesce(sum(s) FILTER (WHERE responded = 1), 0) AS sr,
               coalesce(sum(s) FILTER (WHERE responded = 0), 0) AS sn
        FROM spend GROUP BY 1)
SELECT campaign_id, nr AS responders, nn AS non_responders,
       {div_round_sql('sr', 'nr * 100', 2)} AS responder_avg_spend,
       {div_round_sql('sn', 'nn * 100', 2)} AS non_responder_avg_spend,
       CASE WHEN nr > 0 AND nn > 0 THEN {div_round_sql('sr * nn - sn * nr', 'nr * nn * 100', 2)} END AS lift
FROM agg"""
