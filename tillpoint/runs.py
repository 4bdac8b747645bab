"""Ready-to-run reports over a folder of Parquet tables.

Every function here takes a session and the folder that holds the shop's
tables (``invoice_lines.parquet``, ``line_arrivals.parquet``,
``campaigns.parquet``, ``campaign_responses.parquet``) and returns the report
as a DataFrame.  Jobs that store tables write them under the session's
``spark.checkpoint.dir``, in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import clean_transactions as clean_lines
from tillpoint.plans import (
    approximate,
    audit,
    baskets,
    calendar,
    campaigns,
    changes,
    corrections,
    customers,
    forecasts,
    incremental,
    kept_marts,
    marts,
    models,
    products,
    profiling,
    quality,
    returns,
    revisions,
    sales,
    sequences,
    similarity,
)
from tillpoint.plans.staging import stage_transactions
from tillpoint.sources.invoice_lines import RAW_COLUMNS, read_invoice_lines, typed_lines, typed_lines_with_raw
from tillpoint.sources.tables import new_table_path, overwrite_table, publish_view, read_table


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice-line extract, every column text."""
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def typed_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with null tokens applied and quantity and price as double."""
    return typed_lines(raw_lines(spark, data_dir))


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale lines computed from the raw extract (not stored)."""
    return clean_lines(typed_raw_lines(spark, data_dir))


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract, store it as this run's fact table and scan it back."""
    path = new_table_path(spark, "fact")
    overwrite_table(clean_fact(spark, data_dir), path)
    return read_table(spark, path)


def _store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_table_path(spark, label)
    overwrite_table(df, path)
    return read_table(spark, path)


# -- the cleaning layer -----------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines cleaned by the ten fixed steps."""
    return clean_fact(spark, data_dir)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and left after each cleaning rule."""
    return audit.cleaning_funnel(typed_raw_lines(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed raw line with the first rule it failed, stored as a quarantine table."""
    rejected = audit.quarantine_rejected_lines(typed_lines_with_raw(raw_lines(spark, data_dir)))
    return _store(spark, rejected, "quarantine")


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines whose customer or description could be filled in, added to the stored fact table."""
    path = new_table_path(spark, "fact")
    overwrite_table(clean_fact(spark, data_dir), path)
    return corrections.add_repaired_lines(spark, typed_raw_lines(spark, data_dir), path)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, customers and revenue of the stored fact table."""
    return audit.load_summary(stored_fact(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw extract before cleaning."""
    return profiling.profile_report(raw_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw lines in stored order."""
    return profiling.preview_rows(spark, table_path(data_dir, "invoice_lines"), 5)


# -- staging and marts ------------------------------------------------------

def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view (with its surrogate key) over the stored fact table."""
    return publish_view(stage_transactions(stored_fact(spark, data_dir)), "stg_transactions")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer mart, stored and read back, highest revenue first."""
    mart = marts.customer_metrics(stg_transactions(spark, data_dir))
    return _store(spark, mart, "customer_metrics").orderBy(F.desc("total_revenue"), "customer_id")


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product mart, stored and read back, highest revenue first."""
    mart = marts.product_metrics(stg_transactions(spark, data_dir))
    return _store(spark, mart, "product_metrics").orderBy(F.desc("total_revenue"), "stockcode")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart, stored and read back, in calendar order."""
    mart = marts.monthly_revenue(stg_transactions(spark, data_dir))
    return _store(spark, mart, "monthly_revenue").orderBy(
        F.asc_nulls_last("invoice_year"), F.asc_nulls_last("invoice_month"))


# -- sales reports ----------------------------------------------------------

def _clean_report(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean_fact(spark, data_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _stored_report(fn):
    """As :func:`_clean_report`, for reports that read the clean lines many times and would clean them anew each time."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(stored_fact(spark, data_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


country_revenue = _clean_report(sales.country_revenue)
country_monthly_revenue = _clean_report(sales.country_monthly_revenue)
product_monthly_sales = _clean_report(sales.product_monthly_sales)
customer_monthly_spend = _clean_report(sales.customer_monthly_spend)
daily_revenue = _clean_report(sales.daily_revenue)
weekday_hour_revenue = _clean_report(sales.weekday_hour_revenue)
invoice_totals = _clean_report(sales.invoice_totals)
order_value_percentiles_monthly = _clean_report(sales.order_value_percentiles_monthly)
basket_size_monthly = _clean_report(sales.basket_size_monthly)
top_products_monthly = _clean_report(sales.top_products_monthly)
top_customers = _clean_report(sales.top_customers)
customer_revenue_pareto = _clean_report(sales.customer_revenue_pareto)
abc_product_classes = _clean_report(sales.abc_product_classes)
product_revenue_rank = _clean_report(sales.product_revenue_rank)
price_history = _clean_report(sales.price_history)
revenue_change_drivers = _clean_report(changes.revenue_change_drivers)
price_change_effects = _clean_report(changes.price_change_effects)

# -- customer reports -------------------------------------------------------

rfm_scores = _clean_report(customers.rfm_scores)
cohort_retention = _stored_report(customers.cohort_retention)
new_vs_returning_monthly = _clean_report(customers.new_vs_returning_monthly)
purchase_intervals = _clean_report(customers.purchase_intervals)
customer_country_conflicts = _clean_report(customers.customer_country_conflicts)
product_description_variants = _clean_report(customers.product_description_variants)
customer_country_history = _clean_report(customers.customer_country_history)


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers written more than one way in the raw extract."""
    return customers.customer_id_variants(typed_raw_lines(spark, data_dir))


# -- calendar reports -------------------------------------------------------

yoy_monthly_revenue = _clean_report(calendar.yoy_monthly_revenue)
ytd_revenue = _clean_report(calendar.ytd_revenue)
monthly_revenue_filled = _clean_report(calendar.monthly_revenue_filled)
daily_revenue_anomalies = _clean_report(calendar.daily_revenue_anomalies)

# -- what cleaning drops ----------------------------------------------------


def cancellation_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices, lines, units and value per month."""
    return returns.cancellation_summary_monthly(typed_raw_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and cancelled per product, with the return rate."""
    typed = typed_raw_lines(spark, data_dir)
    return returns.product_return_rates(clean_lines(typed), typed)


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue, cancelled value and net revenue per month."""
    typed = typed_raw_lines(spark, data_dir)
    return returns.net_revenue_monthly(clean_lines(typed), typed)


def anonymous_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales dropped only for lacking a customer, per month, with their revenue share."""
    typed = typed_raw_lines(spark, data_dir)
    return returns.anonymous_sales_monthly(clean_lines(typed), typed)


def match_cancellations_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled units with the purchases they came from."""
    typed = typed_raw_lines(spark, data_dir)
    return returns.match_cancellations_to_sales(clean_lines(typed), typed)


# -- quality ----------------------------------------------------------------

def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once, with their copies."""
    return quality.duplicate_line_groups(typed_raw_lines(spark, data_dir))


def fact_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean lines partitioned by year and month; report rows and revenue per stored partition."""
    path = new_table_path(spark, "fact-by-month")
    quality.write_fact_partitioned(clean_fact(spark, data_dir), path)
    return quality.partition_summary(spark, path)


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency checks between raw lines, fact table, staging and marts (raises on a failure)."""
    return quality.data_quality_checks(spark, typed_raw_lines(spark, data_dir),
                                       new_table_path(spark, "fact"), new_table_path(spark, "fact-rerun"))


# -- approximate reports ----------------------------------------------------

approx_distinct_customers_monthly = _clean_report(approximate.approx_distinct_customers_monthly)
approx_product_reach = _clean_report(approximate.approx_product_reach)
approx_order_value_quantiles = _clean_report(approximate.approx_order_value_quantiles)
approx_top_products = _clean_report(approximate.approx_top_products)


def sample_lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of clean lines."""
    return approximate.sample_lines_by_country(typed_raw_lines(spark, data_dir))


# -- campaigns --------------------------------------------------------------

def campaign_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted, responded and response rate per campaign and channel."""
    return campaigns.campaign_response_rates(
        spark.read.parquet(table_path(data_dir, "campaign_responses")),
        spark.read.parquet(table_path(data_dir, "campaigns")))


def campaign_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend in the 30 days after a send, responders against non-responders."""
    return campaigns.campaign_revenue_lift(
        spark.read.parquet(table_path(data_dir, "campaign_responses")), clean_fact(spark, data_dir))


# -- baskets ----------------------------------------------------------------

product_pair_support = _clean_report(baskets.product_pair_support)
association_rules = _clean_report(baskets.association_rules)
frequent_itemsets = _clean_report(baskets.frequent_itemsets)
purchase_sequences = _clean_report(sequences.purchase_sequences)


# -- incremental loads ------------------------------------------------------

#: Feed batches merged per run of the incremental load: one week of 10-minute batches.
BATCHES_PER_MERGE = 7 * 144


def _merge_weekly(spark: SparkSession, data_dir: str, root: str,
                  *followers: incremental.Follower) -> incremental.IncrementalFact:
    return incremental.merge_feed(spark, typed_raw_lines(spark, data_dir),
                                  spark.read.parquet(table_path(data_dir, "line_arrivals")),
                                  root, BATCHES_PER_MERGE, followers)


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after merging every feed batch, week by week, into the historical load."""
    return _merge_weekly(spark, data_dir, new_table_path(spark, "incremental")).fact()


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue table kept current by refreshing only the months each merge touched."""
    root = new_table_path(spark, "incremental")
    monthly = incremental.MonthlyTable(spark, f"{root}/monthly_revenue")
    _merge_weekly(spark, data_dir, root, monthly)
    return monthly.read()


def incremental_customer_product_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer and product marts kept current by updating only the keys each merge touched."""
    root = new_table_path(spark, "incremental")
    customer, product = kept_marts.customer_mart(f"{root}/customers"), kept_marts.product_mart(f"{root}/products")
    store = _merge_weekly(spark, data_dir, root, customer, product)
    return kept_marts.marts_with_growth(store, customer, product)


def fact_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load report of the fact table as it stood after the history and after each day of the feed."""
    store = incremental.IncrementalFact(spark, new_table_path(spark, "incremental"))
    store.load_history(typed_raw_lines(spark, data_dir))
    store.merge_by_day(spark.read.parquet(table_path(data_dir, "line_arrivals")))
    return audit.load_reports(store.merge_log(), store.lines_by_load())


def monthly_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue grew as late lines came in."""
    feed = typed_lines(spark.read.parquet(table_path(data_dir, "line_arrivals")))
    return revisions.monthly_revenue_revisions(typed_raw_lines(spark, data_dir), feed)


product_master = _clean_report(products.product_master)


# -- models and forecasts -----------------------------------------------------

customer_segments_kmeans = _stored_report(models.customer_segments_kmeans)
churn_model = _stored_report(models.churn_model)
als_recommendations = _clean_report(models.als_recommendations)
customer_lifetime_value_model = _stored_report(models.customer_lifetime_value_model)
monthly_revenue_forecast = _clean_report(forecasts.monthly_revenue_forecast)


def campaign_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response scores for the last campaign's targets, from a model of the earlier campaigns."""
    return models.campaign_response_model(
        spark.read.parquet(table_path(data_dir, "campaign_responses")), clean_fact(spark, data_dir))


def history_and_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw lines of the historical extract and the live feed together."""
    feed = spark.read.parquet(table_path(data_dir, "line_arrivals")).select(*RAW_COLUMNS)
    return typed_lines(raw_lines(spark, data_dir).select(*RAW_COLUMNS).unionByName(feed))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per product for the next four weeks, from history and the live feed."""
    return forecasts.product_demand_forecast(clean_lines(history_and_feed_lines(spark, data_dir)))


product_similarity_neighbors = _clean_report(similarity.product_similarity_neighbors)


repeat_purchase_rate_monthly = _clean_report(customers.repeat_purchase_rate_monthly)


def country_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and cancelled per country, with the return rate."""
    typed = typed_raw_lines(spark, data_dir)
    return returns.country_return_rates(clean_lines(typed), typed)
