"""Reports without one exact answer: checked by their defining properties."""

from __future__ import annotations

import math
from collections import Counter

from tests.compare import duck_rows
from tillpoint import runs
from tillpoint.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from tillpoint.plans import sales


def _auc(pairs):
    """Area under the ROC curve from (label, score) pairs (ties count half)."""
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return float("nan")
    ranked = sorted([(s, y) for y, s in pairs])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_kmeans_is_a_fixed_point(spark, sf01):
    rows = runs.customer_segments_kmeans(spark, sf01).collect()
    segs = {r["segment"] for r in rows}
    assert segs == set(range(5))
    feats = ("f_recency", "f_frequency", "f_monetary")
    cent = {}
    for s in segs:
        members = [r for r in rows if r["segment"] == s]
        cent[s] = [sum(r[f] for r in members) / len(members) for f in feats]
    for r in rows:
        d = {s: sum((r[f] - c[i]) ** 2 for i, f in enumerate(feats)) for s, c in cent.items()}
        assert d[r["segment"]] <= min(d.values()) + 1e-9


def test_churn_model_quality(spark, sf01):
    rows = runs.churn_model(spark, sf01).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert all(int(r["customer_id"]) % 5 == 0 for r in rows)
    counts = Counter(r["churned"] for r in rows)
    auc = _auc([(r["churned"], r["churn_probability"]) for r in rows])
    if min(counts.values()) >= 200:
        assert auc >= 0.70
    else:
        assert auc > 0.5


def test_campaign_response_model_quality(spark, sf01):
    rows = runs.campaign_response_model(spark, sf01).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    counts = Counter(r["responded"] for r in rows)
    auc = _auc([(r["responded"], r["score"]) for r in rows])
    if min(counts.values()) >= 200:
        assert auc >= 0.65
    else:
        assert auc > 0.5


def test_recommendations_are_new_products(spark, sf001):
    recs = runs.als_recommendations(spark, sf001).collect()
    bought = {(r["customer_id"], r["stockcode"]) for r in runs.clean_transactions(spark, sf001).collect()}
    assert recs and not any((r["customer_id"], r["stockcode"]) in bought for r in recs)
    per = Counter(r["customer_id"] for r in recs)
    products = {code for _, code in bought if code is not None}
    for customer in {c for c, _ in bought}:
        unseen = len(products - {code for c, code in bought if c == customer})
        assert per.get(customer, 0) == min(10, unseen)


def test_approximate_distinct_customers_within_bound(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in runs.approx_distinct_customers_monthly(spark, sf01).collect()}
    _, exact = duck_rows(f"SELECT invoice_year, invoice_month, count(DISTINCT customer_id) FROM ({CLEAN_TRANSACTIONS_SQL}) "
                         "WHERE invoicedate IS NOT NULL GROUP BY 1, 2", sf01)
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n + 2


def test_approximate_quantiles_within_rank_error(spark, sf01):
    got = {(r["invoice_year"], r["invoice_month"]): r for r in runs.approx_order_value_quantiles(spark, sf01).collect()}
    inv = [r for r in sales.invoice_totals(runs.clean_fact(spark, sf01)).collect() if r["invoicedate"]]
    by_month = {}
    for r in inv:
        by_month.setdefault((r["invoicedate"].year, r["invoicedate"].month), []).append(r["invoice_value"])
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[key]["invoices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 0.01 <= got[key][col] <= values[hi - 1] + 0.01


def test_top_products_estimate(spark, sf01):
    rows = runs.approx_top_products(spark, sf01).collect()
    clean = runs.clean_transactions(spark, sf01).collect()
    counts = Counter(r["stockcode"] for r in clean)
    total = len(clean)
    t20 = sorted(counts.values(), reverse=True)[19]
    listed = {r["stockcode"] for r in rows}
    assert len(rows) == 20 and sorted(r["rank"] for r in rows) == list(range(1, 21))
    for r in rows:
        assert abs(r["est_lines"] - counts[r["stockcode"]]) <= 0.005 * total
        assert counts[r["stockcode"]] >= t20 - 0.01 * total
    for code, c in counts.items():
        if c > t20 + 0.01 * total:
            assert code in listed


def test_sample_is_a_repeatable_sub_multiset(spark, sf01):
    a = runs.sample_lines_by_country(spark, sf01).collect()
    b = runs.sample_lines_by_country(spark, sf01).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    clean = Counter(map(tuple, runs.clean_transactions(spark, sf01).collect()))
    assert not Counter(map(tuple, a)) - clean
    n_by = Counter(r[7] for r in clean.elements())
    k_by = Counter(r["country"] for r in a)
    for country, n in n_by.items():
        if n >= 2000:
            assert abs(k_by[country] - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_forecasts_have_the_horizon(spark, sf01):
    months = runs.monthly_revenue_forecast(spark, sf01).collect()
    assert len(months) == 3 and all(r["lower_95"] <= r["forecast"] <= r["upper_95"] for r in months)
    demand = runs.product_demand_forecast(spark, sf01).collect()
    per = Counter(r["stockcode"] for r in demand)
    assert set(per.values()) == {4} and all(r["forecast_units"] >= 0 for r in demand)

