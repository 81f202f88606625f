"""Approximate reports against exact counts computed by brute force in pandas."""

import math

import pandas as pd
import pytest

from petstar import runs


@pytest.fixture(scope="module")
def frames(sf001):
    fact = pd.read_parquet(f"{sf001}/fact_sales.parquet")
    cust = pd.read_parquet(f"{sf001}/dim_customer.parquet")
    return fact, cust


def test_customers_by_country(spark, sf001, frames):
    fact, cust = frames
    j = fact[["customer_key"]].merge(cust[["customer_key", "country"]], on="customer_key", how="left")
    exact = j.groupby(j["country"].fillna("<none>"))["customer_key"].nunique().to_dict()
    got = {("<none>" if r.customer_country is None else r.customer_country): r.approx_customers
           for r in runs.approx_customers_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_monthly_active_customers(spark, sf001, frames):
    fact, _ = frames
    dated = fact[fact["sale_dt"].notna()]
    d = pd.to_datetime(dated["sale_dt"])
    exact = dated.groupby([d.dt.year, d.dt.month])["customer_key"].nunique().to_dict()
    got = {(r.year, r.month): r.approx_customers for r in runs.approx_monthly_active_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_sale_total_quantiles(spark, sf001, frames):
    fact, _ = frames
    ok = fact[fact["sale_total_price_num"].notna() & ~fact["sale_total_price_num"].apply(lambda x: x is not None and math.isnan(x))]
    got = {r.store_key: r for r in runs.approx_sale_total_quantiles(spark, sf001).collect()}
    assert set(got) == set(ok["store_key"].unique())
    for store, grp in ok.groupby("store_key"):
        vals = sorted(grp["sale_total_price_num"])
        n = len(vals)
        r = got[store]
        assert r.n_sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = q * n
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products(spark, sf001, frames):
    fact, _ = frames
    exact = fact.groupby("product_key").size().sort_values(ascending=False)
    total = len(fact)
    got = {r.product_key: r.approx_sales for r in runs.approx_top_products(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total
    twentieth = exact.iloc[min(20, len(exact)) - 1]
    for k, v in exact.items():
        if v > twentieth + 0.002 * total:
            assert k in got
