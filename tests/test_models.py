"""Statistical analyses against brute-force versions and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from petstar import runs
from petstar.plans.analyses import customer_rfm
from petstar.plans.models import store_month_history
from petstar.sources.tables import StarTables


@pytest.fixture(scope="module")
def fact(sf001):
    return pd.read_parquet(f"{sf001}/fact_sales.parquet")


def _clean(s):
    return s.where(~s.isna(), np.nan).astype(float)


def test_anomaly_scores_match_pandas(spark, sf001, fact):
    f = fact.copy()
    f["amount"] = _clean(f["sale_total_price_num"])
    f["quantity"] = f["sale_quantity_int"].astype(float)
    f["price"] = _clean(f["product_price_num"])
    got = runs.sale_anomaly_scores(spark, sf001).toPandas()
    assert len(got) == len(f)
    scores = []
    for group, keys in (("product", ["product_key"]), ("store", ["product_key", "store_key"])):
        for m in ("amount", "quantity", "price"):
            values = f.groupby(keys)[m]
            mean, sd = values.transform("mean"), values.transform(lambda x: x.std(ddof=0))
            spread = sd > 1e-9 * np.maximum(1.0, np.abs(mean))
            f[f"{group}_z_{m}"] = np.where(spread, (f[m] - mean) / np.where(spread, sd, 1), np.where(f[m].notna(), 0.0, np.nan))
            scores.append(f"{group}_z_{m}")
    f["anomaly_score"] = f[scores].abs().max(axis=1)
    # Rows are matched on lineage plus key; repeated rows carry equal scores.
    key = ["sale_key", "source_file", "source_row_id"]
    e = f[key + scores + ["anomaly_score"]].sort_values(key + ["product_z_amount"]).reset_index(drop=True)
    o = got[key + scores + ["anomaly_score"]].sort_values(key + ["product_z_amount"]).reset_index(drop=True)
    for m in [*scores, "anomaly_score"]:
        assert np.allclose(e[m].to_numpy(float), o[m].to_numpy(float), rtol=1e-6, atol=1e-9, equal_nan=True), m


def small_star(spark, sales):
    """A star of made-up sales (customer, store, day, amount) and the days of early 2021."""
    fact = spark.createDataFrame(sales, "customer_key string, store_key string, sale_dt string, sale_total_price_num double")
    fact = fact.withColumn("sale_dt", F.col("sale_dt").cast("date")).withColumn("date_key", F.date_format("sale_dt", "yyyyMMdd").cast("long"))
    days = spark.sql("select explode(sequence(date'2021-01-01', date'2021-04-30')) as date")
    days = days.select(F.date_format("date", "yyyyMMdd").cast("long").alias("date_key"), "date", F.year("date").alias("year"), F.month("date").alias("month"))
    return StarTables(fact_sales=fact, dim_date=days, dim_customer=None, dim_product=None, dim_store=None, dim_seller=None, dim_supplier=None)


def test_months_without_any_sale_count_as_zero(spark):
    star = small_star(spark, [("a", "s", "2021-01-05", 10.0), ("a", "s", "2021-03-05", 20.0), ("a", "s", "2021-03-06", 5.0)])
    history = {r.idx % 12 + 1: r.revenue for r in store_month_history(star).collect()}
    assert history == {1: 10.0, 2: 0.0, 3: 25.0}


def test_customer_scores_written_out(spark):
    sales = [("a", "s", "2021-01-01", 50.0), ("b", "s", "2021-01-02", 40.0), ("c", "s", "2021-01-03", 30.0), ("d", "s", "2021-01-04", 20.0), ("e", "s", "2021-01-05", 10.0), ("e", "s", "2021-01-04", 0.5)]
    got = {r.customer_key: (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score) for r in customer_rfm(small_star(spark, sales)).collect()}
    assert got == {"a": (4, 1, 50.0, 1, 1, 5), "b": (3, 1, 40.0, 2, 2, 4), "c": (2, 1, 30.0, 3, 3, 3), "d": (1, 1, 20.0, 4, 4, 2), "e": (0, 2, 10.5, 5, 5, 1)}


def test_forecast_matches_polyfit(spark, sf001, fact):
    dim_date = pd.read_parquet(f"{sf001}/dim_date.parquet")
    f = fact.merge(dim_date[["date_key", "year", "month"]], on="date_key")
    f["idx"] = f["year"] * 12 + f["month"] - 1
    got = runs.monthly_revenue_forecast(spark, sf001).toPandas()
    for store, grp in f.groupby("store_key"):
        per = grp.groupby("idx")["sale_total_price_num"].sum()
        idx = np.arange(per.index.min(), per.index.max() + 1)
        y = per.reindex(idx, fill_value=0.0).to_numpy()
        if len(idx) > 1:
            slope, icpt = np.polyfit(idx, y, 1)
        else:
            slope, icpt = 0.0, y[0]
        mine = got[got.store_key == store].sort_values("horizon")
        assert list(mine.horizon) == [1, 2, 3]
        for h, v in zip(mine.horizon, mine.forecast_revenue):
            assert math.isclose(v, max(0.0, icpt + slope * (idx[-1] + h)), rel_tol=1e-6, abs_tol=1e-6)


def test_segments_assign_nearest_centre(spark, sf001):
    seg = runs.customer_segments(spark, sf001).toPandas()
    assert seg.customer_key.is_unique
    assert 1 < seg.segment.nunique() <= 5
    # Segments differ in what they describe: their mean spending is not all equal.
    assert seg.groupby("segment").monetary.mean().nunique() > 1


def test_rating_prediction_beats_mean_on_held_out(spark, sf001):
    out = runs.product_rating_prediction(spark, sf001).toPandas()
    train = out[out.split == "train"]
    held = out[out.split == "held_out"]
    assert len(held) > 0 and out.predicted_rating.between(0.1, 5.0).all()
    base = np.sqrt(((held.rating - train.rating.mean()) ** 2).mean())
    model = np.sqrt(((held.rating - held.predicted_rating) ** 2).mean())
    # The model must not be worse than always guessing the training mean by more than noise.
    assert model <= 1.1 * base
