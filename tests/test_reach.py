"""Estimates from stored daily summaries lie near the exact counts."""

import datetime
import math

from petstar import runs
from petstar.plans import reach
from petstar.sources.tables import read_table


def test_customers_of_the_last_days_from_daily_summaries(spark, sf001):
    got = {r.sale_dt: r for r in runs.rolling_active_customers(spark, sf001).collect()}
    days = {}
    for day, customer in read_table(spark, sf001, "fact_sales").where("sale_dt is not null").select("sale_dt", "customer_key").distinct().collect():
        days.setdefault(day, set()).add(customer)
    assert got.keys() == days.keys()
    for span in (7, 30, 365):
        errors = []
        for day, row in got.items():
            exact = set().union(*(days.get(day - datetime.timedelta(days=n), ()) for n in range(span)))
            errors.append(row[f"customers_{span}d"] / len(exact) - 1)
        assert max(map(abs, errors)) <= 0.1
        assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.02


def test_each_task_forms_the_groups_of_a_bounded_number_of_sales(spark, sf001, monkeypatch):
    whole = sorted(map(str, runs.customer_reach_by_place(spark, sf001).collect()))
    monkeypatch.setattr(reach, "SALES_PER_TASK", 100)
    tasks = read_table(spark, sf001, "fact_sales").count() // 100 + 1
    divided = runs.customer_reach_by_place(spark, sf001)
    assert f", {tasks})" in divided._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, divided.collect())) == whole
