"""Reconciliation, baskets and the demand forecast."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sprocket.plans import activity, baskets, forecast, margins, reconcile
from sprocket.plans.silver import cleanse_sales_details, silver_table
from tests.compare import assert_same_rows


JOBS = [
    (baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    (reconcile.reconcile_layers, reconcile.RECONCILE_LAYERS_SQL),
    (margins.product_margins, margins.PRODUCT_MARGINS_SQL),
    (activity.active_customers_daily, activity.ACTIVE_CUSTOMERS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference(spark, sf001, duck_sf001, odd, duck_odd, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_a_huge_order_is_split_and_gives_every_pair_once(spark):
    products = [("big", f"p{i:03}") for i in range(150)] + [("small", "p001"), ("small", "p000"), ("one", "p005")]
    found = baskets.product_pairs(spark.createDataFrame(products, "order_number string, product string"), block=16)
    pairs = sorted(tuple(r) for r in found.collect())
    assert pairs == sorted([*combinations([p for _, p in products[:150]], 2), ("p000", "p001")])


def test_pairs_of_small_and_large_orders(spark):
    # Made-up lines: each order has one product more than the one before, and each line comes twice.
    lines = [(f"o{n} ", f"p{i:02}") for n in range(12) for i in range(n)] * 2 + [("o5", None), (None, "p01")]
    orders = baskets.order_products(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"))
    assert orders.count() == 11
    found = Counter(map(tuple, baskets.order_pairs(orders, block=4).collect()))
    assert found == Counter((f"P{i:02}", f"P{k:02}") for n in range(12) for k in range(n) for i in range(k))


def error(found, guess):
    joined = found.join(guess, "product_number")
    return joined.agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("actual_quantity"))), F.sum(F.abs(F.col("mean") - F.col("actual_quantity")))).first()


def test_forecast_is_about_as_good_as_last_years_mean_or_better(spark, sf001, odd):
    for folder in (sf001, odd):
        sales = silver_table(spark, folder, "crm_sales_details")
        found = forecast.build_demand_forecast(sales)
        units = forecast.monthly_units(sales, forecast.FIRST_MONTH).where("at between -12 and -1")
        own, mean = error(found, units.groupBy("product_number").agg((F.sum("units") / 12).alias("mean")))
        assert own <= 1.05 * mean
        assert found.count() == 3 * units.select("product_number").distinct().count()
        assert found.where("forecast_quantity < 0 or isnan(forecast_quantity)").isEmpty()


def test_later_lines_change_no_forecast(spark, sf0001):
    sales = silver_table(spark, sf0001, "crm_sales_details")
    changed = sales.where("sls_order_dt < '2024-10-01' or sls_quantity % 2 = 0").withColumn("sls_quantity", F.when(F.col("sls_order_dt") >= "2024-10-01", 1000).otherwise(F.col("sls_quantity")))
    one, two = (forecast.build_demand_forecast(x) for x in (sales, changed))
    both = one.join(two.withColumnsRenamed({"forecast_quantity": "again", "actual_quantity": "later"}), ["product_number", "month"], "full")
    assert both.where("not forecast_quantity <=> again").isEmpty() and not both.where("actual_quantity <> later").isEmpty()


def test_seasons_and_levels_are_followed(spark):
    # Made-up sales: two products sell five times as much each December; one of them doubles in the last year.
    rows = [(p, f"{y}-{m:02}-05", (5 if m == 12 else 1) * (20 if p == "UP" and y == 2024 else 10)) for p in ("UP", "FLAT") for y in (2021, 2022, 2023, 2024) for m in range(1, 13)]
    sales = spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt string, sls_quantity int").withColumn("sls_order_dt", F.to_date("sls_order_dt"))
    found = {(r.product_number, r.month.month): (r.forecast_quantity, r.actual_quantity) for r in forecast.build_demand_forecast(sales).collect()}
    assert found["FLAT", 12][0] == pytest.approx(50, rel=0.15) and found["FLAT", 10][0] == pytest.approx(10, rel=0.15)
    assert found["UP", 10][0] > 15 and found["UP", 12] == (pytest.approx(100, rel=0.3), 100)


def test_forecast_reads_the_lines_once(spark, sf0001):
    found = forecast.build_demand_forecast(silver_table(spark, sf0001, "crm_sales_details"))
    assert "Relation [" not in found._jdf.queryExecution().optimizedPlan().toString()
