"""Estimates checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F
from sprocket.operators import distinct_estimate
from sprocket.plans import approximate, reports, silver
from sprocket.plans.gold import gold_from_source
from sprocket.sources import read_bronze


def test_customers_by_month_within_five_percent(spark, sf001):
    g = gold_from_source(spark, sf001)
    est = {r["month"]: r["customers_est"] for r in approximate.build_customers_by_month_estimate(g).collect()}
    exact = {
        r["month"]: r["n"]
        for r in g.fact_sales.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.countDistinct("customer_key").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_sales_quantiles_rank_within_one_percent(spark, odd):
    g = gold_from_source(spark, odd)
    est = {r["catagory"]: (r["median_est"], r["p90_est"]) for r in approximate.build_sales_quantiles_estimate(g).collect()}
    cats = g.dim_products.select(F.col("product_key").alias("k"), "catagory")
    rows = (
        g.fact_sales.where("sales_amount IS NOT NULL")
        .join(cats, F.col("product_key") == F.col("k"), "left")
        .select("catagory", "sales_amount")
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["catagory"], []).append(r["sales_amount"])
    assert est.keys() == groups.keys()
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in zip((0.5, 0.9), est[cat]):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_customers_bounds(spark, odd):
    raw = read_bronze(spark, odd, "crm_sales_details")
    counts = Counter(r["sls_cust_id"] for r in raw.select("sls_cust_id").collect())
    n = sum(counts.values())
    got = {r["sls_cust_id"]: r["lines_est"] for r in approximate.approx_heavy_customers(spark, odd).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.009 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.001 * n


def test_sample_by_year_is_a_subset_near_target(spark, sf001):
    lines = silver.silver_crm_sales_details(spark, sf001)
    sample = approximate.build_sample_by_year(lines, per_year=500, seed=3)
    cols = lines.columns
    population = Counter(tuple(r) for r in lines.collect())
    drawn = Counter(tuple(r) for r in sample.select(*cols).collect())
    assert not (drawn - population)
    sizes = Counter(r["sls_order_dt"].year if r["sls_order_dt"] else None for r in lines.collect())
    got = Counter(r["order_year"] for r in sample.select("order_year").collect())
    for year, n in sizes.items():
        want = min(500, n)
        assert abs(got.get(year, 0) - want) <= 5 * math.sqrt(want) + 2
    again = Counter(tuple(r) for r in approximate.build_sample_by_year(lines, per_year=500, seed=3).select(*cols).collect())
    assert again == drawn


def test_reports_module_has_no_estimates():
    assert not hasattr(reports, "approx_customers_by_month")


def test_distinct_estimate_at_small_counts(spark):
    # Made-up groups of 1 to 5,000 distinct values, each value twice, beside NULL and empty text.
    sizes = [1, 2, 20, 300, 5000]
    rows = spark.range(10_000).select(F.explode(F.array(*map(F.lit, sizes))).alias("n"), "id").where("id < 2 * n")
    found = rows.withColumn("v", (F.col("id") % F.col("n")).cast("string"))
    for r in found.groupBy("n").agg(distinct_estimate("v").alias("est")).collect():
        assert abs(r["est"] - r["n"]) <= 0.05 * r["n"]
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "v string")
    assert odd.agg(distinct_estimate("v")).first()[0] == 2
    assert odd.where("v is null").agg(distinct_estimate("v")).first()[0] == 0
