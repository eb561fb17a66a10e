"""A customer owning 40% of the lines must not land in one task when the
customer lookup cannot be broadcast."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sprocket.operators import hot_keys, joins, lookup_join
from sprocket.plans import activity, reports
from sprocket.plans.gold import Gold, build_fact_sales
from sprocket.plans.silver import silver_table


def test_hot_customer_is_spread_over_partitions(spark):
    # Made-up lines: customer 7 owns 40% of 5,000 lines, the rest spread over 500 customers.
    lines = spark.range(5000).select(
        F.col("id").alias("line"),
        F.when(F.col("id") % 5 < 2, F.lit(7)).otherwise(F.col("id") % 500 + 100).cast("long").alias("cust"),
    )
    customers = spark.range(100, 600).select(F.col("id").alias("cid"), (F.col("id") * 10).alias("customer_key"))
    customers = customers.unionByName(spark.createDataFrame([(7, 70)], "cid BIGINT, customer_key BIGINT"))
    assert 7 in hot_keys(lines, F.col("cust"))
    joined = lookup_join(lines, F.col("cust"), customers, "cid", force_shuffle=True)
    # At this size adaptive execution would broadcast and coalesce; keep the shuffle join visible.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_task = joined.where(F.col("cust") == 7).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 2000
    plain = lines.join(customers, lines["cust"] == customers["cid"], "left")
    cols = ["line", "cust", "cid", "customer_key"]
    assert Counter(map(tuple, joined.select(cols).collect())) == Counter(map(tuple, plain.select(cols).collect()))


def test_forced_shuffles_read_sales_once(spark, sf0001):
    sales = silver_table(spark, sf0001, "crm_sales_details")
    products = spark.createDataFrame([("P1", 1)], "product_number string, product_key int")
    customers = spark.createDataFrame([(11000, 1)], "customer_id long, customer_key int")
    fact = build_fact_sales(sales, products, customers, force_shuffle=True)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_reports_compute_only_the_fact_columns_they_ask_for(spark, sf0001):
    sales = silver_table(spark, sf0001, "crm_sales_details")
    products = spark.createDataFrame([("P1", 1)], "product_number string, product_key int")
    customers = spark.createDataFrame([(11000, 1)], "customer_id long, customer_key int")
    fact = build_fact_sales(sales, products, customers, force_shuffle=True).where("order_date is not null and customer_key is not null")
    plan = fact.select("customer_key", "order_date")._jdf.queryExecution().optimizedPlan().toString()
    assert "sls_sales" not in plan.split("Relation [")[0] and "isnotnull(CASE WHEN isnull(" not in plan


def test_sums_per_customer_meet_the_dimension_without_being_computed_again(spark, monkeypatch):
    # Made-up fact lines: customer 1 in two years, customer 2 in one, one line without a customer.
    fact = spark.createDataFrame(
        [(1, "2023-05-01", 10), (1, "2024-05-01", 20), (1, "2024-06-01", 5), (2, "2024-05-01", 1), (None, "2024-05-01", 3)],
        "customer_key long, order_date string, sales_amount int",
    ).withColumn("order_date", F.to_date("order_date"))
    customers = spark.createDataFrame([(1, "Germany"), (2, "Germany")], "customer_key long, country string")
    monkeypatch.setattr(joins, "hot_keys", lambda *_: 1 / 0)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.build_sales_by_country_year(Gold(customers, None, fact)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert sorted(map(tuple, found), key=str) == [("Germany", 2023, 10, 1), ("Germany", 2024, 26, 2), (None, 2024, 3, 0)]


def test_sums_per_gender_are_joined_without_counting_keys(spark, monkeypatch):
    # Made-up fact lines of two customers and one line without a customer.
    fact = spark.createDataFrame([(1, 10), (1, 20), (2, 1), (None, 3)], "customer_key long, sales_amount int")
    customers = spark.createDataFrame([(1, "Female", "Single"), (2, "Male", "Single")], "customer_key long, gender string, marital_status string")
    monkeypatch.setattr(joins, "hot_keys", lambda *_: 1 / 0)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reports.build_sales_by_gender_marital(Gold(customers, None, fact)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert sorted(map(tuple, found), key=str) == [("Female", "Single", 1, 30, 2), ("Male", "Single", 1, 1, 1), (None, None, 0, 3, 1)]


def test_active_customers_are_joined_without_counting_keys(spark, monkeypatch):
    # Made-up orders: two customers of one country, active together on one day.
    fact = spark.createDataFrame([(1, "2024-05-01"), (1, "2024-05-02"), (2, "2024-05-02")], "customer_key long, day string").select("customer_key", F.to_date("day").alias("order_date"))
    customers = spark.createDataFrame([(1, 11, "Germany"), (2, 12, "Germany")], "customer_key long, customer_id long, country string")
    monkeypatch.setattr(joins, "hot_keys", lambda *_: 1 / 0)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = activity.build_active_customers(Gold(customers, None, fact), days=1).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert sorted((str(r["day"]), r["active_customers"]) for r in found) == [("2024-05-01", 1), ("2024-05-02", 2)]


def test_a_shuffled_join_keeps_its_tasks_small(spark):
    probe = spark.range(4000).selectExpr("id % 500 as k", "id")
    lookup = spark.range(500).selectExpr("id as found", "id * 2 as twice").hint("merge")
    joined = joins.bounded_tasks(probe, 4000, [F.col("k")], task_rows=100).join(lookup, F.col("k") == F.col("found"), "left")
    tasks = joined.rdd.glom().map(len).collect()
    assert len(tasks) == 40 and sum(tasks) == 4000 and max(tasks) < 400
    assert joined.where("twice = 2 * k").count() == 4000


def made_up_fact(spark):
    """Made-up fact lines: orders with several customers and months, lines without an order, customer or date."""
    n = F.col("id")
    return spark.range(6000).select(
        F.when(n % 7 > 0, F.concat(F.lit("SO"), (n % 1500).cast("string"))).alias("order_number"),
        F.when(n % 11 > 0, n % 130 + 1).alias("customer_key"),
        F.when(n % 13 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (n % 90).cast("int"))).alias("order_date"),
        F.when(n % 5 > 0, n % 17).cast("int").alias("sales_amount"),
        (n % 3).cast("int").alias("sales_quantity"),
    ).localCheckpoint()


def test_months_are_counted_without_sets_of_keys(spark, monkeypatch):
    fact = made_up_fact(spark)
    monkeypatch.setattr(reports, "bounded_tasks", lambda probe, rows, keys: joins.bounded_tasks(probe, rows, keys, task_rows=100))
    found = reports.build_sales_by_month(Gold(None, None, fact))
    want = fact.where("order_date is not null").groupBy(F.trunc("order_date", "month")).agg(
        F.sum("sales_amount"), F.sum("sales_quantity"), F.countDistinct("customer_key"), F.countDistinct("order_number")
    )
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    # A distinct count would copy each order for each key that it counts.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_orders_are_summed_in_tasks_of_bounded_size(spark):
    fact = made_up_fact(spark)
    found = reports.build_order_totals(Gold(None, None, fact), task_rows=100)
    want = fact.groupBy("order_number").agg(
        F.count("*"), F.sum("sales_quantity"), F.sum("sales_amount"), F.min("order_date"), F.countDistinct("customer_key")
    )
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    # Many small tasks, which adaptive execution doesn't merge.
    per_task = found.where("order_number is not null").rdd.glom().map(len).collect()
    assert len(per_task) >= 60 and max(per_task) < 150
