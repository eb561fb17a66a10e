"""Business reports over the gold star schema.

All of them aggregate the sales fact. Aggregates are partial before the
shuffle, so a customer or product that owns a large share of the lines adds
one row per map task, not its lines, to the exchange. Distinct counts are
exact; the approximate variants live in ``plans.approximate``. Dimension
attributes are attached with size-checked lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.functions import fold, months_between_dates
from sprocket.operators import broadcast_if_small, lookup_join
from sprocket.operators.joins import TASK_ROWS, bounded_tasks
from sprocket.plans.gold import Gold, dim_products, gold_from_source
from sprocket.plans.silver import silver_table
from sprocket.settings import as_of_date


def _dated() -> F.Column:
    return F.col("order_date").isNotNull()


def _month() -> F.Column:
    return F.trunc("order_date", "month")


def _sum(c: str) -> F.Column:
    return F.sum(c).cast("long")


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach dimension attributes to fact rows by surrogate key (left join,
    broadcast when the dimension's counted size allows, hot keys salted otherwise)."""
    d = dim.select(F.col(key).alias("_dim_key"), *cols)
    return lookup_join(fact, fact[key], d, "_dim_key").drop("_dim_key")


def _sums_with_dim(sums: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach dimension attributes to sums that have a few rows per surrogate key
    at most. No key is hot then, so none has to be counted, which would compute
    the sums anew."""
    d = dim.select(F.col(key).alias("_dim_key"), *cols)
    return sums.join(broadcast_if_small(d), sums[key] == F.col("_dim_key"), "left").drop("_dim_key")


def build_sales_by_month(g: Gold) -> DataFrame:
    """Both distinct counts are exact and need no set of keys in memory.

    The lines of an order meet in one task, where the first one in each month
    counts it; lines without an order number are spread. Customers become bits,
    64 neighbouring keys to a number: surrogate keys have no gaps, so a month has
    few such numbers, and these are merged across tasks."""
    lines = g.fact_sales.where(_dated()).select(_month().alias("month"), "order_number", "customer_key", "sales_amount", "sales_quantity")
    lines = lines.withColumn("_spread", F.when(F.col("order_number").isNull(), F.xxhash64("month", "customer_key", "sales_amount", "sales_quantity")))
    lines = bounded_tasks(lines, g.count_lines(), [F.col("order_number"), F.col("_spread")])
    in_order = F.row_number().over(Window.partitionBy("order_number", "_spread", "month").orderBy("month"))
    per_bits = (
        lines.withColumn("_first", (F.col("order_number").isNotNull() & (in_order == 1)).cast("int"))
        .groupBy("month", F.shiftright("customer_key", 6).alias("_keys"))
        .agg(
            _sum("sales_amount").alias("sales"),
            _sum("sales_quantity").alias("quantity"),
            _sum("_first").alias("orders"),
            F.expr("bit_or(shiftleft(1L, cast(customer_key & 63 as int)))").alias("_bits"),
        )
    )
    return per_bits.groupBy("month").agg(
        _sum("sales").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).cast("long").alias("customers"),
        _sum("orders").alias("orders"),
    )


def build_sales_by_country_year(g: Gold) -> DataFrame:
    """Lines are summed per customer and year before they meet the dimension."""
    yearly = g.fact_sales.where(_dated()).groupBy("customer_key", F.year("order_date").alias("year")).agg(_sum("sales_amount").alias("sales"))
    return _sums_with_dim(yearly, g.dim_customers, "customer_key", ["country"]).groupBy("country", "year").agg(
        _sum("sales").alias("total_sales"), F.count("customer_key").alias("customers")
    )


def build_sales_by_category(g: Gold) -> DataFrame:
    f = _with_dim(g.fact_sales, g.dim_products, "product_key", ["catagory"])
    per = f.groupBy("catagory").agg(
        _sum("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )
    # One row per category: the share's denominator is a window over that small result.
    everything = Window.partitionBy()
    return per.select(
        "catagory",
        "total_sales",
        (F.col("total_sales") / F.sum("total_sales").over(everything)).alias("share"),
        "lines",
    )


def build_top_products_by_revenue(g: Gold, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue; a top-k sort keeps only ``top`` rows per task."""
    revenue = (
        g.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum("sales_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
        .limit(top)
    )
    ranked = revenue.withColumn(
        "rank",
        F.row_number()
        .over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc()))
        .cast("int"),
    )
    # Surrogate keys are unique in the dimension; the ten ranked rows are the broadcast side.
    names = g.dim_products.select(F.col("product_key").alias("_k"), "product_name")
    return names.join(F.broadcast(ranked), F.col("product_key") == F.col("_k")).select(
        "rank", "product_key", "product_name", "revenue"
    )


def build_product_yearly_performance(g: Gold) -> DataFrame:
    yearly = (
        g.fact_sales.where(_dated() & F.col("product_key").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("year"))
        .agg(_sum("sales_amount").alias("sales"))
    )
    by_product = Window.partitionBy("product_key")
    by_year = by_product.orderBy("year")
    prev = F.lag(F.struct("year", "sales")).over(by_year)
    shaped = yearly.select(
        "product_key",
        F.col("year").cast("int").alias("year"),
        "sales",
        F.avg("sales").over(by_product).alias("avg_sales"),
        F.when(prev["year"] == F.col("year") - 1, prev["sales"]).alias("prev_year_sales"),
    )
    named = _sums_with_dim(shaped, g.dim_products, "product_key", ["product_name"])
    return named.select(
        "product_key",
        "year",
        "product_name",
        "sales",
        "avg_sales",
        (F.col("sales") - F.col("avg_sales")).alias("diff_avg"),
        "prev_year_sales",
    )


def build_customer_report(g: Gold, as_of=None) -> DataFrame:
    per = (
        g.fact_sales.where(_dated() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            _sum("sales_amount").alias("total_sales"),
            _sum("sales_quantity").alias("total_quantity"),
            F.countDistinct("product_key").alias("products"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    return per.select(
        "customer_key",
        "orders",
        "total_sales",
        "total_quantity",
        "products",
        "first_order",
        "last_order",
        months_between_dates(F.col("first_order"), F.col("last_order")).alias("lifespan_months"),
        months_between_dates(F.col("last_order"), as_of_date(as_of)).alias("recency_months"),
        F.try_divide("total_sales", "orders").alias("avg_order_value"),
    )


def build_product_report(g: Gold) -> DataFrame:
    return (
        g.fact_sales.where(_dated() & F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            F.countDistinct("customer_key").alias("customers"),
            _sum("sales_amount").alias("total_sales"),
            _sum("sales_quantity").alias("total_quantity"),
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            F.avg("price").alias("avg_price"),
        )
    )


def build_running_total_by_month(g: Gold) -> DataFrame:
    monthly = (
        g.fact_sales.where(_dated())
        .groupBy(_month().alias("month"))
        .agg(_sum("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price"))
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "month",
        "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(ytd).cast("long").alias("running_total"),
        "avg_price",
    )


def build_customer_segments(g: Gold, as_of=None, months: int = 12, spend: int = 5000) -> DataFrame:
    report = build_customer_report(g, as_of)
    long_lived = F.col("lifespan_months") >= months
    segment = (
        F.when(long_lived & (F.col("total_sales") > spend), "VIP")
        .when(long_lived, "Regular")
        .otherwise("New")
    )
    return report.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), _sum("total_sales").alias("total_sales")
    )


def _first_months(g: Gold) -> DataFrame:
    return (
        g.fact_sales.where(_dated() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.trunc(F.min("order_date"), "month").alias("cohort"))
    )


def build_new_customers_by_month(g: Gold) -> DataFrame:
    return (
        _first_months(g)
        .groupBy(F.col("cohort").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def build_cohort_retention(g: Gold) -> DataFrame:
    """Active customers per cohort and month since the cohort month.

    Lines are first reduced to distinct (customer, month) pairs, so a heavy
    customer contributes at most one row per month; the cohort is the first of
    those months. Every customer is active in its own cohort month, so the
    cohort size is the activity at month 0."""
    active = (
        g.fact_sales.where(_dated() & F.col("customer_key").isNotNull())
        .select("customer_key", _month().alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    grid = with_cohort.groupBy(
        "cohort", months_between_dates(F.col("cohort"), F.col("month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return grid.select("cohort", "months_since", "active", size.alias("cohort_size"))


def _totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("sales_quantity").alias("total_quantity"),
        _sum("sales_amount").alias("total_sales"),
        F.min("order_date").alias("order_date"),
        F.countDistinct("customer_key").alias("customers"),
    )


def build_order_totals(g: Gold, task_rows: int = TASK_ROWS) -> DataFrame:
    """Many lines are dealt by order to tasks of about ``task_rows`` lines, so what a
    task groups doesn't grow with the input. Lines without an order number, which
    would all meet in one of these tasks, are summed before they are shuffled."""
    rows = g.count_lines()
    if rows <= task_rows:
        return _totals(g.fact_sales)
    lines = g.fact_sales.select("order_number", "customer_key", "sales_quantity", "sales_amount", "order_date")
    numbered = bounded_tasks(lines.where("order_number is not null"), rows, [F.col("order_number")], task_rows)
    return _totals(numbered).unionByName(_totals(lines.where("order_number is null")))


def build_shipping_performance(g: Gold) -> DataFrame:
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    return (
        g.fact_sales.where(_dated())
        .groupBy(_month().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(F.datediff(ship, order)).alias("avg_days_to_ship"),
            F.count_if(ship > due).alias("shipped_late"),
            F.count_if(ship < order).alias("shipped_before_order"),
        )
    )


def build_sales_by_gender_marital(g: Gold) -> DataFrame:
    """Lines are summed per customer before they meet the dimension."""
    spend = g.fact_sales.groupBy("customer_key").agg(_sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("n"))
    return _sums_with_dim(spend, g.dim_customers, "customer_key", ["gender", "marital_status"]).groupBy("gender", "marital_status").agg(
        F.count("customer_key").alias("customers"),
        _sum("sales").alias("total_sales"),
        _sum("n").alias("lines"),
    )


# Upper bounds (exclusive) of the age bands, in years, and their labels.
AGE_BANDS = [(20, "under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59")]


def age_band(birthdate: F.Column, as_of=None) -> F.Column:
    today = as_of_date(as_of)
    before_birthday = (F.month(today) < F.month(birthdate)) | (
        (F.month(today) == F.month(birthdate)) & (F.dayofmonth(today) < F.dayofmonth(birthdate))
    )
    age = F.year(today) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)
    band = F.when(birthdate.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    return band.otherwise("60+")


def build_customer_age_bands(g: Gold, as_of=None) -> DataFrame:
    """Customers and revenue per age band. Sales are summed per customer before
    they meet the dimension, so the join carries one row per customer."""
    spend = (
        g.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy(F.col("customer_key").alias("_k"))
        .agg(_sum("sales_amount").alias("_sales"))
    )
    customers = g.dim_customers.select("customer_key", age_band(F.col("birthdate"), as_of).alias("age_band"))
    joined = customers.join(spend, F.col("customer_key") == F.col("_k"), "left")
    return joined.groupBy("age_band").agg(
        F.countDistinct("customer_key").alias("customers"), _sum("_sales").alias("total_sales")
    )


def build_product_cost_changes(silver_prd: DataFrame) -> DataFrame:
    """Cost history per product across its versions (ordered by start date, then id)."""
    order_cols = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    key = fold("prd_key")
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    rank = F.struct(*order_cols)
    stepped = silver_prd.withColumn("_rise", F.col("prd_cost") - F.lag("prd_cost").over(w))
    return stepped.groupBy(key.alias("_k")).agg(
        F.min("prd_key").alias("product_number"),
        F.count(F.lit(1)).alias("versions"),
        F.min_by("prd_cost", rank).alias("first_cost"),
        F.max_by("prd_cost", rank).alias("last_cost"),
        F.max(F.when(F.col("_rise") > 0, F.col("_rise"))).alias("max_increase"),
    ).drop("_k")


# Cost bands of current products: (inclusive upper bound, label); above the last, 'above 1000'.
COST_BANDS = [(99, "below 100"), (500, "100-500"), (1000, "500-1000")]


def build_product_cost_bands(products: DataFrame) -> DataFrame:
    cost = F.col("cost")
    band = F.when(cost < 100, COST_BANDS[0][1]).when(cost <= 500, COST_BANDS[1][1])
    band = band.when(cost <= 1000, COST_BANDS[2][1]).otherwise("above 1000")
    return products.groupBy("catagory", band.alias("cost_band")).agg(
        F.count(F.lit(1)).alias("products")
    )


def build_sales_by_product_line_year(g: Gold) -> DataFrame:
    f = _with_dim(g.fact_sales.where(_dated()), g.dim_products, "product_key", ["product_line"])
    return f.groupBy("product_line", F.year("order_date").alias("year")).agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("sales_quantity").alias("total_quantity"),
        F.countDistinct("order_number").alias("orders"),
    )


def _report(builder, needs_as_of: bool = False):
    def run(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
        g = gold_from_source(spark, source_dir, as_of)
        return builder(g, as_of) if needs_as_of else builder(g)

    run.__name__ = builder.__name__.removeprefix("build_")
    run.__doc__ = builder.__doc__
    return run


sales_by_month = _report(build_sales_by_month)
sales_by_country_year = _report(build_sales_by_country_year)
sales_by_category = _report(build_sales_by_category)
top_products_by_revenue = _report(build_top_products_by_revenue)
product_yearly_performance = _report(build_product_yearly_performance)
customer_report = _report(build_customer_report, needs_as_of=True)
product_report = _report(build_product_report)
running_total_by_month = _report(build_running_total_by_month)
customer_segments = _report(build_customer_segments, needs_as_of=True)
new_customers_by_month = _report(build_new_customers_by_month)
cohort_retention = _report(build_cohort_retention)
order_totals = _report(build_order_totals)
shipping_performance = _report(build_shipping_performance)
sales_by_gender_marital = _report(build_sales_by_gender_marital)
customer_age_bands = _report(build_customer_age_bands, needs_as_of=True)
sales_by_product_line_year = _report(build_sales_by_product_line_year)


def product_cost_bands(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_product_cost_bands(dim_products(spark, source_dir, as_of))


def product_cost_changes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_product_cost_changes(silver_table(spark, source_dir, "crm_prd_info", as_of))
