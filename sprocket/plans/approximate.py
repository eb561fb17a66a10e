"""Estimates and samples for dashboards and exploration at scale.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged across partial aggregates, so each group costs a fixed
amount of memory however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.operators import distinct_estimate, lookup_join
from sprocket.plans.gold import Gold, gold_from_source
from sprocket.plans.silver import silver_table
from sprocket.sources import read_bronze

# Accuracy of quantile summaries: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def build_customers_by_month_estimate(g: Gold) -> DataFrame:
    """Distinct customers per order month: one sketch per month, one pass."""
    f = g.fact_sales.where(F.col("order_date").isNotNull())
    return f.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        distinct_estimate("customer_key").alias("customers_est"), F.count("customer_key").alias("_n")
    ).where("_n > 0").drop("_n")


def approx_customers_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_customers_by_month_estimate(gold_from_source(spark, source_dir, as_of))


def build_sales_quantiles_estimate(g: Gold, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    cats = g.dim_products.select(F.col("product_key").alias("_k"), "catagory")
    f = g.fact_sales.where(F.col("sales_amount").isNotNull())
    f = lookup_join(f, F.col("product_key"), cats, "_k")
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return f.groupBy("catagory").agg(q.alias("_q")).select(
        "catagory",
        F.col("_q")[0].cast("int").alias("median_est"),
        F.col("_q")[1].cast("int").alias("p90_est"),
    )


def approx_sales_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_sales_quantiles_estimate(gold_from_source(spark, source_dir, as_of))


def build_heavy_customers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids (NULL included) holding at least ``share`` of all lines.

    The per-customer count is a single aggregation pass with map-side partial
    counts, so a reseller with a third of the lines costs one row per task. The
    line total is a plain row count (served from Parquet metadata when the
    input is a file scan); counts are exact, which satisfies any tolerance."""
    total = sales.count()
    threshold = share * total
    return (
        sales.groupBy("sls_cust_id")
        .agg(F.count(F.lit(1)).alias("lines_est"))
        .where(F.col("lines_est") >= F.lit(threshold))
    )


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_heavy_customers(read_bronze(spark, source_dir, "crm_sales_details").select("sls_cust_id"))


def build_sample_by_year(sales: DataFrame, per_year: int = 1000, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of cleansed sales lines within each order year (NULL
    dates form their own stratum), aiming at ``per_year`` lines per year: small
    years are kept whole, large years are thinned.

    Stratum sizes are one grouped count (one row per year, a calendar-bounded
    table that is broadcast); each line is then kept or dropped on its own, so
    no year is ever gathered into one task."""
    years = sales.withColumn("order_year", F.year("sls_order_dt"))
    sizes = years.groupBy(F.col("order_year").alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
    rate = sizes.select(
        "_y", F.least(F.lit(1.0), F.lit(float(per_year)) / F.col("_n")).alias("_rate")
    )
    joined = years.join(F.broadcast(rate), F.col("order_year").eqNullSafe(F.col("_y")))
    return joined.where(F.rand(seed) < F.col("_rate")).drop("_y", "_rate")


def sample_sales_by_year(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_sample_by_year(silver_table(spark, source_dir, "crm_sales_details", as_of))
