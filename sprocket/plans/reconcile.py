"""Sales followed through the layers, so that report totals can be traced back.

Every layer is summed per order year by itself; the sums, a few rows each, are
then laid side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.plans.gold import gold_from_source
from sprocket.plans.gold_sql import FACT_SALES_SQL
from sprocket.plans.silver import cleanse_sales_details
from sprocket.plans.silver_sql import SILVER_CRM_SALES_DETAILS_SQL
from sprocket.sources import read_bronze


def build_reconciliation(raw: DataFrame, fact: DataFrame, as_of=None) -> DataFrame:
    """Lines and amounts of raw sales, their cleansed form and the fact, per year
    of the order date; lines without a date have a row of their own."""
    silver = cleanse_sales_details(raw, as_of, keep=[F.col("sls_sales").alias("raw_sales")])
    repaired = ~F.col("raw_sales").eqNullSafe(F.col("sls_sales"))
    cleansed = silver.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count("*").alias("bronze_lines"), F.sum("raw_sales").alias("bronze_amount"), F.count_if(repaired).alias("repaired_lines"), F.sum("sls_sales").alias("silver_amount")
    )
    published = fact.groupBy(F.year("order_date").alias("order_year")).agg(F.count("*").alias("gold_lines"), F.sum("sales_amount").alias("gold_amount"))
    sums = ["bronze_lines", "bronze_amount", "repaired_lines", "silver_amount", "gold_lines", "gold_amount"]
    found = cleansed.unionByName(published, allowMissingColumns=True).groupBy("order_year").agg(*(F.sum(c).alias(c) for c in sums))
    return found.fillna(0, ["bronze_lines", "repaired_lines", "gold_lines"])


def reconcile_layers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    fact = gold_from_source(spark, source_dir, as_of).fact_sales
    return build_reconciliation(read_bronze(spark, source_dir, "crm_sales_details"), fact, as_of)


RECONCILE_LAYERS_SQL = f"""
WITH s AS (
    SELECT year(sls_order_dt) AS y, sls_sales, raw_sales FROM (
        SELECT * FROM ({SILVER_CRM_SALES_DETAILS_SQL}) POSITIONAL JOIN (SELECT sls_sales AS raw_sales FROM crm_sales_details)
    )
), a AS (
    SELECT y, count(*) AS n, sum(raw_sales) AS raw, count(*) FILTER (raw_sales IS DISTINCT FROM sls_sales) AS repaired,
           sum(sls_sales) AS clean FROM s GROUP BY y
), g AS (SELECT year(order_date) AS y, count(*) AS n, sum(sales_amount) AS amount FROM ({FACT_SALES_SQL}) GROUP BY 1)
SELECT a.y, a.n, CAST(raw AS BIGINT), repaired, CAST(clean AS BIGINT), g.n, CAST(amount AS BIGINT)
FROM a LEFT JOIN g ON a.y IS NOT DISTINCT FROM g.y
"""
