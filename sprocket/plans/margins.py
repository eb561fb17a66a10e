"""What products earned, at the cost that was valid when they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.operators import lookup_join
from sprocket.plans.silver import silver_table
from sprocket.plans.silver_sql import SILVER_CRM_PRD_INFO_SQL, SILVER_CRM_SALES_DETAILS_SQL


def build_product_margins(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue, cost and margin of each product and order year.

    A product has one cost a day, so sales are summed by day before the versions
    are looked up. Of several versions valid on a day the one that started last
    counts, then the one of the largest id, then the dearest. Lines without such a
    version, an amount or a quantity are counted as uncosted."""
    usable = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(fold("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), F.count_if(usable).alias("usable"), F.sum(F.when(usable, F.col("sls_sales"))).alias("sales"), F.sum(F.when(usable, F.col("sls_quantity"))).alias("quantity")
    )
    valid = versions.select(fold("prd_key").alias("_key"), F.col("prd_start_dt").alias("_from"), F.col("prd_end_dt").alias("_to"), "prd_id", "prd_cost")
    in_range = (F.col("_from") <= F.col("day")) & (F.col("_to").isNull() | (F.col("day") <= F.col("_to")))
    found = lookup_join(days, F.col("product_number"), valid, "_key", extra=in_range)
    sums = ["lines", "usable", "sales", "quantity"]
    last = F.max(F.when(F.col("_key").isNotNull(), F.struct("_from", "prd_id", "prd_cost")))
    found = found.groupBy("product_number", "day").agg(*(F.first(c).alias(c) for c in sums), last["prd_cost"].alias("unit_cost"))
    costed = F.col("unit_cost").isNotNull()
    return found.groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum(F.when(costed, F.col("usable")).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(costed, F.col("lines") - F.col("usable")).otherwise(F.col("lines"))).alias("uncosted_lines"),
        F.sum(F.when(costed, F.col("sales"))).alias("revenue"),
        F.sum(F.when(costed, F.col("quantity") * F.col("unit_cost"))).alias("cost"),
    ).withColumn("margin", F.col("revenue") - F.col("cost"))


def product_margins(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_product_margins(silver_table(spark, source_dir, "crm_sales_details", as_of), silver_table(spark, source_dir, "crm_prd_info", as_of))


PRODUCT_MARGINS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS line, upper(rtrim(sls_prd_key, ' ')) AS p, sls_order_dt AS d, sls_sales, sls_quantity
           FROM ({SILVER_CRM_SALES_DETAILS_SQL})),
m AS (SELECT s.*, v.prd_cost, row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_cost DESC) AS n
      FROM s LEFT JOIN ({SILVER_CRM_PRD_INFO_SQL}) v ON s.p = upper(rtrim(v.prd_key, ' ')) AND prd_start_dt <= d AND (prd_end_dt IS NULL OR d <= prd_end_dt)),
c AS (SELECT *, prd_cost IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed FROM m WHERE n = 1)
SELECT p, year(d), count(*) FILTER (costed), count(*) FILTER (NOT costed), CAST(sum(sls_sales) FILTER (costed) AS BIGINT),
       CAST(sum(sls_quantity * prd_cost) FILTER (costed) AS BIGINT),
       CAST(sum(sls_sales) FILTER (costed) - sum(sls_quantity * prd_cost) FILTER (costed) AS BIGINT)
FROM c GROUP BY 1, 2
"""
