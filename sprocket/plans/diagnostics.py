"""Diagnostics of the warehouse's joins and raw data.

They explain where the star schema multiplies or loses rows (repeated natural
keys, orphan facts, ambiguous ERP ids), where sources disagree, and which raw
values break the warehouse's limits. All are grouped counts or semi/anti joins
with partial aggregation; none writes anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket import schemas
from sprocket.functions import fold, text_length
from sprocket.operators import broadcast_if_small
from sprocket.plans.gold import dim_customers, dim_products, gold_from_source
from sprocket.plans.silver import silver_table
from sprocket.settings import TEXT_LIMIT
from sprocket.sources import read_bronze, read_evenly


def build_dimension_key_repeats(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys held by more than one dimension row; each such key
    multiplies the fact lines that point at it."""
    c = (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("customers").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"), "n")
    )
    p = (
        products.groupBy(fold("product_number").alias("_k"))
        .agg(F.min("product_number").alias("natural_key"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("products").alias("dimension"), "natural_key", "n")
    )
    return c.unionByName(p)


def check_dimension_keys(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_dimension_key_repeats(
        dim_customers(spark, source_dir, as_of), dim_products(spark, source_dir, as_of)
    )


def build_fact_orphans(fact: DataFrame) -> DataFrame:
    """Fact lines without a product or a customer key, with their amount.

    One global aggregate with conditional counts (a single pass), then the two
    reasons are laid out as rows, so both appear even when zero."""
    no_p, no_c = F.col("product_key").isNull(), F.col("customer_key").isNull()
    totals = fact.agg(
        F.count_if(no_p).alias("p_lines"),
        F.sum(F.when(no_p, F.col("sales_amount"))).cast("long").alias("p_amount"),
        F.count_if(no_c).alias("c_lines"),
        F.sum(F.when(no_c, F.col("sales_amount"))).cast("long").alias("c_amount"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("no_product").alias("reason"), F.col("p_lines").alias("lines"), F.col("p_amount").alias("amount")),
                F.struct(F.lit("no_customer").alias("reason"), F.col("c_lines").alias("lines"), F.col("c_amount").alias("amount")),
            )
        )
    )


def fact_orphans(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_fact_orphans(gold_from_source(spark, source_dir, as_of).fact_sales)


def _id_conflicts(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
    return (
        df.groupBy(fold("cid").alias("_k"))
        .agg(
            F.min("cid").alias("id"),
            F.count(F.lit(1)).alias("n"),
            F.countDistinct(F.struct(*cols)).alias("variants"),
        )
        .where(F.col("n") > 1)
        .select(F.lit(source).alias("source"), "id", "n", "variants")
    )


def build_erp_id_conflicts(demo: DataFrame, loc: DataFrame) -> DataFrame:
    """ERP ids (after cleansing, compared folded) held by several rows, with the
    number of distinct row versions among them; such ids multiply customers."""
    return _id_conflicts(demo, "demographics", ["cid", "bdate", "gen"]).unionByName(
        _id_conflicts(loc, "locations", ["cid", "cntry"])
    )


def erp_id_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_erp_id_conflicts(
        silver_table(spark, source_dir, "erp_cust_az12", as_of),
        silver_table(spark, source_dir, "erp_loc_a101", as_of),
    )


def build_gender_conflicts(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Customers whose known CRM gender differs from a known ERP gender."""
    d = demo.select(fold("cid").alias("_dk"), F.col("gen").alias("erp_gender"))
    joined = cust.join(broadcast_if_small(d), fold("cst_key") == F.col("_dk"))
    crm = F.col("cst_gndr")
    erp = F.col("erp_gender")
    return (
        joined.where((crm != "na") & (erp != "na") & (crm != erp))
        .select("cst_id", crm.alias("crm_gender"), "erp_gender")
        .distinct()
    )


def gender_source_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_gender_conflicts(
        silver_table(spark, source_dir, "crm_cust_info", as_of),
        silver_table(spark, source_dir, "erp_cust_az12", as_of),
    )


def build_source_coverage(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """How CRM customers link to the two ERP extracts, as one row of counts.

    Semi joins count customers with a match, anti joins count ERP ids with none;
    the five one-row counts are combined by a final single-row aggregate."""
    ck = cust.select(fold("cst_key").alias("_k"))
    dk = demo.select(fold("cid").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    lk = loc.select(fold("cid").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    parts = [
        ("crm_customers", ck.agg(F.count(F.lit(1)).alias("v"))),
        ("with_demographics", ck.join(dk, "_k", "left_semi").agg(F.count(F.lit(1)).alias("v"))),
        ("with_location", ck.join(lk, "_k", "left_semi").agg(F.count(F.lit(1)).alias("v"))),
        ("erp_only_demographics", dk.join(ck, "_k", "left_anti").agg(F.count(F.lit(1)).alias("v"))),
        ("erp_only_locations", lk.join(ck, "_k", "left_anti").agg(F.count(F.lit(1)).alias("v"))),
    ]
    tall = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("metric"), "v") for name, df in parts])
    return tall.agg(*[F.max(F.when(F.col("metric") == name, F.col("v"))).alias(name) for name, _ in parts])


def customer_source_coverage(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_source_coverage(
        silver_table(spark, source_dir, "crm_cust_info", as_of),
        silver_table(spark, source_dir, "erp_cust_az12", as_of),
        silver_table(spark, source_dir, "erp_loc_a101", as_of),
    )


def build_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Whole raw lines delivered more than once (NULLs equal), with their count."""
    cols = sales.columns
    return sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_duplicate_lines(read_evenly(spark, source_dir, "crm_sales_details"))


def build_long_text(df: DataFrame, table: str, limit: int = TEXT_LIMIT) -> DataFrame | None:
    """Values of the text columns longer than ``limit`` characters (trailing
    spaces not counted), with how many rows hold each. Rows are filtered at the
    scan before the text columns are unpivoted."""
    cols = [c for c, t in schemas.BRONZE[table] if t == "string"]
    if not cols:
        return None
    too_long = reduce(lambda a, b: a | b, [text_length(c) > limit for c in cols])
    tall = df.where(too_long).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    )
    return (
        tall.where(text_length("value") > limit)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "n")
    )


def enforce_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [build_long_text(read_bronze(spark, source_dir, t), t) for t in schemas.TABLE_ORDER]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


# Keys holding at least this share of all sales lines are reported as hot.
HOT_SHARE = 0.001


def build_hot_keys(sales: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Customer ids and product numbers (folded, shown as the smallest raw
    form) owning at least ``share`` of all raw sales lines, NULL keys included:
    the keys that concentrate work in a shuffle join, sized before the fact
    build. One grouped count per key kind; the total is a row count."""
    total = sales.count()
    threshold = F.lit(share * total)
    customers = sales.groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit("customer").alias("key_type"), F.col("sls_cust_id").cast("string").alias("natural_key"), "lines"
    )
    products = (
        sales.groupBy(fold("sls_prd_key").alias("_k"))
        .agg(F.min("sls_prd_key").alias("natural_key"), F.count(F.lit(1)).alias("lines"))
        .select(F.lit("product").alias("key_type"), "natural_key", "lines")
    )
    keys = customers.unionByName(products).where(F.col("lines") >= threshold)
    return keys.withColumn("share", F.col("lines") / F.lit(float(max(total, 1))))


def hot_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_hot_keys(read_bronze(spark, source_dir, "crm_sales_details").select("sls_cust_id", "sls_prd_key"))


def build_orphan_keys(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The natural keys of silver sales lines that find no current product or no
    silver customer, with their lines and amount: the itemised cause of orphan
    fact lines. Lines are counted per key first, so a heavy or missing key meets
    the anti join as one row."""
    product_keys = products.where(F.col("prd_end_dt").isNull()).select(fold("prd_key").alias("_k"))
    customer_ids = customers.select(F.col("cst_id").alias("_k"))
    counts = [F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("amount")]
    by_product = sales.groupBy(fold("sls_prd_key").alias("_k")).agg(F.min("sls_prd_key").alias("natural_key"), *counts)
    by_customer = sales.groupBy(F.col("sls_cust_id").alias("_k")).agg(F.min("sls_cust_id").cast("string").alias("natural_key"), *counts)
    no_product = by_product.join(product_keys, "_k", "left_anti").select(F.lit("no_product").alias("reason"), "natural_key", "lines", "amount")
    no_customer = by_customer.join(customer_ids, "_k", "left_anti").select(F.lit("no_customer").alias("reason"), "natural_key", "lines", "amount")
    return no_product.unionByName(no_customer)


def orphan_sales_keys(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_orphan_keys(
        silver_table(spark, source_dir, "crm_sales_details", as_of),
        silver_table(spark, source_dir, "crm_prd_info", as_of),
        silver_table(spark, source_dir, "crm_cust_info", as_of),
    )
