"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys (see
``operators.numbering``) and checkpointed in the process, so the fact and any
report built in the same run see one consistent set of keys. A checkpointed
dimension carries no size estimate, so lookups into it count it against the
session's broadcast threshold before hinting a broadcast; otherwise Spark
shuffles both sides and adaptive execution splits skewed partitions (a
reseller can own a tenth of all lines). Joins over file-backed inputs are left
to Catalyst, whose file-size estimate decides the broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.operators import lookup_join, surrogate_key
from sprocket.plans.silver import silver_table

_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "catagory_id",
    "catagory",
    "subcatagory",
    "maintenance",
    "cost",
    "product_line",
    "startdate",
]


def build_dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Each silver customer left-joined to silver demographics, then locations, on
    ``cst_key = cid`` compared after folding; repeated ERP ids multiply the customer.
    CRM gender wins unless it is 'na'; then ERP gender; then 'na'."""
    d = demo.select(fold("cid").alias("_dk"), "bdate", "gen")
    l = loc.select(fold("cid").alias("_lk"), "cntry")
    c = cust.withColumn("_ck", fold("cst_key"))
    # Both ERP inputs are scans of small files: Catalyst broadcasts them from
    # the file-size estimate when they fit, and shuffles them otherwise.
    joined = c.join(d, F.col("_ck") == F.col("_dk"), "left").join(l, F.col("_ck") == F.col("_lk"), "left")
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != "na", F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("gen"), F.lit("na")))
        .alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in _CUSTOMER_COLUMNS]
    return surrogate_key(rows, order, "customer_key")


def build_dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions (open validity) with their category attributes."""
    current = prd.where(F.col("prd_end_dt").isNull())
    c = cat.select(fold("id").alias("_k"), "cat", "subcat", "maintenance")
    joined = current.join(c, fold("cat_id") == F.col("_k"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("catagory_id"),
        F.col("cat").alias("catagory"),
        F.col("subcat").alias("subcatagory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("startdate"),
    )
    order = [F.col("startdate").asc_nulls_first(), fold("product_number").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in _PRODUCT_COLUMNS if c != "startdate"]
    return surrogate_key(rows, order, "product_key")


def build_fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, force_shuffle: bool = False
) -> DataFrame:
    """Every silver sales line with the surrogate keys of the current product
    (by folded product number, whatever the order date) and of the customer.

    Each lookup broadcasts the dimension when its counted size allows and
    otherwise shuffles with hot keys salted (``operators.lookup_join``). Lines are
    told apart by a few cheap columns, so that a report that asks for some columns
    of the fact has only these computed and shuffled."""
    p = products.select(fold("product_number").alias("_pk"), "product_key")
    c = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    line = F.xxhash64("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_quantity", "sls_order_dt")
    keyed = sales.withColumns({"_sk": fold("sls_prd_key"), "_line": line})
    with_product = lookup_join(keyed, F.col("_sk"), p, "_pk", force_shuffle=force_shuffle, spread=["_line"])
    joined = lookup_join(
        with_product, F.col("sls_cust_id"), c, "_cid", force_shuffle=force_shuffle, counted=sales.select("sls_cust_id"), spread=["_line"]
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("sales_quantity"),
        F.col("sls_price").alias("price"),
    )


class Gold(NamedTuple):
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    # The lines behind a fact that isn't stored: counting them needs no lookups.
    lines: DataFrame | None = None

    def count_lines(self) -> int:
        return (self.fact_sales if self.lines is None else self.lines).count()


def build_gold(silver: dict[str, DataFrame]) -> Gold:
    """The three gold objects over a set of silver tables."""
    customers = build_dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    )
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = build_fact_sales(silver["crm_sales_details"], products, customers)
    return Gold(customers, products, fact, silver["crm_sales_details"])


def gold_from_source(spark: SparkSession, source_dir: str, as_of=None) -> Gold:
    """Silver and gold computed from the raw tables below ``source_dir``."""
    names = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    return build_gold({n: silver_table(spark, source_dir, n, as_of) for n in names})


def gold_from_warehouse(wh) -> Gold:
    """The gold tables last published in a warehouse (``plans.warehouse``):
    reports built on them read the stored keys instead of renumbering."""
    return Gold(wh.table("gold", "dim_customers"), wh.table("gold", "dim_products"), wh.table("gold", "fact_sales"))


def flat_sales(g: Gold) -> DataFrame:
    """Every fact row with the attributes of its customer and product."""
    c = g.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_number", "country")
    p = g.dim_products.select(F.col("product_key").alias("_pk"), "product_number", "product_name", "catagory")
    with_customer = lookup_join(g.fact_sales, F.col("customer_key"), c, "_ck")
    return lookup_join(with_customer, F.col("product_key"), p, "_pk", counted=g.fact_sales.select("product_key")).select(
        "order_number", "order_date", "customer_number", "country", "product_number", "product_name", "catagory", "sales_amount", "sales_quantity"
    )


def dim_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    s = {n: silver_table(spark, source_dir, n, as_of) for n in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")}
    return build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_dim_products(
        silver_table(spark, source_dir, "crm_prd_info", as_of),
        silver_table(spark, source_dir, "erp_px_cat_g1v2", as_of),
    )


def fact_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return gold_from_source(spark, source_dir, as_of).fact_sales


def build_products_history(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Every product version with its validity range and category."""
    c = cat.select(fold("id").alias("_k"), "cat", "subcat")
    joined = prd.join(c, fold("cat_id") == F.col("_k"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("catagory_id"),
        F.col("cat").alias("catagory"),
        F.col("subcat").alias("subcatagory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("startdate"),
        F.col("prd_end_dt").alias("enddate"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )


def dim_products_history(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_products_history(
        silver_table(spark, source_dir, "crm_prd_info", as_of),
        silver_table(spark, source_dir, "erp_px_cat_g1v2", as_of),
    )


def build_sales_by_version(sales: DataFrame, prd: DataFrame) -> DataFrame:
    """Each sales line linked to the product version valid on its order date:
    an equi-join on the folded product number, narrowed by the validity range
    inside the join condition (never a cross product). No match keeps the line."""
    v = prd.select(
        fold("prd_key").alias("_vk"),
        F.col("prd_start_dt").alias("_from"),
        F.col("prd_end_dt").alias("_to"),
        F.col("prd_id").alias("product_id"),
        "prd_cost",
    )
    od = F.col("sls_order_dt")
    in_range = (F.col("_from") <= od) & (F.col("_to").isNull() | (od <= F.col("_to")))
    keyed = sales.withColumn("_sk", fold("sls_prd_key"))
    return lookup_join(keyed, F.col("_sk"), v, "_vk", extra=in_range).select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        od.alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        "product_id",
        "prd_cost",
    )


def fact_sales_as_of_version(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_sales_by_version(
        silver_table(spark, source_dir, "crm_sales_details", as_of),
        silver_table(spark, source_dir, "crm_prd_info", as_of),
    )
