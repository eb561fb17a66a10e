"""Products bought together.

Lines are gathered once into a row for each order, which gives its pairs. An order
with many products would make one task emit all its pairs, so its products are
dealt into blocks and each pair of blocks is a basket of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.operators import broadcast_if_small
from sprocket.settings import ensure_checkpoint_dir
from sprocket.sources import read_evenly

# Products of one order that make a block.
BLOCK_PRODUCTS = 64


def order_products(sales: DataFrame) -> DataFrame:
    """A row for each order with its different products, in order; lines without
    either are left out."""
    keys = sales.select(fold("sls_ord_num").alias("order_number"), fold("sls_prd_key").alias("product"))
    known = keys.where("order_number is not null and product is not null")
    return known.groupBy("order_number").agg(F.array_sort(F.collect_set("product")).alias("products"))


def order_pairs(orders: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of different products of an order, once and in order."""
    size = F.size("products")
    first = orders.where((size > 1) & (size <= block)).select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.where(F.col("at") + 1 < size).select("product_a", F.explode(F.slice("products", F.col("at") + 2, size)).alias("product_b"))
    large = orders.where(size > block).select("order_number", F.explode("products").alias("product"))
    return pairs.unionByName(product_pairs(large, block))


def product_pairs(products: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """The pairs of orders with many products, given by a row for each product."""
    sizes = products.groupBy("order_number").agg(F.count("*").alias("products")).where(F.col("products") > block)
    large = broadcast_if_small(sizes.select(F.col("order_number").alias("large"), F.ceil(F.col("products") / block).cast("int").alias("blocks")))
    dealt = products.join(large, F.col("order_number") == F.col("large"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")
    dealt = dealt.select("order_number", "product", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    item = F.struct("product", "own")
    baskets = dealt.groupBy("order_number", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(F.array_sort(F.collect_list(item)).alias("items"))
    baskets = baskets.where(F.size("items") > 1)

    def pairs_of(item: Column, at: Column) -> Column:
        later = F.slice("items", at + 2, F.size("items"))
        # Products of one block meet in the basket of that block alone.
        partners = F.filter(later, lambda x: (F.col("a") == F.col("b")) | (x["own"] != item["own"]))
        return F.transform(partners, lambda x: F.struct(item["product"].alias("product_a"), x["product"].alias("product_b")))

    return baskets.select(F.explode(F.flatten(F.transform("items", pairs_of))).alias("pair")).select("pair.*")


def build_bought_together(sales: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many orders hold both products of each pair, and how much more often
    that is than if products were bought by chance (``lift``)."""
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = order_products(sales).checkpoint()
    orders = baskets.count()
    counts = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders")).checkpoint()
    together = order_pairs(baskets, block).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        own = broadcast_if_small(counts.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")))
        together = together.join(own, f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_bought_together(read_evenly(spark, source_dir, "crm_sales_details"))


BOUGHT_TOGETHER_SQL = """
WITH p AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), n AS (SELECT p, count(*) AS n FROM p GROUP BY p),
both_in AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM p a JOIN p b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT pa, pb, t.n, na.n, nb.n, CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM p) / (CAST(na.n AS DOUBLE) * nb.n)
FROM both_in t JOIN n na ON na.p = pa JOIN n nb ON nb.p = pb
"""
