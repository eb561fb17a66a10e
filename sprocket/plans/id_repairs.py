"""Repairs of ERP ids that miss their customer by one typing slip.

Comparing every unmatched id with every unmatched customer would grow with the
square of both. Two ids that are one slip apart become equal when each loses at
most one character, so the pairs are found by an equality join on what is left of
them, and then checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.plans.silver import silver_table
from sprocket.plans.silver_sql import SILVER_CRM_CUST_INFO_SQL, SILVER_ERP_CUST_AZ12_SQL, SILVER_ERP_LOC_A101_SQL

# ERP tables by what they tell about a customer.
SOURCES = {"demographics": "erp_cust_az12", "locations": "erp_loc_a101"}


def remainders(text: Column) -> Column:
    """Hashes of the text and of all texts that leave out one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.xxhash64(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(text != "", without).otherwise(F.array().cast("array<bigint>"))))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced character, or two swapped
    neighbours, turn one text into the other."""
    swapped = lambda at: F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a)))
    is_swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda at: swapped(at) == b)
    return (a != b) & ((F.levenshtein(a, b) == 1) | is_swap)


def similar_ids(left: DataFrame, right: DataFrame, left_id: str, right_id: str) -> DataFrame:
    """The pairs of different ids, one from each side, that are one slip apart."""
    left, right = (side.select(c, F.explode(remainders(F.col(c))).alias("rest")) for side, c in ((left, left_id), (right, right_id)))
    return left.join(right, "rest").where(one_slip_apart(F.col(left_id), F.col(right_id))).select(left_id, right_id).distinct()


def build_id_repairs(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """For each source and each of its ids without a customer, the customers
    without a row in that source whose number is one slip away. ``candidates``
    says how many there are; a single one is a safe repair."""
    customers = customers.select(F.col("cst_id").alias("customer_id"), fold("cst_key").alias("customer_number")).where("customer_number is not null")
    numbers = customers.select("customer_number").distinct()

    def suggested(source: str, rows: DataFrame) -> DataFrame:
        ids = rows.select(fold("cid").alias("erp_id")).where("erp_id is not null").distinct()
        same = F.col("erp_id") == F.col("customer_number")
        pairs = similar_ids(ids.join(numbers, same, "left_anti"), numbers.join(ids, same, "left_anti"), "erp_id", "customer_number")
        found = pairs.join(customers, "customer_number")
        counts = found.groupBy("erp_id").agg(F.count("*").alias("candidates"))
        return found.join(counts, "erp_id").select(F.lit(source).alias("source"), "erp_id", "customer_id", "customer_number", "candidates")

    return reduce(DataFrame.unionByName, (suggested(source, rows) for source, rows in sources.items()))


def suggest_id_repairs(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_id_repairs(silver_table(spark, source_dir, "crm_cust_info", as_of), {source: silver_table(spark, source_dir, table, as_of) for source, table in SOURCES.items()})


SUGGEST_ID_REPAIRS_SQL = f"""
WITH c AS (SELECT cst_id, upper(rtrim(cst_key, ' ')) AS k FROM ({SILVER_CRM_CUST_INFO_SQL}) WHERE cst_key IS NOT NULL),
e AS (SELECT DISTINCT 'demographics' AS s, upper(rtrim(cid, ' ')) AS i FROM ({SILVER_ERP_CUST_AZ12_SQL}) WHERE cid IS NOT NULL
      UNION ALL SELECT DISTINCT 'locations', upper(rtrim(cid, ' ')) FROM ({SILVER_ERP_LOC_A101_SQL}) WHERE cid IS NOT NULL),
lost AS (SELECT * FROM e WHERE i NOT IN (SELECT k FROM c)),
free AS (SELECT * FROM c, (VALUES ('demographics'), ('locations')) v(s) WHERE (s, k) NOT IN (SELECT (s, i) FROM e))
SELECT s, i, cst_id, k, count(*) OVER (PARTITION BY s, i) FROM lost JOIN free USING (s) WHERE damerau_levenshtein(i, k) = 1
"""
