"""How later extract batches changed revenue that was already reported.

No state is replayed. A sales line counts from the batch that brought it until the
next batch that sends its order again. So each line adds to one batch and month,
and perhaps takes from a later one; running totals of these changes, a few rows
for each month, are the revenue before and after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.operators import broadcast_if_small
from sprocket.plans.orders import GIVEN_BATCH, SALES, batch_lines, given_lines
from sprocket.plans.silver import cleanse_sales_details
from sprocket.sources import read_bronze, read_table


def build_restated_revenue(lines: DataFrame, as_of=None) -> DataFrame:
    """For each batch and order month that it touched: lines added and replaced,
    and revenue before and after. ``lines`` are raw sales lines with the batch that
    they were ``sent_in``; the given lines' batch comes first and has no rows."""
    sales = cleanse_sales_details(lines, as_of, keep=[F.col("sent_in")])
    sales = sales.select(fold("sls_ord_num").alias("order"), F.trunc("sls_order_dt", "month").alias("month"), "sls_sales", "sent_in")
    # Most orders come in one batch only; the others are few.
    again = sales.where("order is not null").groupBy("order").agg(F.array_sort(F.collect_set("sent_in")).alias("batches")).where(F.size("batches") > 1)
    again = broadcast_if_small(again.withColumnRenamed("order", "resent"))
    later = F.filter("batches", lambda batch: batch > F.col("sent_in"))
    sales = sales.join(again, F.col("order") == F.col("resent"), "left").withColumn("replaced_in", F.get(later, 0))

    def changes(batch: str, sign: int) -> DataFrame:
        """What lines do to revenue in the batch that brings or replaces them."""
        sums = sales.where(F.col(batch).isNotNull()).groupBy(F.col(batch).alias("batch"), "month")
        count = "lines_added" if sign > 0 else "lines_replaced"
        return sums.agg(F.count("*").alias(count), (F.sum("sls_sales") * sign).alias("revenue"), (F.count("sls_sales") * sign).alias("amounts"))

    both = changes("sent_in", 1).unionByName(changes("replaced_in", -1), allowMissingColumns=True)
    both = both.groupBy("batch", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines_added", "lines_replaced", "revenue", "amounts")))
    upto = Window.partitionBy("month").orderBy("batch")

    def total(window: WindowSpec) -> Column:
        """Revenue so far; NULL while no line has an amount."""
        return F.when(F.sum("amounts").over(window) > 0, F.sum("revenue").over(window))

    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    found = both.select("batch", "month", "lines_added", "lines_replaced", total(before).alias("revenue_before"), total(upto).alias("revenue_after"))
    return found.where(F.col("batch") != GIVEN_BATCH)


def restated_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    lines = read_table(spark, source_dir, "extract_lines").unionByName(read_table(spark, source_dir, "extract_updates"))
    given = given_lines(read_bronze(spark, source_dir, SALES))
    return build_restated_revenue(batch_lines(lines, SALES).unionByName(given), as_of)
