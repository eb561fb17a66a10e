"""Customers active in the days up to each day, by country.

Counting the different customers of a window anew for each day would read every
order once per day of the window. Instead, a customer counts from an order until
the window has passed or the next order begins, so each order adds one where it
starts and takes one where it ends. The running total of these changes is the
exact number of different customers on every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.operators import broadcast_if_small
from sprocket.plans.gold import Gold, gold_from_source
from sprocket.plans.gold_sql import DIM_CUSTOMERS_SQL, FACT_SALES_SQL

DAYS = 90


def build_active_customers(gold: Gold, days: int = DAYS) -> DataFrame:
    """For each country and day with any: how many different customers ordered on
    it or in the ``days - 1`` days before."""
    customers = gold.dim_customers.select(F.col("customer_key").alias("_key"), "customer_id", "country")
    orders = gold.fact_sales.where("order_date is not null and customer_key is not null").select("customer_key", F.col("order_date").alias("day")).distinct()
    # No customer has more rows than there are days, so none is hot.
    orders = orders.join(broadcast_if_small(customers), F.col("customer_key") == F.col("_key")).select("country", "customer_id", "day").distinct()
    # A customer has one row a day at most here, so no group outgrows the calendar.
    following = F.lead("day").over(Window.partitionBy("country", "customer_id").orderBy("day"))
    spans = orders.select("country", "day", F.least(F.date_add("day", days), following).alias("until"))
    changes = spans.select("country", F.explode(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("country", "c.day").agg(F.sum("c.change").alias("change"))
    calendar = Window.partitionBy("country").orderBy("day")
    level = changes.select("country", "day", F.sum("change").over(calendar).alias("active_customers"), F.lead("day").over(calendar).alias("next"))
    level = level.where("active_customers > 0")
    return level.select("country", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "active_customers")


def active_customers_daily(spark: SparkSession, source_dir: str, as_of=None, days: int = DAYS) -> DataFrame:
    return build_active_customers(gold_from_source(spark, source_dir, as_of), days)


ACTIVE_CUSTOMERS_DAILY_SQL = f"""
WITH o AS (SELECT DISTINCT country, customer_id, order_date FROM ({FACT_SALES_SQL}) f JOIN ({DIM_CUSTOMERS_SQL}) c USING (customer_key)
           WHERE order_date IS NOT NULL),
d AS (SELECT country, customer_id, unnest(range(order_date, order_date + INTERVAL {DAYS} DAY, INTERVAL 1 DAY)) AS day FROM o)
SELECT country, CAST(day AS DATE), count(DISTINCT customer_id) FROM d GROUP BY ALL
"""
