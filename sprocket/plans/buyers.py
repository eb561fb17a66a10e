"""Which customers will order in the coming quarter.

A customer's probability is the share of past quarters with an order, in which
recent quarters count more and customers with a short history are drawn to the
average. How fast the past fades and how strongly the average draws is chosen for
all customers together, by how well each choice would have predicted the last two
years. A customer's history is one short row, so the work is spread over
customers, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.plans.silver import silver_table
from sprocket.settings import ensure_checkpoint_dir

FIRST_DAY = "2024-10-01"
# Quarters that are learned from, and the last of them that choices are judged by.
HISTORY = 40
JUDGED = 8
# What a quarter still counts a quarter later, and how many quarters the average counts for.
FADES = (0.8, 0.9, 0.95, 1.0)
DRAWS = (0.5, 1.0, 4.0)


def quarters_with_orders(sales: DataFrame, first_day: str) -> DataFrame:
    """Per customer with a line before ``first_day``: the earlier quarters with a
    line, counted back from -1, the first of all, and whether the customer ordered
    in the quarter that begins on that day."""
    day = F.lit(first_day).cast("date")
    at = (F.year("sls_order_dt") - F.year(day)) * 4 + F.quarter("sls_order_dt") - F.quarter(day)
    active = sales.select(F.col("sls_cust_id").alias("customer_id"), at.alias("at")).where("customer_id is not null and at <= 0").distinct()
    known = active.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("at").between(-HISTORY, -1), F.col("at")))).alias("quarters"),
        F.min("at").alias("first"),
        F.max(F.col("at") == 0).alias("ordered"),
    )
    return known.where("first < 0")


def _predicted(mean: float, fade: float, draw: float) -> Column:
    """The probability that this choice gives, and its squared error so far."""
    start = F.struct(F.lit(0.0).alias("hits"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("error"))
    probability = lambda state: (state["hits"] + mean * draw) / (state["weight"] + draw)

    def step(state: Column, at: Column) -> Column:
        ordered = F.array_contains("quarters", at).cast("double")
        error = F.when(at >= -JUDGED, F.pow(probability(state) - ordered, F.lit(2.0))).otherwise(0.0)
        return F.struct((state["hits"] * fade + ordered).alias("hits"), (state["weight"] * fade + 1).alias("weight"), (state["error"] + error).alias("error"))

    # The quarter of the first order says nothing: it is known only because of that order.
    since = F.filter(F.sequence(F.lit(-HISTORY), F.lit(-1)), lambda at: at > F.col("first"))
    return F.aggregate(since, start, step, lambda state: F.struct(probability(state).alias("probability"), state["error"].alias("error")))


def build_likely_buyers(sales: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """The probability that each known customer orders in the quarter that begins on
    ``first_day``, and whether it did. Lines from that day on change no
    probability."""
    ensure_checkpoint_dir(sales.sparkSession)
    customers = quarters_with_orders(sales, first_day).checkpoint()
    last_year = F.size(F.filter("quarters", lambda at: at >= -4)) / 4
    mean = customers.agg(F.avg(last_year)).first()[0] or 0.0
    choices = [(fade, draw) for fade in FADES for draw in DRAWS]
    errors = customers.agg(*(F.sum(_predicted(mean, *choice)["error"]) for choice in choices)).first()
    best = min(range(len(choices)), key=lambda k: errors[k] or 0.0)
    return customers.select("customer_id", _predicted(mean, *choices[best])["probability"].alias("probability"), "ordered")


def likely_buyers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_likely_buyers(silver_table(spark, source_dir, "crm_sales_details", as_of))
