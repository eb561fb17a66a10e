"""Monthly demand per product, forecast for the coming quarter.

Each product gets a series of its monthly units without gaps. The season is
common to all products: how much more or less than the average they sell together
in each month of the year. A product's own level follows its series by
exponential smoothing, with the season taken out. How quickly the level moves and
how strongly the season counts are chosen for each product, by how well each
choice would have forecast the months so far. A series is one short row, so
products are fitted in parallel, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import fold
from sprocket.plans.silver import silver_table
from sprocket.settings import ensure_checkpoint_dir

FIRST_MONTH = "2024-10-01"
HORIZON = 3
# Months that are learned from; the first year only sets the level.
HISTORY = 36
RATES = (0.02, 0.08, 0.25)
SEASON_STRENGTHS = (0.0, 0.5, 1.0)


def monthly_units(sales: DataFrame, first_month: str) -> DataFrame:
    """Units per product and month; ``at`` counts months from ``first_month``,
    earlier ones below 0."""
    first = F.lit(first_month).cast("date")
    at = (F.year("sls_order_dt") - F.year(first)) * 12 + F.month("sls_order_dt") - F.month(first)
    dated = sales.where("sls_prd_key is not null and sls_order_dt is not null")
    units = dated.groupBy(fold("sls_prd_key").alias("product_number"), at.alias("at")).agg(F.sum("sls_quantity").alias("units"))
    return units.withColumn("units", F.coalesce("units", F.lit(0)))


def common_season(units: DataFrame) -> list[float]:
    """For each month of the history its place in the season: all products' units
    in that month of the year over the average month. One number a month reaches
    the driver."""
    totals = {r["at"] % 12: max(r["units"], 0) for r in units.groupBy(F.pmod("at", F.lit(12)).alias("at")).agg(F.sum("units").alias("units")).collect()}
    mean = sum(totals.values()) / 12
    return [totals.get(k, 0) / mean if totals.get(k) else 1.0 for k in range(12)] if mean else [1.0] * 12


def _smoothed(series: Column, season: list[float], rate: float, strength: float) -> Column:
    """The error that this choice would have made so far, and its forecasts."""
    weights = F.array(*(F.lit(x**strength) for x in season))
    # The series begins HISTORY months, which are whole years, before the first forecast.
    weight = lambda at: F.get(weights, at % 12)
    year = F.aggregate(F.slice(series, 1, 12), F.lit(0.0), lambda total, x: total + x) / 12
    start = F.struct(F.lit(0.0).alias("error"), year.alias("level"))

    def step(state: Column, at: Column) -> Column:
        actual = F.get(series, at)
        error = F.abs(actual - state["level"] * weight(at))
        return F.struct((state["error"] + error).alias("error"), (state["level"] + rate * (actual / weight(at) - state["level"])).alias("level"))

    def finish(state: Column) -> Column:
        ahead = F.array(*(F.greatest(F.lit(0.0), state["level"] * weight(F.lit(k))) for k in range(HORIZON)))
        return F.struct(state["error"].alias("error"), ahead.alias("ahead"))

    return F.aggregate(F.sequence(F.lit(12), F.lit(HISTORY - 1)), start, step, finish)


def build_demand_forecast(sales: DataFrame, first_month: str = FIRST_MONTH) -> DataFrame:
    """Forecast and actual units of each product in each month of the quarter that
    begins with ``first_month``. Products without a line in the year before it
    are left out. Lines dated later change no forecast."""
    ensure_checkpoint_dir(sales.sparkSession)
    first = F.lit(first_month).cast("date")
    asked = sales.where((F.col("sls_order_dt") >= F.add_months(first, -HISTORY)) & (F.col("sls_order_dt") < F.add_months(first, HORIZON)))
    # The lines are read once; all that follows needs a few numbers per product.
    units = monthly_units(asked, first_month).checkpoint()
    past = units.where("at < 0")
    by_month = F.map_from_entries(F.collect_list(F.struct("at", "units")))
    series = past.groupBy("product_number").agg(by_month.alias("known"), F.max("at").alias("last")).where("last >= -12")
    whole = F.transform(F.sequence(F.lit(-HISTORY), F.lit(-1)), lambda at: F.coalesce(F.try_element_at("known", at), F.lit(0)).cast("double"))
    series = series.select("product_number", whole.alias("series"))
    season = common_season(past)
    choices = F.array(*(_smoothed(F.col("series"), season, rate, strength) for rate in RATES for strength in SEASON_STRENGTHS))
    ahead = series.select("product_number", F.posexplode(F.array_min(choices)["ahead"]).alias("at", "forecast_quantity"))
    later = units.where("at >= 0").withColumnRenamed("units", "actual_quantity")
    return ahead.join(later, ["product_number", "at"], "left").select(
        "product_number",
        F.add_months(F.lit(first_month).cast("date"), F.col("at")).alias("month"),
        "forecast_quantity",
        F.coalesce("actual_quantity", F.lit(0)).cast("long").alias("actual_quantity"),
    )


def forecast_product_demand(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return build_demand_forecast(silver_table(spark, source_dir, "crm_sales_details", as_of))
