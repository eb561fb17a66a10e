"""Streaming jobs.

``sales_to_silver`` cleanses each arriving sales line exactly as the batch
silver load does and appends it through Spark's file sink, whose metadata log
makes every micro-batch land exactly once, across restarts too.

``daily_sales`` keeps running totals per order date in the state store. No
watermark is set: late lines (old order dates) must still update their day,
and the state is one row per calendar day, so it stays small. Each micro-batch
writes the days it changed, tagged with its batch id; the current totals are
the latest version of each day, so a replayed batch only repeats identical rows.

``merge_customers`` folds each micro-batch of CRM customer records into the
newest record per id. The stored state is the winning raw record per id (ties
are decided on raw values, as in the batch load); silver is its cleansed
projection. Every batch writes a new state version and then appends a row to a
small commit log; a restarted job reads the latest committed version, and a
batch found in the log is not applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sprocket.operators import latest_per_key
from sprocket.plans.silver import CUSTOMER_TIES, cleanse_cust_info, cleanse_sales_details
from sprocket.streaming.sources import stream_table


def start_sales_to_silver(
    spark: SparkSession, source: str, target: str, checkpoint: str, as_of=None, max_files_per_trigger=None
):
    """Start the cleansing stream from ``source`` into the Parquet folder ``target``;
    returns the running query (``availableNow``: it stops when caught up)."""
    lines = stream_table(spark, source, "crm_sales_details", max_files_per_trigger)
    return (
        cleanse_sales_details(lines, as_of)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def daily_totals(lines: DataFrame, as_of=None) -> DataFrame:
    """Per order date: lines, cleansed sales and quantity (a streaming aggregate)."""
    clean = cleanse_sales_details(lines, as_of).where(F.col("sls_order_dt").isNotNull())
    return clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
    )


def start_daily_sales(spark: SparkSession, source: str, target: str, checkpoint: str, as_of=None, max_files_per_trigger=None):
    """Start the running daily totals; each micro-batch appends the changed days to ``target``."""
    lines = stream_table(spark, source, "crm_sales_details", max_files_per_trigger)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

    return (
        daily_totals(lines, as_of)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )


def current_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """The latest totals per day from the changes written so far."""
    changes = spark.read.parquet(target)
    latest = F.max_by(F.struct("lines", "total_sales", "total_quantity"), F.col("batch_id"))
    return changes.groupBy("order_date").agg(latest.alias("t")).select("order_date", "t.*")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_state(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None]:
    """The batch id and raw-record state of the latest committed merge, if any."""
    log = _read_or_none(spark, f"{root}/commits")
    if log is None:
        return None, None
    last = log.orderBy(F.col("batch_id").desc()).first()
    return int(last["batch_id"]), spark.read.parquet(last["state_path"])


def merge_customer_batch(spark: SparkSession, root: str, records: DataFrame, batch_id: int) -> None:
    """Fold one batch of raw CRM customer records into the newest record per id."""
    last_id, state = committed_state(spark, root)
    if last_id is not None and batch_id <= last_id:
        return
    incoming = records.where(F.col("cst_id").isNotNull())
    merged = incoming if state is None else state.unionByName(incoming)
    winners = latest_per_key(merged, "cst_id", "cst_create_date", CUSTOMER_TIES)
    path = f"{root}/state/batch={batch_id}-{uuid.uuid4().hex[:12]}"
    winners.write.parquet(path)
    spark.createDataFrame([(batch_id, path)], "batch_id BIGINT, state_path STRING").write.mode("append").parquet(
        f"{root}/commits"
    )


def start_customer_merge(spark: SparkSession, source: str, root: str, max_files_per_trigger=None):
    """Start merging arriving customer records into the state below ``root``."""
    records = stream_table(spark, source, "crm_cust_info", max_files_per_trigger)
    return (
        records.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: merge_customer_batch(spark, root, df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_customers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Silver customers from the latest committed state."""
    _, state = committed_state(spark, root)
    return cleanse_cust_info(state, as_of)
