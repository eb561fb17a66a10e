"""Streaming jobs fed in several batches, stopped and restarted, against the
batch results over the whole table."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from sprocket.plans import silver
from sprocket.sources import read_bronze
from sprocket.streaming import jobs, queries
from tests.compare import rows_of_spark


def _split_files(spark, df, parts: int, order_col=None) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files (in ``order_col`` order if given) and list them."""
    folder = tempfile.mkdtemp(prefix="sprocket-split-")
    if order_col is not None:
        df.repartitionByRange(parts, order_col).write.mode("append").parquet(folder + "/w")
    else:
        df.repartition(parts).write.mode("append").parquet(folder + "/w")
    return sorted(glob.glob(folder + "/w/*.parquet"))


def _arrive(files: list[str], inbox: str) -> None:
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(inbox, f"part-{len(os.listdir(inbox)):04d}-{i}.parquet"))


def test_sales_stream_survives_restart(spark, odd):
    raw = read_bronze(spark, odd, "crm_sales_details")
    files = _split_files(spark, raw, 6)
    inbox, out = tempfile.mkdtemp(prefix="sprocket-inbox-"), tempfile.mkdtemp(prefix="sprocket-out-")
    _arrive(files[:3], inbox)
    jobs.start_sales_to_silver(spark, inbox, out + "/t", out + "/ck", max_files_per_trigger=1).awaitTermination()
    _arrive(files[3:], inbox)
    jobs.start_sales_to_silver(spark, inbox, out + "/t", out + "/ck", max_files_per_trigger=2).awaitTermination()
    # A third start with nothing new must not add rows.
    jobs.start_sales_to_silver(spark, inbox, out + "/t", out + "/ck").awaitTermination()
    got = Counter(rows_of_spark(spark.read.parquet(out + "/t")))
    want = Counter(rows_of_spark(silver.cleanse_sales_details(raw)))
    assert got == want


def test_daily_totals_take_late_lines(spark, sf001):
    raw = read_bronze(spark, sf001, "crm_sales_details")
    # Newest order dates arrive first, so older days keep receiving late lines.
    files = _split_files(spark, raw, 5, F.col("sls_order_dt").desc())
    inbox, out = tempfile.mkdtemp(prefix="sprocket-inbox-"), tempfile.mkdtemp(prefix="sprocket-out-")
    _arrive(files[:2], inbox)
    jobs.start_daily_sales(spark, inbox, out + "/t", out + "/ck", max_files_per_trigger=1).awaitTermination()
    _arrive(files[2:], inbox)
    jobs.start_daily_sales(spark, inbox, out + "/t", out + "/ck", max_files_per_trigger=1).awaitTermination()
    got = Counter(rows_of_spark(jobs.current_daily_totals(spark, out + "/t")))
    clean = silver.cleanse_sales_details(raw).where("sls_order_dt IS NOT NULL")
    want = Counter(
        rows_of_spark(
            clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
                F.count(F.lit(1)), F.sum("sls_sales").cast("long"), F.sum("sls_quantity").cast("long")
            )
        )
    )
    assert got == want


def test_customer_merge_is_order_independent(spark, odd):
    raw = read_bronze(spark, odd, "crm_cust_info")
    want = Counter(rows_of_spark(silver.cleanse_cust_info(raw)))
    for order_col in (F.col("cst_create_date").desc(), F.col("cst_create_date").asc()):
        files = _split_files(spark, raw, 4, order_col)
        inbox, root = tempfile.mkdtemp(prefix="sprocket-inbox-"), tempfile.mkdtemp(prefix="sprocket-merge-")
        _arrive(files[:2], inbox)
        jobs.start_customer_merge(spark, inbox, root, max_files_per_trigger=1).awaitTermination()
        _arrive(files[2:], inbox)
        jobs.start_customer_merge(spark, inbox, root, max_files_per_trigger=1).awaitTermination()
        assert Counter(rows_of_spark(jobs.current_customers(spark, root))) == want
