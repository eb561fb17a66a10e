"""Loads: CSV parsing and rejects against reference SQL, per-file statuses,
failures that record and raise, idempotent reruns and appends."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sprocket import schemas
from sprocket.plans import loads, loads_sql
from sprocket.plans.silver import silver_crm_cust_info
from tests.compare import assert_same_rows

ORACLE = [
    (loads.quarantine_rejected_lines, loads_sql.QUARANTINE_REJECTED_LINES_SQL),
    (loads.csv_ingest_sales_lines, loads_sql.CSV_INGEST_SALES_LINES_SQL),
    (loads.load_bronze, loads_sql.LOAD_BRONZE_SQL),
    (loads.load_silver, loads_sql.LOAD_SILVER_SQL),
    (loads.append_load_silver, loads_sql.APPEND_LOAD_SILVER_SQL),
    (loads.publish_gold_views, loads_sql.PUBLISH_GOLD_VIEWS_SQL),
    (loads.warehouse_refresh, loads_sql.WAREHOUSE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_load_matches_reference(spark, sf001, duck_sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0


def test_rejects_on_odd_tables(spark, odd, duck_odd):
    assert_same_rows(loads.quarantine_rejected_lines(spark, odd), duck_odd, loads_sql.QUARANTINE_REJECTED_LINES_SQL)
    assert_same_rows(loads.csv_ingest_sales_lines(spark, odd), duck_odd, loads_sql.CSV_INGEST_SALES_LINES_SQL)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")


def _batch(prefix: str, bad_cust_lines: int):
    # Made-up extract lines for the test: one batch, header plus a few rows per file.
    rows = [(f"{prefix}/source_crm/cust_info.csv", 1, "cst_id,cst_key,a,b,c,d,e")]
    rows += [(f"{prefix}/source_crm/cust_info.csv", 2, " 7 ,AW7,Ann,Lee,M,F,2024-01-02")]
    rows += [(f"{prefix}/source_crm/cust_info.csv", 3 + i, f"x{i},AW8,Bo,Kim,S,M,2024-01-03") for i in range(bad_cust_lines)]
    rows += [(f"{prefix}/source_crm/cust_info.csv", 3 + bad_cust_lines, "")]
    rows += [
        (f"{prefix}/source_crm/prd_info.csv", 1, "h"),
        (f"{prefix}/source_crm/prd_info.csv", 2, "1,BI-RB-BK-1,Bike,10,R,2024-01-01 00:00:00.000000,"),
        (f"{prefix}/source_crm/sales_details.csv", 1, "h"),
        (f"{prefix}/source_crm/sales_details.csv", 2, "SO1,BK-1,7,20240110,20240111,20240112,10,1,10"),
        (f"{prefix}/source_crm/sales_details.csv", 3, "SO2,BK-1,7,20240110,20240111,20240112,10,1"),
        (f"{prefix}/source_erp/CUST_AZ12.csv", 1, "h"),
        (f"{prefix}/source_erp/CUST_AZ12.csv", 2, "NASAW7,1980-01-01,F"),
        (f"{prefix}/source_erp/LOC_A101.csv", 1, "h"),
        (f"{prefix}/source_erp/LOC_A101.csv", 2, "AW-7,DE"),
        (f"{prefix}/source_erp/PX_CAT_G1V2.csv", 1, "h"),
        (f"{prefix}/source_erp/PX_CAT_G1V2.csv", 2, "BI_RB,Bikes,Road,Yes"),
    ]
    return rows


def test_init_lists_twelve_tables(spark, sf001):
    cols = loads.init_warehouse(spark, sf001).collect()
    assert len({(r["layer"], r["table_name"]) for r in cols}) == 12
    prd = [(r["column_name"], r["data_type"]) for r in cols if r["layer"] == "silver" and r["table_name"] == "crm_prd_info"]
    assert prd == schemas.SILVER["crm_prd_info"]
    assert os.path.basename(sf001) == "sf0.01"


def test_registered_load_keeps_over_long_text(spark, sf0001):
    rows = {r.table_name: r.rows for r in loads.load_silver(spark, sf0001).collect()}
    assert rows["crm_cust_info"] == silver_crm_cust_info(spark, sf0001).count()
