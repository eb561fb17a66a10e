"""CSV extract files on disk: headers dropped, quotes ordinary, rejects counted."""

from __future__ import annotations

import os

import pytest

from sprocket.plans import loads
from sprocket.sources.csv_files import read_extract_files


def _write(folder: str, rel: str, text: str) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def extract_folder(scratch):
    # Made-up extract files for the test, with a quoted field, padded integers and bad rows.
    _write(scratch, "extract_001/source_crm/cust_info.csv",
           "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
           " 7 ,AW7,Ann,Lee ,M,F,2024-01-02\n"
           "8,AW8,\"Bo\",Kim,S,,\n"
           "x9,AW9,Cy,Roy,M,F,2024-01-01\n"
           "10,AW10,Di,Fox,M,F\n\n")
    _write(scratch, "extract_001/source_crm/sales_details.csv",
           "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
           "SO1,BK-1 ,7,20240110,20240111,20240112,10,1,10\n")
    return scratch


def test_lines_keep_text_and_drop_headers(spark, extract_folder):
    lines = {r["line"] for r in read_extract_files(spark, extract_folder).collect()}
    assert " 7 ,AW7,Ann,Lee ,M,F,2024-01-02" in lines and "8,AW8,\"Bo\",Kim,S,," in lines
    assert not any(line.startswith("cst_id") or line.startswith("sls_ord_num") for line in lines)
