"""Declared schemas of the bronze, silver and gold tables.

Nothing is inferred: every load binds fields by position to these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}

# Bronze: the six raw extracts, as delivered (column, Spark type name).
BRONZE = {
    "crm_cust_info": [
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "timestamp_ntz"),
        ("prd_end_dt", "timestamp_ntz"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"),
        ("sls_ship_dt", "int"),
        ("sls_due_dt", "int"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string")],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string")],
    "erp_px_cat_g1v2": [
        ("id", "string"),
        ("cat", "string"),
        ("subcat", "string"),
        ("maintenance", "string"),
    ],
}

_STAMP = [("dwh_create_date", "timestamp_ntz")]

# Silver: cleansed copies, each stamped with the load time. Products gain a
# category id and plain dates; sales dates become dates.
SILVER = {
    "crm_cust_info": BRONZE["crm_cust_info"] + _STAMP,
    "crm_prd_info": [
        ("prd_id", "bigint"),
        ("cat_id", "string"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
    ]
    + _STAMP,
    "crm_sales_details": [
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"),
        ("sls_ship_dt", "date"),
        ("sls_due_dt", "date"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ]
    + _STAMP,
    "erp_cust_az12": BRONZE["erp_cust_az12"] + _STAMP,
    "erp_loc_a101": BRONZE["erp_loc_a101"] + _STAMP,
    "erp_px_cat_g1v2": BRONZE["erp_px_cat_g1v2"] + _STAMP,
}

# Gold: the star schema. Column names are the public interface, spelt as published.
GOLD = {
    "dim_customers": [
        ("customer_key", "bigint"),
        ("customer_id", "bigint"),
        ("customer_number", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("country", "string"),
        ("marital_status", "string"),
        ("gender", "string"),
        ("birthdate", "date"),
        ("create_date", "date"),
    ],
    "dim_products": [
        ("product_key", "bigint"),
        ("product_id", "bigint"),
        ("product_number", "string"),
        ("product_name", "string"),
        ("catagory_id", "string"),
        ("catagory", "string"),
        ("subcatagory", "string"),
        ("maintenance", "string"),
        ("cost", "int"),
        ("product_line", "string"),
        ("startdate", "date"),
    ],
    "fact_sales": [
        ("order_number", "string"),
        ("product_key", "bigint"),
        ("customer_key", "bigint"),
        ("order_date", "date"),
        ("shipping_date", "date"),
        ("due_date", "date"),
        ("sales_amount", "int"),
        ("sales_quantity", "int"),
        ("price", "int"),
    ],
}

# Load order of the six extracts: CRM first, then ERP.
TABLE_ORDER = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
]

# File name of each extract within a batch folder, in load order.
SOURCE_FILES = {
    "source_crm/cust_info.csv": "crm_cust_info",
    "source_crm/prd_info.csv": "crm_prd_info",
    "source_crm/sales_details.csv": "crm_sales_details",
    "source_erp/CUST_AZ12.csv": "erp_cust_az12",
    "source_erp/LOC_A101.csv": "erp_loc_a101",
    "source_erp/PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}


def struct(cols: list[tuple[str, str]]) -> T.StructType:
    """A nullable ``StructType`` for a list of (column, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in cols])


def ddl(cols: list[tuple[str, str]]) -> str:
    """The same columns as a DDL list, for readers that take a schema string."""
    return ", ".join(f"{n} {t.upper()}" for n, t in cols)


def columns(cols: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in cols]


def text_columns(cols: list[tuple[str, str]]) -> list[str]:
    return [n for n, t in cols if t == "string"]
