"""Silver layer: cleansed copies of the six raw extracts.

Every builder is one pass of native expressions over its raw table; only
customers (newest record per id) and products (validity ranges per product)
shuffle, each once, on their key. Rows are stamped with one run timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import (
    COUNTRY_SYNONYMS,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    fold,
    int_to_date,
    remove_separator,
    repaired_price,
    repaired_sales,
    standardize_values,
    strip_prefix,
    trim_spaces,
)
from sprocket.operators import latest_per_key, validity_ranges
from sprocket.settings import as_of_date, as_of_timestamp
from sprocket.sources import read_bronze

_STAMP = "dwh_create_date"

# Records of a customer with equal dates are ranked by these columns.
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def cleanse_cust_info(raw: DataFrame, as_of=None, keep: Sequence[Column] = ()) -> DataFrame:
    """One clean row per customer id: the newest record (NULL dates lose; ties by
    the remaining columns), names trimmed, marital status and gender decoded.
    ``keep`` columns of the raw record come last."""
    newest = latest_per_key(
        raw.where(F.col("cst_id").isNotNull()),
        key="cst_id",
        newest="cst_create_date",
        tiebreak=CUSTOMER_TIES,
    )
    return newest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        as_of_timestamp(as_of).alias(_STAMP),
        *keep,
    )


def cleanse_prd_info(raw: DataFrame, as_of=None, keep: Sequence[Column] = ()) -> DataFrame:
    """Product versions with category id, product number and rebuilt validity.

    Versions group by the raw key (with its category prefix) before the key is
    split, so a product that changes category keeps one open version per
    category. The source end date is discarded. ``keep`` columns of the raw
    version come last."""
    ranged = validity_ranges(
        raw,
        group=fold("prd_key"),
        start="prd_start_dt",
        tiebreak=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
        end="_valid_to",
    )
    key = F.col("prd_key")
    return ranged.select(
        "prd_id",
        F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        key.substr(F.lit(7), F.length(key)).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_valid_to").alias("prd_end_dt"),
        as_of_timestamp(as_of).alias(_STAMP),
        *keep,
    )


def cleanse_sales_details(raw: DataFrame, as_of=None, strict: bool = False, keep: Sequence[Column] = ()) -> DataFrame:
    """Sales lines with real dates and reconciled measures; every line kept.
    ``keep`` columns of the raw line come last.

    Both repairs read the raw values. A map-only projection: no shuffle."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
        as_of_timestamp(as_of).alias(_STAMP),
        *keep,
    )


def cleanse_cust_az12(raw: DataFrame, as_of=None) -> DataFrame:
    """Demographics with a joinable id, future birth dates nulled, gender standardised."""
    bdate = F.col("bdate")
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        F.when(bdate <= as_of_date(as_of), bdate).alias("bdate"),
        decode_codes("gen", ERP_GENDER_CODES).alias("gen"),
        as_of_timestamp(as_of).alias(_STAMP),
    )


def cleanse_loc_a101(raw: DataFrame, as_of=None) -> DataFrame:
    """Locations with separators removed from the id and countries standardised."""
    return raw.select(
        remove_separator("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY_SYNONYMS).alias("cntry"),
        as_of_timestamp(as_of).alias(_STAMP),
    )


def cleanse_px_cat_g1v2(raw: DataFrame, as_of=None) -> DataFrame:
    """Categories copied unchanged, with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", as_of_timestamp(as_of).alias(_STAMP))


CLEANSERS = {
    "crm_cust_info": cleanse_cust_info,
    "crm_prd_info": cleanse_prd_info,
    "crm_sales_details": cleanse_sales_details,
    "erp_cust_az12": cleanse_cust_az12,
    "erp_loc_a101": cleanse_loc_a101,
    "erp_px_cat_g1v2": cleanse_px_cat_g1v2,
}


def silver_table(spark: SparkSession, source_dir: str, name: str, as_of=None) -> DataFrame:
    """The silver form of one raw table read from ``source_dir``."""
    return CLEANSERS[name](read_bronze(spark, source_dir, name), as_of)


def silver_crm_cust_info(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "crm_cust_info", as_of)


def silver_crm_prd_info(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "crm_prd_info", as_of)


def silver_crm_sales_details(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "crm_sales_details", as_of)


def silver_erp_cust_az12(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "erp_cust_az12", as_of)


def silver_erp_loc_a101(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "erp_loc_a101", as_of)


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_table(spark, source_dir, "erp_px_cat_g1v2", as_of)
