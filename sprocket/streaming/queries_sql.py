"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from sprocket.plans.silver_sql import SILVER_CRM_CUST_INFO_SQL, SILVER_CRM_SALES_DETAILS_SQL

STREAM_SALES_TO_SILVER_SQL = SILVER_CRM_SALES_DETAILS_SQL

STREAM_DAILY_SALES_SQL = f"""
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({SILVER_CRM_SALES_DETAILS_SQL}) s WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

UPSERT_CUSTOMERS_INCREMENTAL_SQL = SILVER_CRM_CUST_INFO_SQL
