"""Reference SQL (DuckDB dialect) for the reports, over the gold reference SQL.
The run date is the default one, 2025-01-01."""

from sprocket.plans.gold_sql import GOLD_CTES
from sprocket.plans.silver_sql import SILVER_CRM_PRD_INFO_SQL

_W = f"WITH {GOLD_CTES}"

SALES_BY_MONTH_SQL = f"""{_W}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

SALES_BY_COUNTRY_YEAR_SQL = f"""{_W}
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_CATEGORY_SQL = f"""{_W}
SELECT catagory, total_sales, total_sales / sum(total_sales) OVER () AS share, lines
FROM (SELECT p.catagory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(*) AS lines
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1) t
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_W}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, r.product_key) AS INTEGER) AS rank,
       r.product_key, p.product_name, r.revenue
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue FROM fact_sales
      WHERE product_key IS NOT NULL GROUP BY 1) r
JOIN dim_products p ON r.product_key = p.product_key
ORDER BY revenue DESC NULLS LAST, r.product_key LIMIT 10
"""

PRODUCT_YEARLY_PERFORMANCE_SQL = f"""{_W},
y AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales_amount) AS BIGINT) AS sales
      FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2)
SELECT y.product_key, y.year, p.product_name, y.sales,
       avg(y.sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.sales - avg(y.sales) OVER (PARTITION BY y.product_key) AS diff_avg,
       prev.sales AS prev_year_sales
FROM y LEFT JOIN y prev ON prev.product_key = y.product_key AND prev.year = y.year - 1
LEFT JOIN dim_products p ON y.product_key = p.product_key
"""

_CUSTOMER_REPORT = """
SELECT customer_key, count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS products,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST((year(max(order_date)) - year(min(order_date))) * 12 + month(max(order_date)) - month(min(order_date))
            AS INTEGER) AS lifespan_months,
       CAST((2025 - year(max(order_date))) * 12 + 1 - month(max(order_date)) AS INTEGER) AS recency_months,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT order_number) AS avg_order_value
FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key
"""

CUSTOMER_REPORT_SQL = f"{_W} {_CUSTOMER_REPORT}"

PRODUCT_REPORT_SQL = f"""{_W}
SELECT product_key, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_sale, max(order_date) AS last_sale, avg(price) AS avg_price
FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY product_key
"""

RUNNING_TOTAL_BY_MONTH_SQL = f"""{_W},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             avg(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (PARTITION BY year(month) ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       avg_price
FROM m
"""

CUSTOMER_SEGMENTS_SQL = f"""{_W}, r AS ({_CUSTOMER_REPORT})
SELECT CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 THEN 'Regular' ELSE 'New' END AS segment,
       count(*) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM r GROUP BY 1
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""{_W}
SELECT month, count(*) AS new_customers
FROM (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS month FROM fact_sales
      WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1) t
GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""{_W},
a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
      WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER)
           AS months_since,
       count(DISTINCT a.customer_key) AS active, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_key) JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2
"""

ORDER_TOTALS_SQL = f"""{_W}
SELECT order_number, count(*) AS lines, CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS order_date,
       count(DISTINCT customer_key) AS customers
FROM fact_sales GROUP BY order_number
"""

SHIPPING_PERFORMANCE_SQL = f"""{_W}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS shipped_late,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

SALES_BY_GENDER_MARITAL_SQL = f"""{_W}
SELECT c.gender, c.marital_status, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2
"""

CUSTOMER_AGE_BANDS_SQL = f"""{_W},
aged AS (SELECT customer_key, birthdate,
                2025 - year(birthdate) - CASE WHEN 1 < month(birthdate) OR (1 = month(birthdate) AND 1 < day(birthdate))
                                             THEN 1 ELSE 0 END AS age
         FROM dim_customers),
banded AS (SELECT customer_key,
                  CASE WHEN birthdate IS NULL THEN 'unknown' WHEN age < 20 THEN 'under 20' WHEN age < 30 THEN '20-29'
                       WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
                       ELSE '60+' END AS age_band
           FROM aged),
spend AS (SELECT customer_key, sum(sales_amount) AS s FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT b.age_band, count(DISTINCT b.customer_key) AS customers, CAST(sum(spend.s) AS BIGINT) AS total_sales
FROM banded b LEFT JOIN spend ON b.customer_key = spend.customer_key GROUP BY 1
"""

PRODUCT_COST_CHANGES_SQL = f"""
WITH s_prd AS ({SILVER_CRM_PRD_INFO_SQL}),
o AS (SELECT upper(rtrim(prd_key, ' ')) AS k, prd_key, prd_cost,
             row_number() OVER w AS rn, count(*) OVER (PARTITION BY upper(rtrim(prd_key, ' '))) AS versions,
             prd_cost - lag(prd_cost) OVER w AS rise
      FROM s_prd
      WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
                   ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                            prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST))
SELECT min(prd_key) AS product_number, count(*) AS versions,
       any_value(prd_cost) FILTER (WHERE rn = 1) AS first_cost,
       any_value(prd_cost) FILTER (WHERE rn = versions) AS last_cost,
       max(rise) FILTER (WHERE rise > 0) AS max_increase
FROM o GROUP BY k
"""

PRODUCT_COST_BANDS_SQL = f"""{_W}
SELECT catagory,
       CASE WHEN cost < 100 THEN 'below 100' WHEN cost <= 500 THEN '100-500' WHEN cost <= 1000 THEN '500-1000'
            ELSE 'above 1000' END AS cost_band,
       count(*) AS products
FROM dim_products GROUP BY 1, 2
"""

SALES_BY_PRODUCT_LINE_YEAR_SQL = f"""{_W}
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.sales_quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""
