"""Reference SQL (DuckDB) of the validated star schema, shared by the query-level
reference SQL that tests compare the DataFrame jobs with."""

# The validated tables and the analysed lines as common table expressions,
# written independently of the DataFrame code.
STAR_SCHEMA_SQL = r"""
distinct_order_lines AS (
    SELECT DISTINCT * FROM order_lines
),
valid_key_rows AS (
    SELECT * FROM distinct_order_lines
    WHERE order_number IS NOT NULL AND line IS NOT NULL AND length(order_number) <= 100
),
key_versions AS (
    SELECT order_number, line, count(*) AS n_versions FROM valid_key_rows GROUP BY order_number, line
),
sales AS (
    SELECT v.order_number, v.line, v.order_date, v.delivery_date, v.customer_key, v.store_key,
           v.product_key, v.quantity, v.currency
    FROM valid_key_rows v
    JOIN key_versions k ON k.order_number = v.order_number AND k.line = v.line
    WHERE k.n_versions = 1
),
feed_money AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(replace(replace(unit_cost_usd, '$', ''), ',', '')), '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(replace(replace(unit_cost_usd, '$', ''), ',', '')) AS DECIMAL(10,3)) END AS cost_value,
        CASE WHEN regexp_full_match(trim(replace(replace(unit_price_usd, '$', ''), ',', '')), '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(replace(replace(unit_price_usd, '$', ''), ',', '')) AS DECIMAL(10,3)) END AS price_value
    FROM product_feed
),
product_key_counts AS (
    SELECT product_key, count(*) AS n FROM product_feed WHERE product_key IS NOT NULL GROUP BY product_key
),
products AS (
    SELECT f.product_key, f.name, f.brand, f.color, f.cost_value AS unit_cost_usd,
           f.price_value AS unit_price_usd, f.subcategory_key, f.subcategory, f.category_key, f.category
    FROM feed_money f JOIN product_key_counts c ON c.product_key = f.product_key
    WHERE c.n = 1 AND f.cost_value IS NOT NULL AND f.price_value IS NOT NULL
),
store_key_counts AS (
    SELECT store_key, count(*) AS n FROM shops WHERE store_key IS NOT NULL GROUP BY store_key
),
stores AS (
    SELECT s.* FROM shops s JOIN store_key_counts c ON c.store_key = s.store_key WHERE c.n = 1
),
customer_key_counts AS (
    SELECT customer_key, count(*) AS n FROM shoppers WHERE customer_key IS NOT NULL GROUP BY customer_key
),
customers AS (
    SELECT s.* FROM shoppers s JOIN customer_key_counts c ON c.customer_key = s.customer_key WHERE c.n = 1
),
lines AS (
    SELECT s.*, p.unit_cost_usd, p.unit_price_usd
    FROM sales s LEFT JOIN products p ON p.product_key = s.product_key
    WHERE s.order_date IS NOT NULL AND year(s.order_date) <> 2021
),
measured AS (
    SELECT *,
        CASE WHEN store_key = '0' THEN 'online' ELSE 'physical' END AS channel,
        CAST(date_trunc('year', order_date) AS DATE) AS year,
        quantity * unit_price_usd AS revenue,
        quantity * unit_cost_usd AS cost,
        quantity * (unit_price_usd - unit_cost_usd) AS gross_profit
    FROM lines
)
"""


def star_sql(tail: str) -> str:
    """Reference SQL: the star-schema expressions above followed by ``tail``.

    ``tail`` starts with further named expressions (``name AS (...)``) or, after a
    leading ``SELECT``, the final query.
    """
    body = tail.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + STAR_SCHEMA_SQL.rstrip() + joiner + body + "\n"
