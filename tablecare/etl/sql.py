"""What the cleaning and loading queries compute, stated plainly in DuckDB's SQL. The tests compare the two."""


def spend_tier_sql(gross: str) -> str:
    """The spending tier of a gross amount."""
    return f"CASE WHEN {gross} >= 10000 THEN 'VIP' WHEN {gross} >= 5000 THEN 'Standard' ELSE 'Low' END"


GROSS = "d.unit_price::DECIMAL(24,2) * d.quantity"
NET = f"{GROSS} * (1 - d.discount)"
_SHOP_COUNTRY = "CASE c.country WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' ELSE c.country END"
_LATEST_CRM_RECORDS = """
SELECT * FROM crm_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) = 1
"""

QUALITY_ISSUES = """
SELECT 'unshipped_orders' AS issue, count(*) AS row_count FROM shop_orders WHERE shipped_date IS NULL
UNION ALL SELECT 'customers_without_region', count(*) FROM shop_customers WHERE region IS NULL
UNION ALL SELECT 'orders_without_region', count(*) FROM shop_orders WHERE ship_region IS NULL
UNION ALL SELECT 'discontinued_products', count(*) FROM products WHERE discontinued = 1
UNION ALL SELECT 'employees_without_manager', count(*) FROM employees WHERE reports_to IS NULL
"""

REJECTED_ORDER_LINES = """
SELECT *, CASE
    WHEN unit_price IS NULL OR quantity IS NULL OR discount IS NULL THEN 'missing_value'
    WHEN unit_price < 0 OR quantity < 1 OR discount < 0 OR discount > 1 THEN 'out_of_range'
    WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
FROM order_details WHERE reason IS NOT NULL
"""

REFERENCE_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS link, count(*) AS row_count, count(*) - count(r.{column}) AS null_rows,
           count(r.{column}) FILTER (t.{key} IS NULL) AS orphan_rows,
           count(DISTINCT r.{column}) FILTER (t.{key} IS NULL) AS orphan_keys
    FROM {table} r LEFT JOIN {target} t ON r.{column} = t.{key}"""
    for table, column, target, key in [
        ("shop_orders", "customer_id", "shop_customers", "customer_id"),
        ("rentals", "customer_id", "shop_customers", "customer_id"),
        ("payments", "customer_id", "shop_customers", "customer_id"),
        ("crm_customers", "customer_id", "shop_customers", "customer_id"),
        ("shop_orders", "employee_id", "employees", "employee_id"),
        ("employees", "reports_to", "employees", "employee_id"),
        ("order_details", "order_id", "shop_orders", "order_id"),
        ("order_details", "product_id", "products", "product_id"),
        ("payments", "rental_id", "rentals", "rental_id"),
    ]
)

KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT *, null_key_rows = 0 AND repeated_keys = 0 AS usable FROM (
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE NOT ({filled})) AS null_key_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {filled} GROUP BY {key} HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(*) FROM (
               SELECT 1 FROM (SELECT DISTINCT * FROM {table}) WHERE {filled} GROUP BY {key} HAVING count(*) > 1))
               AS conflicting_keys)"""
    for table, key, filled in [
        ("shop_customers", "customer_id", "customer_id IS NOT NULL"),
        ("crm_customers", "customer_id", "customer_id IS NOT NULL"),
        (
            "order_details",
            "order_id, product_id",
            "order_id IS NOT NULL AND product_id IS NOT NULL",
        ),
        ("payments", "rental_id", "rental_id IS NOT NULL"),
        ("change_feed", "seq", "seq IS NOT NULL"),
    ]
)

MANAGEMENT_CHAIN = """
WITH RECURSIVE below AS (
    SELECT employee_id, if(reports_to IS NULL, 'ok', 'broken') AS outcome, employee_id AS top_employee_id, 0 AS depth
    FROM employees WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, outcome, top_employee_id, depth + 1
    FROM employees e JOIN below b ON e.reports_to = b.employee_id
)
SELECT employee_id, coalesce(outcome, 'loop') AS outcome, top_employee_id, depth
FROM employees LEFT JOIN below USING (employee_id)
"""

CLEAN_CUSTOMERS = (
    "SELECT * REPLACE (coalesce(region, 'Unknown') AS region) FROM shop_customers"
)

CLEAN_ORDERS = """
SELECT * REPLACE (coalesce(ship_region, 'Unknown') AS ship_region),
       if(shipped_date IS NULL, 'Pending', 'Delivered') AS delivery_status
FROM shop_orders
"""

CLEAN_PRODUCTS = "SELECT *, if(discontinued = 1, 'Discontinued', 'Active') AS product_status FROM products"

STATUS_DISTRIBUTION = f"""
SELECT 'shop_orders' AS table_name, delivery_status AS status, count(*) AS row_count FROM ({CLEAN_ORDERS}) GROUP BY 2
UNION ALL SELECT 'products', product_status, count(*) FROM ({CLEAN_PRODUCTS}) GROUP BY 2
"""

ORDERS_WITH_DATES_SWAPPED = """
SELECT order_id, customer_id, employee_id, if(updated, shipped_date, order_date) AS order_date,
       if(updated, order_date, shipped_date) AS shipped_date, ship_region, updated
FROM (SELECT *, coalesce(shipped_date < order_date, false) AS updated FROM shop_orders)
"""

VALID_ORDER_LINES = (
    "SELECT * FROM order_details WHERE (quantity <= 0 OR discount > 1) IS NOT TRUE"
)

PAYMENT_LOG = """
SELECT row_number() OVER (ORDER BY daily, payment_id) AS id, payment_id, if(daily, NULL, rental_id) AS rental_id,
       amount, if(daily, 'daily', 'import') AS origin
FROM (SELECT *, payment_date >= TIMESTAMP '2024-07-01' AS daily FROM payments)
"""

CUSTOMER_SEGMENTS = f"""
WITH bought AS (
    SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum({GROSS}) AS gross, sum({NET}) AS net
    FROM shop_orders LEFT JOIN order_details d USING (order_id) GROUP BY customer_id
)
SELECT customer_id, company_name, country, coalesce(lines, 0) AS order_count, coalesce(orders, 0) AS distinct_orders,
       round(net, 2) AS total_spend, {spend_tier_sql("gross")} AS segment
FROM shop_customers LEFT JOIN bought USING (customer_id)
"""

SEGMENT_DISTRIBUTION = (
    f"SELECT segment, count(*) AS customers FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment"
)

MONTHLY_TIER_CHANGES = f"""
WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start, coalesce(sum({GROSS}), 0) AS gross
    FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN order_details d USING (order_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, sum(gross) OVER (PARTITION BY customer_id ORDER BY month_start) AS gross_to_date FROM months
), tiered AS (SELECT *, {spend_tier_sql("gross_to_date")} AS new_segment FROM running)
SELECT customer_id, month_start,
       lag(new_segment, 1, 'Low') OVER (PARTITION BY customer_id ORDER BY month_start) AS old_segment,
       new_segment, gross_to_date
FROM tiered QUALIFY old_segment <> new_segment
"""

PRODUCT_SALES = f"""
WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum({GROSS}) AS revenue FROM order_details d GROUP BY 1
)
SELECT product_id, product_name, product_status, category_name, unit_price, units_sold, revenue,
       row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_id) AS sort_position
FROM ({CLEAN_PRODUCTS}) LEFT JOIN sold USING (product_id) WHERE category_name IS NOT NULL
"""

ORDER_LINE_AMOUNTS = f"""
SELECT order_id, product_id, customer_id, order_date, category_name, ({GROSS})::DECIMAL(38,2) AS gross_amount,
       round({NET}, 2)::DECIMAL(38,2) AS net_amount
FROM order_details d JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
"""

REVENUE_BY_SEGMENT = f"""
SELECT segment, {_SHOP_COUNTRY} AS country, category_name, count(*) AS line_count,
       count(DISTINCT customer_id) AS buyers, round(sum({NET}), 2) AS net_revenue
FROM order_details d JOIN shop_orders USING (order_id) JOIN products USING (product_id)
JOIN ({CUSTOMER_SEGMENTS}) c USING (customer_id)
WHERE category_name IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMERS_IN_CRM_FORMAT = f"""
SELECT customer_id, company_name, coalesce(MAP {{'USA': 'US', 'UK': 'GB'}}[country], country) AS country_code, region
FROM ({CLEAN_CUSTOMERS})
"""

STANDARDIZED_CUSTOMERS = f"""
SELECT customer_id, c.company_name, {_SHOP_COUNTRY} AS country_standardized,
       CASE country_code WHEN 'US' THEN 'United States' WHEN 'GB' THEN 'United Kingdom' ELSE country_code END
           AS external_country_standardized,
       c.region
FROM ({CLEAN_CUSTOMERS}) c LEFT JOIN ({_LATEST_CRM_RECORDS}) USING (customer_id)
"""

COUNTRY_PAIRS = f"""
SELECT country_standardized, external_country_standardized, count(*) AS customers,
       coalesce(country_standardized = external_country_standardized, false) AS agrees
FROM ({STANDARDIZED_CUSTOMERS}) GROUP BY 1, 2
"""

MERGED_CUSTOMERS = f"""
WITH merged AS (
    SELECT customer_id, coalesce(r.company_name, c.company_name) AS company_name,
           coalesce(CASE country_code WHEN 'US' THEN 'USA' WHEN 'GB' THEN 'UK' ELSE country_code END, c.country)
               AS country,
           coalesce(r.region, c.region) AS region
    FROM shop_customers c FULL JOIN ({_LATEST_CRM_RECORDS}) r USING (customer_id)
)
SELECT m.*, CASE WHEN c.customer_id IS NULL THEN 'inserted'
                 WHEN m.company_name IS DISTINCT FROM c.company_name OR m.country IS DISTINCT FROM c.country
                      OR m.region IS DISTINCT FROM c.region THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN shop_customers c ON m.customer_id = c.customer_id
"""

_PLAIN_NAME = """translate(
    trim(regexp_replace(company_name, ' +', ' ', 'g'), ' '),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

CUSTOMERS_MATCHED_BY_NAME = f"""
WITH records AS (
    SELECT DISTINCT record_id, {_PLAIN_NAME} AS a FROM crm_customers ANTI JOIN shop_customers USING (customer_id)
), candidates AS (
    SELECT record_id, customer_id, (a <> b)::INT AS distance
    FROM records JOIN (SELECT customer_id, {_PLAIN_NAME} AS b FROM shop_customers) ON abs(length(a) - length(b)) <= 1
    WHERE a <> '' AND b <> '' AND list_bool_or([
        a[:i - 1] = b[:i - 1] AND (a[i + 1:] = b[i + 1:] OR a[i + 1:] = b[i:] OR a[i:] = b[i + 1:])
        FOR i IN range(1, length(a) + 2)])
    QUALIFY distance = min(distance) OVER (PARTITION BY record_id)
)
SELECT record_id,
       CASE count(customer_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       if(count(customer_id) = 1, min(customer_id), NULL) AS matched_customer_id, min(distance) AS distance,
       count(customer_id) AS candidates
FROM records LEFT JOIN candidates USING (record_id) GROUP BY record_id
"""
