"""DuckDB reference queries that tests compare with the results of the profiling and layout queries."""

from tablecare.sources.inputs import BUSINESS_TABLES

_NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_count
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""
    for table in BUSINESS_TABLES
)

COLUMN_PROFILE = f"""
SELECT table_name, column_name, ordinal_position::INT AS ordinal_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       row_count, null_count
FROM ({_NULL_COUNTS}) JOIN information_schema.columns USING (table_name, column_name)
"""

BUSIEST_TABLES = """
SELECT object_name AS table_name, count(*) FILTER (command = 'SELECT') AS reads,
       count(*) FILTER (command <> 'SELECT') AS writes, count(DISTINCT db_name) AS db_count,
       (row_number() OVER (ORDER BY reads DESC, table_name))::INT AS place
FROM (SELECT DISTINCT * FROM statement_log)
WHERE command IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE') AND object_name IS NOT NULL
GROUP BY object_name QUALIFY place <= 5
"""

TOP_RENTERS = """
SELECT customer_id, (row_number() OVER (ORDER BY rental_count DESC, customer_id))::INT AS place,
       first_name, last_name, rental_count
FROM shop_customers JOIN (SELECT customer_id, count(*) AS rental_count FROM rentals GROUP BY 1) USING (customer_id)
QUALIFY place <= 10
"""

TOP_PAYERS = """
SELECT customer_id, (row_number() OVER (ORDER BY total_paid DESC, customer_id))::INT AS place,
       first_name, last_name, total_paid
FROM shop_customers JOIN (SELECT customer_id, sum(amount) AS total_paid FROM payments GROUP BY 1) USING (customer_id)
QUALIFY place <= 10
"""

CUSTOMER_RENTALS = "SELECT rental_id, rental_date FROM rentals WHERE customer_id = 148"

CUSTOMER_ACTIVITY = """
SELECT c.customer_id, r.*, p.*
FROM shop_customers c,
LATERAL (SELECT count(*) AS rental_count, count(return_date) AS returned_count, max(rental_date) AS last_rental
         FROM rentals WHERE customer_id = c.customer_id) r,
LATERAL (SELECT count(*) AS payment_count, sum(amount) AS total_paid FROM payments WHERE customer_id = c.customer_id) p
"""

SORTED_ORDERS = """
SELECT order_id,
       row_number() OVER (ORDER BY shipped_date DESC NULLS FIRST, ship_region NULLS LAST, order_id) AS sort_position,
       shipped_date, ship_region
FROM shop_orders
"""
