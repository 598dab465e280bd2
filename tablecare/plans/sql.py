"""What the whole jobs report, stated plainly in DuckDB's SQL. The tests compare the two."""

from tablecare.audit.sql import COLUMNS, replayed_records_sql, table_after_feed_sql
from tablecare.backup.sql import DATABASE_SIZES, RUNS, format_size_sql
from tablecare.etl.sql import CLEAN_CUSTOMERS, CUSTOMER_SEGMENTS, QUALITY_ISSUES
from tablecare.security.sql import PROTECTED_COLUMNS
from tablecare.tuning.sql import CUSTOMER_RENTALS, TOP_PAYERS, TOP_RENTERS
from tablecare.versioning.sql import SCHEMA_CHANGE_LOG, SCHEMA_INVENTORY

ETL_REPORT = f"""
SELECT section, metric, value::VARCHAR AS value FROM (
    SELECT 'issues' AS section, issue AS metric, row_count AS value FROM ({QUALITY_ISSUES})
    UNION ALL SELECT 'segments', segment, count(customer_id)
        FROM (SELECT unnest(['VIP', 'Standard', 'Low']) AS segment) LEFT JOIN ({CUSTOMER_SEGMENTS}) USING (segment)
        GROUP BY segment
    UNION ALL SELECT 'report', unnest(['customers', 'segment_rows']), count(*) FROM shop_customers
    UNION ALL SELECT 'report', 'unknown_regions', count(*) FROM ({CLEAN_CUSTOMERS}) WHERE region = 'Unknown'
    UNION ALL SELECT 'report', 'pending_orders', count(*) - count(shipped_date) FROM shop_orders
    UNION ALL SELECT 'report', 'discontinued_products', count(*) FROM products WHERE discontinued = 1
    UNION ALL SELECT 'report', 'product_sales_rows', count(category_name) FROM products
)
"""

TUNING_REPORT = f"""
SELECT 'volume' AS section, 'shop_customers' AS item, count(*)::VARCHAR AS value FROM shop_customers
UNION ALL SELECT 'volume', 'rentals', count(*)::VARCHAR FROM rentals
UNION ALL SELECT 'volume', 'payments', count(*)::VARCHAR FROM payments
UNION ALL SELECT unnest(['lookup_before', 'lookup_after']), '148', count(*)::VARCHAR FROM ({CUSTOMER_RENTALS})
UNION ALL SELECT 'top_rentals', customer_id::VARCHAR, rental_count::VARCHAR FROM ({TOP_RENTERS})
UNION ALL SELECT 'top_spend', customer_id::VARCHAR, total_paid::VARCHAR FROM ({TOP_PAYERS})
"""

SECURITY_REPORT = f"""
SELECT metric, value::VARCHAR AS value FROM (
    SELECT 'protected_columns' AS metric, count(*) AS value FROM ({PROTECTED_COLUMNS})
    UNION ALL SELECT 'roles', count(DISTINCT (db_name, grantee)) FROM statement_log
        WHERE command = 'GRANT' AND ends_with(grantee, 'role') AND grantee <> 'role'
    UNION ALL SELECT 'encrypted_customers', count(email) FROM shop_customers
    UNION ALL SELECT 'lookup_1', count(*) FROM shop_customers WHERE customer_id = 1
    UNION ALL SELECT 'lookup_0', count(*) FROM shop_customers WHERE customer_id = 0
    UNION ALL SELECT 'audit_entries', 3 + 2 * count(*) FROM shop_customers WHERE last_name = 'User'
    UNION ALL SELECT 'customers_after', count(*) FROM shop_customers WHERE last_name IS DISTINCT FROM 'User'
)
"""

AUDIT_REPORT = " UNION ALL ".join(
    [
        *(
            f"""
            SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
                   count(*) FILTER (op = 'INSERT') AS inserts, count(*) FILTER (op = 'UPDATE') AS updates,
                   count(*) FILTER (op = 'DELETE') AS deletes, count(*) FILTER (op IS NULL) AS ignored_deletes,
                   (SELECT count(DISTINCT seq) FROM change_feed WHERE table_name = '{table}' AND {columns[0]} IS NULL)
                       AS rejected,
                   (SELECT count(*) FROM ({table_after_feed_sql(table)})) AS rows_after
            FROM ({replayed_records_sql(table)})"""
            for table, columns in COLUMNS.items()
        ),
        f"""
        SELECT 'other', 0, 0, 0, 0, 0, count(DISTINCT seq), 0
        FROM change_feed WHERE table_name NOT IN {tuple(COLUMNS)}""",
    ]
)

SCHEMA_VERSIONING_REPORT = f"""
WITH inventory AS ({SCHEMA_INVENTORY}), changes AS ({SCHEMA_CHANGE_LOG})
SELECT db_name, count(DISTINCT taken_at) AS snapshots, max(taken_at) AS latest_at,
       (SELECT count(*) FROM inventory i WHERE i.db_name = c.db_name) AS inventory_columns,
       (SELECT count(DISTINCT i.table_name) FROM inventory i WHERE i.db_name = c.db_name) AS snapshot_rows,
       (SELECT count(*) FROM changes x WHERE x.db_name = c.db_name) AS change_entries
FROM catalog_columns c GROUP BY db_name
"""

BACKUP_REPORT = f"""
SELECT 'total_runs' AS metric, count(*)::VARCHAR AS value FROM {RUNS}
UNION ALL SELECT 'succeeded_runs', count(*)::VARCHAR FROM {RUNS} WHERE status = 'SUCCEEDED'
UNION ALL SELECT 'failed_runs', count(*)::VARCHAR FROM {RUNS} WHERE status = 'FAILED'
UNION ALL SELECT 'database_size', {format_size_sql("coalesce(sum(size_bytes), 0)")} FROM ({DATABASE_SIZES})
"""

_BEFORE_BACKUP = "coalesce(seq < (SELECT min(seq) FROM change_feed WHERE changed_at >= '2025-01-15'), true)"

# Without the two columns that depend on storage.
RECOVERY_COUNTS = " UNION ALL ".join(
    f"""(
    WITH backup AS ({table_after_feed_sql(table, _BEFORE_BACKUP)}), live AS ({table_after_feed_sql(table)})
    SELECT '{table}' AS table_name, (SELECT count(*) FROM backup) AS backup_rows,
           (SELECT count(op) FROM ({replayed_records_sql(table)}) WHERE NOT {_BEFORE_BACKUP}) AS redone_entries,
           count(DISTINCT {columns[0]}) AS stale_keys, (SELECT count(*) FROM live) AS recovered_rows, true AS verified
    FROM ((FROM backup EXCEPT FROM live) UNION ALL (FROM live EXCEPT FROM backup)))"""
    for table, columns in COLUMNS.items()
)

UPGRADE_REHEARSAL = """
WITH unfit AS (SELECT count(*) AS prices FROM order_details WHERE abs(unit_price) >= 1000), steps AS (
    SELECT 1 AS step, 'applied' AS outcome, 1 AS version, 0 AS prices
    UNION ALL SELECT 2, if(prices > 0, 'undone', 'applied'), if(prices > 0, 1, 2), prices FROM unfit
    UNION ALL SELECT 3, 'restored', 0, 0
)
SELECT step, 'shop_orders' AS table_name, outcome, version,
       'order_id:bigint;customer_id:bigint;' || [
           'employee_id:bigint;order_date:date;shipped_date:date;ship_region:string',
           'order_date:date;shipped_date:date;region:string',
           'order_date:date;region:string'][version + 1] AS layout,
       row_count, always + if(version = 0, employees, 0) + if(version < 2, shipped, 0) AS null_cells, 0 AS unfit_rows
FROM steps, (
    SELECT count(*) AS row_count, count(*) - count(employee_id) AS employees, count(*) - count(shipped_date) AS shipped,
           4 * count(*) - count(order_id) - count(customer_id) - count(order_date) - count(ship_region) AS always
    FROM shop_orders)
UNION ALL
SELECT step, 'order_details', outcome, version,
       format('order_id:bigint;product_id:bigint;unit_price:decimal({},2);quantity:{};discount:decimal(4,2)',
              if(version = 2, 5, 12), if(version = 0, 'int', 'bigint')),
       row_count, 5 * row_count - filled, prices
FROM steps, (
    SELECT count(*) AS row_count,
           count(order_id) + count(product_id) + count(unit_price) + count(quantity) + count(discount) AS filled
    FROM order_details)
"""
