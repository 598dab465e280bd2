"""DuckDB reference queries that tests compare with the streaming output after all input is processed."""

from tablecare.audit.sql import feed_records_sql, table_after_feed_sql
from tablecare.backup.sql import OUTCOME_COUNTS, RUNS
from tablecare.etl.sql import GROSS, NET, spend_tier_sql
from tablecare.versioning.sql import CONSECUTIVE_DIFFERENCES

CUSTOMER_REPLICA = f"""
SELECT * FROM ({table_after_feed_sql("shop_customers")})
LEFT JOIN (SELECT customer_id, max(seq) AS last_seq FROM ({feed_records_sql("shop_customers")}) GROUP BY 1) USING (customer_id)
"""

CHANGE_ACTIVITY = """
SELECT table_name, date_trunc('hour', changed_at) AS hour_start, count(*) AS records,
       count(*) FILTER (is_delete) AS deletes, count(DISTINCT actor) AS actors,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_records
FROM (SELECT DISTINCT * FROM change_feed) GROUP BY 1, 2
"""

TABLE_CHANGES = f"""
SELECT db_name, changed_at, table_schema, table_name, command, count(*) AS changed_columns
FROM ({CONSECUTIVE_DIFFERENCES}) GROUP BY ALL
"""

OUTCOMES_PER_DATABASE = f"""
SELECT db_name, kind, {OUTCOME_COUNTS}, max(finished_at) FILTER (status = 'SUCCEEDED') AS last_success
FROM {RUNS} GROUP BY db_name, kind
"""

SEGMENTS_OF_BUYERS = f"""
SELECT customer_id, count(*) AS line_count, round(sum({NET}), 2) AS total_spend, {spend_tier_sql(f"sum({GROSS})")} AS segment
FROM order_details d JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id) GROUP BY customer_id
"""

SUSPECT_LOOKUPS = """
SELECT db_name, user_name, logged_at::DATE AS log_date, count(*) AS lookups,
       count(*) FILTER (suspect) AS suspect_lookups, min(logged_at) FILTER (suspect) AS first_suspect_at
FROM (SELECT DISTINCT *, NOT regexp_full_match(argument, ' *[+-]?[0-9]+ *') AS suspect FROM statement_log)
WHERE argument IS NOT NULL GROUP BY 1, 2, 3 HAVING suspect_lookups > 0
"""
