"""What the schema versioning queries compute, stated plainly in DuckDB's SQL. The tests compare the two."""

LATEST_SNAPSHOTS = "SELECT * FROM catalog_columns QUALIFY taken_at = max(taken_at) OVER (PARTITION BY db_name)"

SCHEMA_INVENTORY = f"""
SELECT db_name, table_name, column_name, ordinal_position, data_type, taken_at,
       row_number() OVER (PARTITION BY db_name ORDER BY table_name, ordinal_position, column_name) AS line_no
FROM ({LATEST_SNAPSHOTS}) WHERE table_schema = 'public'
"""

OBJECT_COUNTS = f"""
SELECT db_name, taken_at, table_schema, count(DISTINCT table_name) AS table_count, count(*) AS column_count
FROM ({LATEST_SNAPSHOTS}) GROUP BY ALL
"""

COLUMN_COUNTS = """
SELECT db_name, taken_at, table_name, count(*)::INT AS column_count
FROM catalog_columns WHERE table_schema = 'public' GROUP BY ALL
"""


def _build_column_diff_sql(pairs: str) -> str:
    return f"""
    WITH pairs AS ({pairs}),
    earlier AS (
        SELECT c.db_name, new_at AS changed_at, table_schema, table_name, column_name, data_type AS old_type
        FROM pairs p JOIN catalog_columns c ON c.db_name = p.db_name AND c.taken_at = p.old_at
    ), later AS (
        SELECT c.db_name, new_at AS changed_at, table_schema, table_name, column_name, data_type AS new_type
        FROM pairs p JOIN catalog_columns c ON c.db_name = p.db_name AND c.taken_at = p.new_at
    )
    SELECT *, CASE WHEN count(old_type) OVER whole_table = 0 THEN 'CREATE TABLE'
                   WHEN count(new_type) OVER whole_table = 0 THEN 'DROP TABLE' ELSE 'ALTER TABLE' END AS command
    FROM earlier FULL JOIN later USING (db_name, changed_at, table_schema, table_name, column_name)
    WINDOW whole_table AS (PARTITION BY db_name, changed_at, table_schema, table_name)
    QUALIFY old_type IS DISTINCT FROM new_type"""


CONSECUTIVE_DIFFERENCES = _build_column_diff_sql(
    """
    SELECT db_name, taken_at AS new_at, lag(taken_at) OVER (PARTITION BY db_name ORDER BY taken_at) AS old_at
    FROM (SELECT DISTINCT db_name, taken_at FROM catalog_columns) QUALIFY old_at IS NOT NULL"""
)

_ROLLBACK_DIFFERENCES = _build_column_diff_sql("""
    SELECT db_name, max(taken_at) AS old_at, max(taken_at) FILTER (taken_at < TIMESTAMP '2025-01-01') AS new_at
    FROM catalog_columns GROUP BY db_name HAVING new_at IS NOT NULL""")

SCHEMA_CHANGE_LOG = f"""
WITH differences AS ({CONSECUTIVE_DIFFERENCES})
SELECT db_name, changed_at, table_schema, table_name, column_name, command, old_type, new_type
FROM differences WHERE command = 'ALTER TABLE'
UNION
SELECT db_name, changed_at, table_schema, table_name, NULL, command, NULL, NULL
FROM differences WHERE command <> 'ALTER TABLE'
"""

SCHEMA_ROLLBACK_PLAN = f"""
WITH differences AS (SELECT * FROM ({_ROLLBACK_DIFFERENCES}) WHERE table_schema = 'public')
SELECT db_name, table_name, column_name, command, new_type AS target_type
FROM differences WHERE command = 'CREATE TABLE'
UNION SELECT db_name, table_name, NULL, command, NULL FROM differences WHERE command = 'DROP TABLE'
UNION SELECT db_name, table_name, column_name,
             CASE WHEN old_type IS NULL THEN 'ADD COLUMN' WHEN new_type IS NULL THEN 'DROP COLUMN'
                  ELSE 'ALTER TYPE' END,
             new_type
FROM differences WHERE command = 'ALTER TABLE'
"""

SCHEMA_DRIFT = f"""
WITH layouts AS (
    SELECT db_name, table_name, list(column_name) AS names,
           list([column_name, data_type] ORDER BY column_name) AS layout
    FROM ({LATEST_SNAPSHOTS}) WHERE table_schema = 'public' GROUP BY ALL
), standards AS (
    SELECT table_name, layout, any_value(names) AS names, min(db_name) AS standard_db FROM layouts GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(db_name)) = 1
)
SELECT db_name, table_name, standard_db,
       len(s.names) - len(list_intersect(l.names, s.names)) AS missing_columns,
       len(l.names) - len(list_intersect(l.names, s.names)) AS extra_columns,
       len(list_intersect(l.names, s.names)) - len(list_intersect(l.layout, s.layout)) AS retyped_columns
FROM layouts l JOIN standards s USING (table_name) WHERE l.layout <> s.layout
"""

MIGRATION_STEPS = """
SELECT step, if(step <= 2, 'ADD COLUMN', 'DROP COLUMN') AS operation, step IN (1, 3) AS changed,
       'rental_id,rental_date,customer_id,inventory_id,return_date,last_update' || if(step <= 2, ',trial_note', '')
           AS column_names,
       row_count, if(step <= 2, row_count, NULL) AS null_count
FROM (SELECT count(*) AS row_count, unnest([1, 2, 3, 4]) AS step FROM rentals)
"""
