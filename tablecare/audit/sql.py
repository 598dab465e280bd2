"""What the audit queries compute, stated plainly in DuckDB's SQL. The tests compare the two."""

COLUMNS = {
    "shop_customers": (
        "customer_id company_name first_name last_name email country region store_id active create_date notes"
    ).split(),
    "rentals": "rental_id rental_date customer_id inventory_id return_date last_update".split(),
    "payments": "payment_id customer_id rental_id amount payment_date".split(),
}
_TIMESTAMP_COLUMNS = ("rental_date", "return_date", "last_update", "payment_date")


def feed_records_sql(table: str) -> str:
    """One copy of each of a table's usable feed records."""
    return f"SELECT DISTINCT * FROM change_feed WHERE table_name = '{table}' AND {COLUMNS[table][0]} IS NOT NULL"


def table_after_feed_sql(table: str, condition: str = "true") -> str:
    """A table after those of its feed records that meet a condition."""
    key = COLUMNS[table][0]
    columns = ", ".join(COLUMNS[table])
    return f"""
    SELECT {columns} FROM (
        SELECT {columns}, NULL AS seq, false AS is_delete FROM {table}
        UNION ALL SELECT {columns}, seq, is_delete FROM ({feed_records_sql(table)}) WHERE {condition}
    ) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC NULLS LAST) = 1 AND NOT is_delete"""


def replayed_records_sql(table: str, condition: str = "true") -> str:
    """A table's feed records with ``op``, which is null for an ignored delete, and structs of the old and new row."""
    key = COLUMNS[table][0]
    row = f"struct_pack({', '.join(COLUMNS[table])})"
    return f"""
    SELECT '{table}' AS table_name, *,
           CASE WHEN new_row IS NULL THEN if(old_row IS NULL, NULL, 'DELETE')
                ELSE if(old_row IS NULL, 'INSERT', 'UPDATE') END AS op
    FROM (
        SELECT *, lag(new_row) OVER history AS old_row, lag(seq) OVER history AS previous_seq
        FROM (SELECT {key} AS row_key, if(is_delete, NULL, {row}) AS new_row, seq, actor, changed_at
              FROM ({feed_records_sql(table)}) WHERE {condition}
              UNION ALL SELECT {key}, {row}, NULL, NULL, NULL FROM {table})
        WINDOW history AS (PARTITION BY row_key ORDER BY seq NULLS FIRST)
    ) WHERE seq IS NOT NULL"""


def _json_image(table: str, row: str) -> str:
    def value(column: str) -> str:
        if column in _TIMESTAMP_COLUMNS:
            return f"to_json(strftime({row}.{column}, '%Y-%m-%dT%H:%M:%S.%f'))"
        return f"{row}.amount" if column == "amount" else f"to_json({row}.{column})"

    fields = " || ',' || ".join(
        f"""'"{name}":' || coalesce({value(name)}::VARCHAR, 'null')"""
        for name in COLUMNS[table]
    )
    return f"if({row} IS NULL, NULL, '{{' || {fields} || '}}')"


def _field_text(row: str, column: str) -> str:
    if column == "email":
        return f"if({row}.email IS NULL, NULL, '[hidden]')"
    return (
        f"strftime({row}.{column}, '%Y-%m-%d %H:%M:%S.%f')"
        if column in _TIMESTAMP_COLUMNS
        else f"{row}.{column}::VARCHAR"
    )


RENTALS_AFTER_FEED = table_after_feed_sql("rentals")

CUSTOMER_CHANGES = f"""
SELECT seq, row_key AS customer_id, op, if(op = 'INSERT', NULL, previous_seq) AS previous_seq,
       old_row.email AS old_email, new_row.email AS new_email,
       old_row.region AS old_region, new_row.region AS new_region
FROM ({replayed_records_sql("shop_customers")}) WHERE op IS NOT NULL
"""

CUSTOMER_VERSIONS = f"""
WITH history AS (
    SELECT *, lead(seq) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS to_seq
    FROM ({feed_records_sql("shop_customers")} UNION ALL BY NAME SELECT *, false AS is_delete FROM shop_customers)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS version, seq AS from_seq,
       to_seq, to_seq IS NULL AS is_current, company_name, email, country, region
FROM history WHERE NOT is_delete
"""

ROW_IMAGES = f"""
SELECT customer_id, {_json_image("shop_customers", "c")} AS row_json, 'auditor' AS actor,
       TIMESTAMP '2025-02-01' AS stamped_at
FROM shop_customers c
"""

AUDIT_ENTRIES = " UNION ALL ".join(f"""
    SELECT seq, table_name, row_key, op, actor, {_json_image(table, "old_row")} AS old_row,
           {_json_image(table, "new_row")} AS new_row, changed_at
    FROM ({replayed_records_sql(table)}) WHERE op IS NOT NULL""" for table in COLUMNS)

AUDIT_LOG = f"SELECT row_number() OVER (ORDER BY seq) AS id, * FROM ({AUDIT_ENTRIES})"

AUDIT_HISTORY = f"""
SELECT seq, row_number() OVER (ORDER BY changed_at DESC, seq DESC) AS sort_position, table_name, op, actor, changed_at
FROM ({AUDIT_ENTRIES})
"""

_CHANGES_PER_TABLE = ", ".join(
    f"{table}_changes AS ({replayed_records_sql(table)})" for table in COLUMNS
)

FIELD_CHANGES = f"WITH {_CHANGES_PER_TABLE}" + " UNION ALL ".join(
    f"""
    SELECT seq, '{column}' AS column_name, table_name, row_key, actor,
           {_field_text("old_row", column)} AS old_value, {_field_text("new_row", column)} AS new_value
    FROM {table}_changes WHERE op = 'UPDATE' AND old_row.{column} IS DISTINCT FROM new_row.{column}"""
    for table, columns in COLUMNS.items()
    for column in columns
)

ACCOUNT_CLEANUP = """
WITH added AS (
    SELECT coalesce(max(customer_id), 0) + 1 AS customer_id, 'Test' AS first_name, 'User' AS last_name, true AS active
    FROM shop_customers
), inserted AS (FROM shop_customers UNION ALL BY NAME FROM added),
renamed AS (SELECT * REPLACE (if(last_name = 'User', 'Updated', first_name) AS first_name) FROM inserted),
deactivated AS (SELECT * REPLACE (if(email IS NULL, false, active) AS active) FROM renamed)
SELECT 1 AS step, customer_id, 'INSERT' AS op, NULL::VARCHAR AS old_first_name, first_name AS new_first_name,
       NULL::BOOLEAN AS old_active, active AS new_active
FROM added
UNION ALL SELECT 2, customer_id, 'UPDATE', first_name, 'Updated', active, active FROM inserted WHERE last_name = 'User'
UNION ALL SELECT 3, customer_id, 'UPDATE', first_name, first_name, active, false FROM renamed WHERE email IS NULL
UNION ALL SELECT 4, customer_id, 'DELETE', first_name, NULL, active, NULL FROM deactivated WHERE last_name = 'User'
"""
