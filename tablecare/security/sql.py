"""What the security queries compute, stated plainly in DuckDB's SQL. The tests compare the two."""

from tablecare.versioning.sql import LATEST_SNAPSHOTS

_DATA_COMMANDS = "('SELECT', 'INSERT', 'UPDATE', 'DELETE')"

_TEXT_COLUMNS = {
    "shop_customers": "company_name first_name last_name email country region notes",
    "crm_customers": "company_name country_code region credit_limit",
    "change_feed": "table_name actor company_name first_name last_name email country region notes",
    "statement_log": "db_name user_name command object_name privilege grantee argument",
    "backup_runs": "db_name kind status agent message",
}

PROTECTED_COLUMNS = f"""
SELECT db_name, table_schema, table_name, column_name, data_type FROM ({LATEST_SNAPSHOTS})
WHERE regexp_matches(translate(column_name, 'ACEHNPRSTY', 'acehnprsty'), 'encrypt|hash|secret')
"""

PLAINTEXT_EXPOSURE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null_values,
           count(*) FILTER (regexp_matches({column}, '[A-Za-z0-9._-]+@[A-Za-z0-9.-]+[.][A-Za-z]{{2,}}'))
               AS exposed_values
    FROM {table}"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
)

_GRANT_CTES = f"""
statements AS (SELECT DISTINCT * FROM statement_log),
requests AS (SELECT * FROM statements WHERE command IN {_DATA_COMMANDS}),
per_privilege AS (
    SELECT db_name, grantee, object_name, statement_id, command = 'GRANT' AS granted,
           unnest(if(privilege = 'ALL', list_value{_DATA_COMMANDS}, [privilege])) AS privilege,
           (SELECT max(taken_at) FROM (SELECT DISTINCT db_name, taken_at FROM catalog_columns) c
            WHERE c.db_name = s.db_name AND c.taken_at <= s.logged_at) AS taken_at
    FROM statements s
    WHERE command IN ('GRANT', 'REVOKE') AND grantee IS NOT NULL
      AND (privilege = 'ALL' OR privilege IN {_DATA_COMMANDS})
), right_changes AS (
    SELECT db_name, grantee, object_name AS table_name, privilege, statement_id, granted
    FROM per_privilege WHERE object_name <> '*'
    UNION
    SELECT db_name, grantee, table_name, privilege, statement_id, granted
    FROM per_privilege
    JOIN (SELECT DISTINCT db_name, taken_at, table_name FROM catalog_columns WHERE table_schema = 'public')
        USING (db_name, taken_at)
    WHERE object_name = '*'
), role_changes AS (
    SELECT db_name, grantee AS member, object_name AS role_name, statement_id, command = 'GRANT ROLE' AS granted
    FROM statements WHERE command IN ('GRANT ROLE', 'REVOKE ROLE') AND grantee IS NOT NULL AND object_name IS NOT NULL
), rights AS (
    SELECT db_name, grantee, table_name, privilege FROM right_changes GROUP BY ALL HAVING arg_max(granted, statement_id)
), memberships AS (
    SELECT db_name, member, role_name FROM role_changes GROUP BY ALL HAVING arg_max(granted, statement_id)
)"""

ROLE_INVENTORY = f"""
WITH {_GRANT_CTES}, names AS (
    SELECT db_name, user_name AS name FROM statements
    UNION SELECT db_name, grantee FROM statements WHERE command IN ('GRANT', 'GRANT ROLE')
    UNION SELECT db_name, object_name FROM statements WHERE command = 'GRANT ROLE'
)
SELECT db_name, name, EXISTS (FROM statements s WHERE s.db_name = n.db_name AND user_name = name) AS logs_in,
       (SELECT count(*) FROM memberships m WHERE m.db_name = n.db_name AND role_name = name) AS members,
       (SELECT count(*) FROM memberships m WHERE m.db_name = n.db_name AND member = name) AS roles
FROM names n WHERE name NOT IN ('postgres', 'PUBLIC')
"""

GRANT_REPORT = f"""
WITH {_GRANT_CTES}
SELECT * FROM rights WHERE table_name IN ('customer', 'payment', 'rental') AND grantee NOT IN ('postgres', 'PUBLIC')
"""

EFFECTIVE_PRIVILEGES = f"""
WITH {_GRANT_CTES}, inherited AS (
    SELECT r.db_name, member AS holder, table_name, privilege, count(*) AS via_roles
    FROM rights r JOIN memberships m ON m.db_name = r.db_name AND m.role_name = r.grantee GROUP BY ALL
)
SELECT db_name, holder, table_name, privilege, grantee IS NOT NULL AS direct, coalesce(via_roles, 0) AS via_roles
FROM (SELECT *, grantee AS holder FROM rights) FULL JOIN inherited USING (db_name, holder, table_name, privilege)
"""

ROLE_CLOSURE = f"""
WITH RECURSIVE {_GRANT_CTES}, reached(db_name, member, role_name, hops) USING KEY (db_name, member, role_name) AS (
    SELECT *, 1 FROM memberships
    UNION ALL
    SELECT DISTINCT r.db_name, r.member, m.role_name, r.hops + 1
    FROM reached r JOIN memberships m ON m.db_name = r.db_name AND m.member = r.role_name
    ANTI JOIN recurring.reached k ON k.db_name = r.db_name AND k.member = r.member AND k.role_name = m.role_name
)
SELECT * FROM reached WHERE member <> role_name
"""

ACCESS_VERDICTS = f"""
WITH {_GRANT_CTES}, acting_as AS (
    SELECT q.statement_id, q.db_name, q.command, q.object_name, m.role_name AS grantee
    FROM requests q JOIN role_changes m
        ON m.db_name = q.db_name AND m.member = q.user_name AND m.statement_id < q.statement_id
    GROUP BY ALL HAVING arg_max(m.granted, m.statement_id)
    UNION
    SELECT statement_id, db_name, command, object_name, unnest([user_name, 'PUBLIC'])
    FROM requests WHERE user_name IS NOT NULL
), allowed AS (
    SELECT a.statement_id
    FROM acting_as a ASOF JOIN right_changes r
        ON r.db_name = a.db_name AND r.grantee = a.grantee AND r.table_name = a.object_name
        AND r.privilege = a.command AND r.statement_id < a.statement_id
    WHERE r.granted
)
SELECT statement_id, db_name, user_name, command, object_name, statement_id IN (FROM allowed) AS allowed FROM requests
"""

UNUSED_GRANTS = f"""
WITH {_GRANT_CTES}
SELECT * FROM rights
EXCEPT SELECT db_name, unnest([user_name, 'PUBLIC']), object_name, command FROM requests WHERE user_name IS NOT NULL
EXCEPT SELECT q.db_name, role_name, object_name, command
       FROM (SELECT DISTINCT db_name, user_name, object_name, command FROM requests) q
       JOIN role_changes m ON m.db_name = q.db_name AND m.member = q.user_name AND m.granted
"""

ANSWERED_LOOKUPS = """
WITH bound AS (
    SELECT DISTINCT statement_id,
           if(regexp_full_match(argument, ' *[+-]?[0-9]+ *'), TRY_CAST(argument AS BIGINT), NULL) AS asked
    FROM statement_log WHERE argument IS NOT NULL
)
SELECT statement_id,
       CASE WHEN asked IS NULL THEN 'rejected' WHEN customer_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       asked AS customer_id, first_name, last_name
FROM bound LEFT JOIN shop_customers ON asked = customer_id
"""

CUSTOMER_SEARCH = """
SELECT customer_id, company_name, first_name, last_name, email, country, region FROM shop_customers
WHERE country IN ('USA', 'UK', 'Germany') AND region NOT IN ('Unknown', '') AND store_id <> 1
  AND create_date >= DATE '2020-01-01' AND first_name IS NOT NULL AND last_name NOT LIKE 'O''%'
  AND (translate(company_name, 'MARKET', 'market') LIKE '%market%' OR email LIKE '%@example_org')
"""

ROLE_PLAN = f"""
WITH {_GRANT_CTES}, roles AS (SELECT unnest(['reader_role', 'clerk_role', 'lead_role']) AS grantee), designed AS (
    SELECT DISTINCT db_name, grantee, table_name, privilege, true AS is_designed
    FROM (FROM catalog_columns QUALIFY taken_at = max(taken_at) OVER (PARTITION BY db_name)),
         roles, (SELECT unnest(list_value{_DATA_COMMANDS}) AS privilege)
    WHERE table_schema = 'public' AND (
        privilege = 'SELECT'
        OR grantee = 'clerk_role' AND privilege <> 'DELETE' AND table_name IN ('customer', 'rental', 'payment')
        OR grantee = 'lead_role' AND table_name IN ('film', 'inventory', 'film_actor', 'film_category'))
), held AS (
    SELECT *, true AS is_held FROM rights SEMI JOIN roles USING (grantee) SEMI JOIN catalog_columns USING (db_name)
)
SELECT db_name, grantee AS role_name, table_name, privilege,
       CASE WHEN is_held AND is_designed THEN 'KEEP' WHEN is_held THEN 'REVOKE' ELSE 'GRANT' END AS action
FROM designed FULL JOIN held USING (db_name, grantee, table_name, privilege)
"""
