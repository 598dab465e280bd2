"""What the backup queries compute, stated plainly in DuckDB's SQL. The tests compare the two."""

RUNS = "(SELECT DISTINCT * FROM backup_runs)"
_SIZE_MB = "((sign(size_bytes) * ((abs(size_bytes::HUGEINT) * 100 + 524288) // 1048576))::BIGINT * 0.01)::DECIMAL(18,2)"


def format_size_sql(size: str) -> str:
    """A byte count in the first unit that keeps it below 10240."""

    def whole(power: int) -> str:
        return f"((abs({size}::HUGEINT) + {1024**power // 2}) // {1024**power})"

    units = enumerate(("bytes", "kB", "MB", "GB", "TB"))
    choices = " ".join(
        f"WHEN {whole(power)} < 10240 THEN {whole(power)} || ' {unit}'"
        for power, unit in units
    )
    return f"if({size} < 0, '-', '') || CASE {choices} ELSE {whole(5)} || ' PB' END"


BACKUP_LOG = f"""
SELECT run_id, db_name, kind, status, {_SIZE_MB} AS size_mb,
       coalesce(started_at, finished_at - INTERVAL 5 MINUTE) AS started_at, finished_at,
       kind || ' backup ' || status AS note
FROM {RUNS}
"""

OUTCOME_COUNTS = """
count(*) AS total, count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed
"""

BACKUP_OUTCOMES = f"SELECT kind, {OUTCOME_COUNTS} FROM {RUNS} GROUP BY kind"

BACKUP_ALERTS = f"""
SELECT run_id, db_name, 'WARNING: ' || kind || ' backup failed!' AS alert, finished_at
FROM {RUNS} WHERE status = 'FAILED'
"""

BACKUP_HISTORY = f"""
SELECT run_id, db_name,
       row_number() OVER (PARTITION BY db_name ORDER BY finished_at DESC, run_id DESC) AS sort_position,
       kind, status, {_SIZE_MB} AS size_mb, finished_at
FROM {RUNS}
"""

STORAGE_USED = f"""
SELECT db_name, kind, count(*) AS runs, sum(size_bytes)::DECIMAL(38,0) AS total_bytes,
       (sum(size_bytes) // count(*))::BIGINT AS mean_bytes, {format_size_sql("sum(size_bytes)")} AS total_text
FROM {RUNS} WHERE status = 'SUCCEEDED' AND size_bytes IS NOT NULL GROUP BY db_name, kind
"""

AGENT_VERSIONS = f"""
SELECT if(agent IS NULL, NULL, coalesce(string_split(agent, ' ')[2], '')) AS agent_version, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failed, count(DISTINCT db_name) AS db_count
FROM {RUNS} GROUP BY 1
"""

MISSED_BACKUPS = f"""
WITH watched AS (
    SELECT db_name, unnest(generate_series(
        min(finished_at)::DATE, (SELECT max(finished_at)::DATE FROM backup_runs), INTERVAL 1 DAY))::DATE AS day
    FROM backup_runs GROUP BY db_name
), uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY db_name ORDER BY day))::INT AS gap
    FROM (FROM watched EXCEPT SELECT db_name, finished_at::DATE FROM backup_runs WHERE status = 'SUCCEEDED')
)
SELECT u.db_name, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS missed_days,
       count(run_id) AS failed_runs
FROM uncovered u LEFT JOIN {RUNS} r ON r.db_name = u.db_name AND r.finished_at::DATE = u.day AND r.status = 'FAILED'
GROUP BY u.db_name, gap
"""

MISSED_FULL_BACKUPS = f"""
WITH runs AS (SELECT *, date_trunc('week', finished_at)::DATE AS week_start FROM {RUNS}),
watched AS (
    SELECT db_name,
           unnest(range(min(week_start), (SELECT max(week_start) FROM runs), INTERVAL 7 DAY))::DATE AS week_start
    FROM runs GROUP BY db_name
)
SELECT db_name, week_start, count(*) FILTER (status = 'FAILED') AS failed_runs
FROM watched LEFT JOIN (FROM runs WHERE kind = 'FULL') USING (db_name, week_start)
GROUP BY ALL HAVING count(*) FILTER (status = 'SUCCEEDED') = 0
"""

DATABASE_SIZES = f"""
SELECT db_name, finished_at AS measured_at, size_bytes, {format_size_sql("size_bytes")} AS size_text
FROM backup_runs WHERE status = 'SUCCEEDED' AND kind = 'FULL' AND size_bytes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db_name ORDER BY finished_at DESC, run_id DESC) = 1
"""

RESTORE_PLAN = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY finished_at, run_id) AS place
    FROM {RUNS} WHERE status = 'SUCCEEDED'
), from_full AS (
    FROM ordered QUALIFY place >= max(place) FILTER (kind = 'FULL') OVER (PARTITION BY db_name)
), based AS (
    SELECT *, max(place) FILTER (kind IN ('FULL', 'DIFFERENTIAL')) OVER (PARTITION BY db_name) AS base FROM from_full
)
SELECT db_name, (row_number() OVER (PARTITION BY db_name ORDER BY place))::INT AS step, run_id, kind, finished_at,
       size_bytes
FROM based WHERE kind = 'FULL' OR place = base OR (kind = 'INCREMENTAL' AND place > base)
"""

BACKUP_CHAINS = f"""
WITH RECURSIVE good AS (FROM {RUNS} WHERE status = 'SUCCEEDED'),
chains AS (
    SELECT run_id, db_name, run_id AS full_run_id, 1::BIGINT AS chain_length, coalesce(size_bytes, 0)::HUGEINT AS bytes
    FROM good WHERE kind = 'FULL'
    UNION ALL
    SELECT g.run_id, g.db_name, full_run_id, chain_length + 1, bytes + coalesce(size_bytes, 0)
    FROM chains c JOIN good g ON g.base_run_id = c.run_id AND g.db_name = c.db_name AND g.kind IS DISTINCT FROM 'FULL'
)
SELECT run_id, db_name, full_run_id IS NOT NULL AS restorable, full_run_id, chain_length,
       bytes::DECIMAL(38,0) AS chain_bytes
FROM good LEFT JOIN chains USING (run_id, db_name)
"""

BACKUP_RETENTION = f"""
WITH RECURSIVE runs AS (FROM {RUNS}), successes AS (
    SELECT *, finished_at >= max(finished_at) OVER (PARTITION BY db_name) - INTERVAL 720 HOUR AS recent,
           row_number() OVER (PARTITION BY db_name, kind ORDER BY finished_at DESC, run_id DESC) AS age
    FROM runs WHERE status = 'SUCCEEDED'
), needed AS (
    SELECT run_id, db_name, kind, base_run_id FROM successes WHERE recent
    UNION
    SELECT b.run_id, b.db_name, b.kind, b.base_run_id
    FROM needed n JOIN runs b ON b.run_id = n.base_run_id AND b.db_name = n.db_name AND n.kind IS DISTINCT FROM 'FULL'
)
SELECT run_id, db_name, kind, size_bytes,
       CASE WHEN recent THEN 'recent' WHEN kind = 'FULL' AND age = 1 THEN 'last_full'
            WHEN run_id IN (SELECT run_id FROM needed) THEN 'needed' ELSE 'expired' END AS reason
FROM successes
"""
