"""Audit logged requests against granted privileges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
)

from tablecare.operators.joins import fan_out_join, lookup_join
from tablecare.operators.reports import with_labels
from tablecare.operators.rewrites import is_true
from tablecare.operators.windows import Preceding, RunningCount, over_groups
from tablecare.security.rights import (
    PUBLIC_GRANTEE,
    PRIVILEGES,
    GRANT_KEY,
    get_active_grants,
    extract_membership_changes,
    extract_grant_changes,
)
from tablecare.session import run_concurrently
from tablecare.sources.working import materialize

_ACCESS_KEY = ("db_name", "user_name", "table_name", "privilege")
_GRANT_PATH_COLUMNS = ("grantee", "needs_role")
_MEMBERSHIP_KEY = ("db_name", "user_name", "grantee")


def extract_requests(statements: DataFrame) -> DataFrame:
    """Return the statements that read or write data, with their ``table_name`` and required ``privilege``."""
    requests = statements.filter(col("command").isin(*PRIVILEGES))
    return requests.select(
        "statement_id",
        "db_name",
        "user_name",
        col("object_name").alias("table_name"),
        col("command").alias("privilege"),
    )


def authorize_requests(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mark each request ``allowed`` if its user, one of their roles, or PUBLIC had the required privilege at the time.

    Requests are first deduplicated by access key. A *grant path* for a key is active over the log intervals in which
    both its role membership and its grant are active. The interval boundaries are unioned with the requests, one row
    each, and a request is allowed if more intervals have opened than closed before it. The log is scanned twice.
    """
    requests, membership_changes, grant_changes = _split_log(statements, catalog)
    boundaries = materialize(
        _find_interval_boundaries(
            _find_grant_paths(requests, membership_changes, grant_changes),
            membership_changes,
            grant_changes,
        )
    )
    counts = {
        "opened": RunningCount(col("opens")),
        "closed": RunningCount(~col("opens")),
    }
    events = requests.unionByName(boundaries, allowMissingColumns=True)
    with_counts = over_groups(
        events,
        _ACCESS_KEY,
        ["statement_id", *_GRANT_PATH_COLUMNS],
        counts,
        distinct=True,
        skewed_like=requests,
    )
    decisions = with_counts.filter(isnull("opens")).withColumn(
        "allowed", col("opened") > col("closed")
    )
    return decisions.select(
        "statement_id",
        "db_name",
        "user_name",
        col("privilege").alias("command"),
        col("table_name").alias("object_name"),
        "allowed",
    )


def count_denials(decisions: DataFrame) -> DataFrame:
    """Count denied requests per database and user, omitting users with no denials."""
    return (
        decisions.filter(~col("allowed"))
        .groupBy("db_name", "user_name")
        .agg(count("*").alias("denied_requests"))
    )


def find_unused_grants(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return active grants that match no request from the grantee or any of its past or present members."""
    requests, membership_changes, grant_changes = _split_log(statements, catalog)
    used_grants = (
        _find_grant_paths(requests, membership_changes, grant_changes)
        .select(*GRANT_KEY)
        .distinct()
    )
    return get_active_grants(grant_changes).join(
        used_grants, list(GRANT_KEY), "left_anti"
    )


def _split_log(
    statements: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the statement log into requests, membership changes and grant changes."""

    def extract_changes() -> tuple[DataFrame, DataFrame]:
        columns = (
            "statement_id",
            "logged_at",
            "db_name",
            "command",
            "object_name",
            "privilege",
            "grantee",
        )
        dcl_statements = materialize(
            statements.filter(isnotnull("grantee")).select(*columns).distinct()
        )
        membership_changes = extract_membership_changes(
            dcl_statements
        ).withColumnsRenamed({"member": "user_name", "role_name": "grantee"})
        return membership_changes, materialize(
            extract_grant_changes(dcl_statements, catalog)
        )

    requests, changes = run_concurrently(
        statements.sparkSession,
        lambda: materialize(extract_requests(statements)),
        extract_changes,
    )
    return requests, *changes


def _find_grant_paths(
    requests: DataFrame, membership_changes: DataFrame, grant_changes: DataFrame
) -> DataFrame:
    """Find the grantees that could ever authorize each access key, flagging role-based paths with ``needs_role``.

    Candidate roles are those the user ever belonged to that were also ever granted the privilege. The join starts from
    the smaller set, so neither a user with many roles nor a privilege granted to many roles causes a row explosion.
    """
    memberships = (
        membership_changes.filter("granted").select(*_MEMBERSHIP_KEY).distinct()
    )
    grants = grant_changes.filter("granted").select(*GRANT_KEY).distinct()
    user_key = ("db_name", "user_name")
    privilege_key = ("db_name", "table_name", "privilege")

    access_keys = requests.select(*_ACCESS_KEY).dropna().distinct()
    access_keys = lookup_join(
        access_keys,
        grants.groupBy(*privilege_key).agg(count("*").alias("grantees")),
        privilege_key,
        "inner",
    )
    access_keys = materialize(
        lookup_join(
            access_keys,
            memberships.groupBy(*user_key).agg(count("*").alias("roles")),
            user_key,
        )
    )
    user_roles = fan_out_join(
        access_keys.filter(col("roles") <= col("grantees")), memberships, user_key
    )
    privilege_grantees = fan_out_join(
        access_keys.filter(col("roles") > col("grantees")), grants, privilege_key
    )

    direct_grantees = access_keys.withColumn(
        "grantee", explode(array_distinct(array("user_name", lit(PUBLIC_GRANTEE))))
    )
    candidates = with_labels(user_roles, needs_role=True).unionByName(
        with_labels(direct_grantees, needs_role=False)
    )
    membership_paths = with_labels(
        lookup_join(
            privilege_grantees,
            memberships,
            _MEMBERSHIP_KEY,
            "left_semi",
            skewed_like=access_keys,
        ),
        needs_role=True,
    )
    paths = lookup_join(
        candidates, grants, GRANT_KEY, "left_semi", skewed_like=access_keys
    ).unionByName(membership_paths)
    return materialize(paths.select(*_ACCESS_KEY, *_GRANT_PATH_COLUMNS))


def _find_interval_boundaries(
    paths: DataFrame, membership_changes: DataFrame, grant_changes: DataFrame
) -> DataFrame:
    """Find the statements that activate (``opens``) or deactivate each grant path, in one pass over its changes."""
    role_events = fan_out_join(
        paths.filter("needs_role"),
        membership_changes.withColumnRenamed("granted", "role"),
        _MEMBERSHIP_KEY,
    )
    grant_events = fan_out_join(
        paths, grant_changes.withColumnRenamed("granted", "right"), GRANT_KEY
    )
    events = materialize(
        role_events.unionByName(grant_events, allowMissingColumns=True)
    )
    previous_state = {
        f"had_{column}": Preceding(col(column)) for column in ("role", "right")
    }
    history = over_groups(
        events, [*_ACCESS_KEY, *_GRANT_PATH_COLUMNS], ["statement_id"], previous_state
    )

    def is_path_active(has_role: Column, has_grant: Column) -> Column:
        return is_true(has_grant & (has_role | ~col("needs_role")))

    was_active = is_path_active(col("had_role"), col("had_right"))
    is_active = is_path_active(
        coalesce("role", "had_role"), coalesce("right", "had_right")
    )
    return history.filter(is_active != was_active).select(
        *_ACCESS_KEY, *_GRANT_PATH_COLUMNS, "statement_id", is_active.alias("opens")
    )
