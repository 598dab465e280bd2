"""Derive privileges and role memberships from a log of GRANT and REVOKE statements.

Users, roles and grants are scoped to a database. Statements are applied in ``statement_id`` order.
This module does not enforce access control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from tablecare.operators.graphs import shortest_paths
from tablecare.operators.joins import as_of_join, fan_out_join, materialize_if_large
from tablecare.sources.working import materialize
from tablecare.versioning.snapshots import SNAPSHOT_KEY, in_public_schema

PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")
PUBLIC_GRANTEE = "PUBLIC"

# Tables that contain personal data, and grantees that exist in every database by default.
SENSITIVE_TABLES = ("customer", "payment", "rental")
BUILT_IN_GRANTEES = ("postgres", PUBLIC_GRANTEE)

GRANT_KEY = ("db_name", "grantee", "table_name", "privilege")


def extract_grant_changes(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per privilege granted or revoked, with the grant key, ``statement_id`` and ``granted``.

    'ALL' expands to the four privileges. '*' expands to the public tables in the database's latest catalog
    snapshot as of the statement, so it does not cover tables created later.
    """
    is_valid = (
        isnotnull("grantee")
        & isnotnull("object_name")
        & col("privilege").isin("ALL", *PRIVILEGES)
    )
    changes = statements.filter(
        col("command").isin("GRANT", "REVOKE") & is_valid
    ).select(
        "db_name",
        "grantee",
        col("object_name").alias("table_name"),
        "privilege",
        "statement_id",
        (col("command") == "GRANT").alias("granted"),
        "logged_at",
    )
    changes = materialize_if_large(changes)
    is_wildcard = col("table_name") == "*"
    per_table = changes.filter(~is_wildcard).unionByName(
        _expand_wildcards(changes.filter(is_wildcard), catalog)
    )
    privileges = when(col("privilege") == "ALL", lit(list(PRIVILEGES))).otherwise(
        array("privilege")
    )
    return per_table.withColumn("privilege", explode(privileges)).drop("logged_at")


def _expand_wildcards(wildcards: DataFrame, catalog: DataFrame) -> DataFrame:
    # A snapshot with no public tables still supersedes the previous one, so keep a row with a null table name.
    public_table = when(in_public_schema(), col("table_name")).alias("table_name")
    snapshot_tables = materialize(
        catalog.select("db_name", "taken_at", public_table).distinct()
    )
    snapshots = snapshot_tables.select(
        "db_name", "taken_at", col("taken_at").alias("logged_at")
    ).distinct()
    with_snapshot = as_of_join(
        wildcards.drop("table_name"), snapshots, ["db_name"], "logged_at", "taken_at"
    )
    return fan_out_join(
        with_snapshot, snapshot_tables.filter(isnotnull("table_name")), SNAPSHOT_KEY
    ).drop("taken_at")


def extract_membership_changes(statements: DataFrame) -> DataFrame:
    """Return role grants and revokes as ``db_name``, ``member``, ``role_name``, ``statement_id`` and ``granted``."""
    is_valid = isnotnull("grantee") & isnotnull("object_name")
    return statements.filter(
        col("command").isin("GRANT ROLE", "REVOKE ROLE") & is_valid
    ).select(
        "db_name",
        col("grantee").alias("member"),
        col("object_name").alias("role_name"),
        "statement_id",
        (col("command") == "GRANT ROLE").alias("granted"),
    )


def get_active_grants(changes: DataFrame) -> DataFrame:
    """Return the privileges or memberships whose latest change was a grant."""
    key_columns = changes.drop("statement_id", "granted").columns
    latest = changes.groupBy(*key_columns).agg(
        max_by("granted", "statement_id").alias("granted")
    )
    return latest.filter("granted").select(*key_columns)


def report_grants(
    grants: DataFrame,
    tables: Sequence[str] = SENSITIVE_TABLES,
    grantees: Sequence[str] | None = None,
) -> DataFrame:
    """Filter grants by ``tables`` (all if empty) and ``grantees`` (all except the built-in ones if None)."""
    grantee_filter = (
        ~col("grantee").isin(*BUILT_IN_GRANTEES)
        if grantees is None
        else col("grantee").isin(*grantees)
    )
    return grants.filter(
        grantee_filter & col("table_name").isin(*tables) if tables else grantee_filter
    )


def compute_effective_privileges(
    grants: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each principal's privileges, with a ``direct`` flag and a count of its direct roles that provide each."""
    principal_roles = memberships.withColumnsRenamed(
        {"member": "holder", "role_name": "grantee"}
    )
    inherited = fan_out_join(
        principal_roles, grants, ["db_name", "grantee"]
    ).withColumn("direct", lit(False))
    direct = grants.withColumns({"holder": col("grantee"), "direct": lit(True)})
    privileges = direct.unionByName(inherited).groupBy(
        "db_name", "holder", "table_name", "privilege"
    )
    return privileges.agg(
        bool_or("direct").alias("direct"), count_if(~col("direct")).alias("via_roles")
    )


def list_principals(statements: DataFrame) -> DataFrame:
    """List each database's users and roles, excluding the built-in ones.

    ``logs_in`` indicates whether the principal ever issued a statement. ``members`` and ``roles`` count the active
    memberships in which it is the role and the member, respectively.
    """
    references = statements.select(
        "db_name",
        col("user_name").alias("sender"),
        when(col("command").isin("GRANT", "GRANT ROLE"), col("grantee")).alias(
            "grantee"
        ),
        when(col("command") == "GRANT ROLE", col("object_name")).alias("given_role"),
    ).unpivot("db_name", None, "part", "name")
    members_and_roles = get_active_grants(
        extract_membership_changes(statements)
    ).unpivot("db_name", ["member", "role_name"], "part", "name")
    principals = references.unionByName(members_and_roles).filter(
        ~col("name").isin(*BUILT_IN_GRANTEES)
    )
    return principals.groupBy("db_name", "name").agg(
        bool_or(col("part") == "sender").alias("logs_in"),
        count_if(col("part") == "role_name").alias("members"),
        count_if(col("part") == "member").alias("roles"),
    )


def compute_role_closure(memberships: DataFrame) -> DataFrame:
    """Compute the transitive closure of role memberships, with the shortest path length in ``hops``."""
    edge_columns = {"db_name": "graph", "member": "source", "role_name": "target"}
    paths = shortest_paths(memberships.withColumnsRenamed(edge_columns))
    return paths.withColumnsRenamed(
        {edge_column: name for name, edge_column in edge_columns.items()}
    )
