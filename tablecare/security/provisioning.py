"""Compare role privileges with a policy and plan the grants and revokes needed to reconcile them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from tablecare.operators.reports import with_labels
from tablecare.security.rights import PRIVILEGES, GRANT_KEY
from tablecare.versioning.snapshots import (
    SNAPSHOT_KEY,
    in_public_schema,
    latest_snapshot,
)

KEEP, GRANT, REVOKE = "KEEP", "GRANT", "REVOKE"


@dataclass(frozen=True)
class Entitlement:
    """A set of ``privileges`` on the given ``tables``, or on all tables if ``tables`` is None."""

    privileges: Sequence[str]
    tables: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if not set(self.privileges) <= set(PRIVILEGES):
            raise ValueError(
                f"privileges must be among {PRIVILEGES}, unlike {self.privileges}"
            )


RolePolicy = Mapping[str, Sequence[Entitlement]]

# All company roles can read every table. Clerks can also write customer data, and leads the film catalog.
DEFAULT_ROLE_POLICY: RolePolicy = {
    "reader_role": [Entitlement(["SELECT"])],
    "clerk_role": [
        Entitlement(["SELECT"]),
        Entitlement(["INSERT", "UPDATE"], ["customer", "rental", "payment"]),
    ],
    "lead_role": [
        Entitlement(["SELECT"]),
        Entitlement(
            ["INSERT", "UPDATE", "DELETE"],
            ["film", "inventory", "film_actor", "film_category"],
        ),
    ],
}


def get_desired_grants(catalog: DataFrame, policy: RolePolicy) -> DataFrame:
    """Return the grants that the policy defines for the public tables in each database's latest snapshot."""
    snapshot = latest_snapshot(
        catalog.select(*SNAPSHOT_KEY, "table_schema", "table_name"), in_public_schema()
    )
    grant_exprs = [
        when(
            (
                lit(True)
                if entitlement.tables is None
                else col("table_name").isin(*entitlement.tables)
            ),
            struct(lit(role), lit(privilege)),
        )
        for role, entitlements in policy.items()
        for entitlement in entitlements
        for privilege in entitlement.privileges
    ]
    table_grants = array_compact(
        array(*grant_exprs).cast("array<struct<grantee: string, privilege: string>>")
    )
    tables = snapshot.select("db_name", "table_name").distinct()
    return tables.select("*", inline(array_distinct(table_grants))).select(*GRANT_KEY)


def plan_changes(current_grants: DataFrame, desired_grants: DataFrame) -> DataFrame:
    """Return every current or desired grant with its required ``action``: KEEP, GRANT or REVOKE."""
    all_grants = with_labels(current_grants, is_held=True).unionByName(
        with_labels(desired_grants, is_held=False)
    )
    action = (
        when(bool_and("is_held"), REVOKE)
        .when(bool_or("is_held"), KEEP)
        .otherwise(GRANT)
    )
    return all_grants.groupBy(*GRANT_KEY).agg(action.alias("action"))


def apply_plan(current_grants: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the grants that result from applying the plan's GRANT and REVOKE actions."""
    to_grant, to_revoke = (
        plan.filter(col("action") == action).select(*GRANT_KEY)
        for action in (GRANT, REVOKE)
    )
    return current_grants.join(to_revoke, list(GRANT_KEY), "left_anti").unionByName(
        to_grant
    )
