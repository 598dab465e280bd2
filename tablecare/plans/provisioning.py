"""Role provisioning job: list current grants and plan the changes needed to match the role policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecare.errors import ConfigurationError
from tablecare.operators.comparison import require_same_rows
from tablecare.operators.joins import lookup_join
from tablecare.security.provisioning import (
    DEFAULT_ROLE_POLICY,
    RolePolicy,
    apply_plan,
    get_desired_grants,
    plan_changes,
)
from tablecare.security.rights import get_active_grants, extract_grant_changes
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import materialize


def run_role_provisioning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: Sequence[str] | None = None,
    design: RolePolicy = DEFAULT_ROLE_POLICY,
) -> DataFrame:
    """Write the current grants of ``roles`` (default: all in ``design``) and a plan to reconcile them with the policy.

    The plan keeps, grants or revokes each privilege, and covers only databases with a catalog snapshot. It replaces
    the previous plan only after validating that applying it produces exactly the desired grants.
    """
    roles = list(design if roles is None else roles)
    if unknown_roles := [role for role in roles if role not in design]:
        raise ConfigurationError(
            f"the design says nothing of {', '.join(unknown_roles)}"
        )
    statements, catalog = InputFolder(spark, data_dir).read(
        "statement_log", "catalog_columns"
    )
    output = OutputFolder(spark, output_dir)
    role_statements = statements.filter(col("grantee").isin(*roles))

    grants, desired_grants, databases = run_concurrently(
        spark,
        lambda: output["role_grants"].replace(
            get_active_grants(extract_grant_changes(role_statements, catalog))
        ),
        lambda: materialize(
            get_desired_grants(catalog, {role: design[role] for role in roles})
        ),
        lambda: materialize(catalog.select("db_name").distinct()),
    )
    current_grants = lookup_join(grants, databases, ["db_name"], "left_semi")

    def validate_plan(plan: DataFrame) -> None:
        require_same_rows(
            desired_grants,
            apply_plan(current_grants, plan.withColumnRenamed("role_name", "grantee")),
        )

    plan = plan_changes(current_grants, desired_grants).withColumnRenamed(
        "grantee", "role_name"
    )
    return output["role_plan"].replace(plan, check=validate_plan)
