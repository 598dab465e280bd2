"""Security job: detect exposed data, resolve privileges, encrypt emails, and test lookups and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tablecare.audit import mutations
from tablecare.operators.reports import with_labels, metrics, union_all
from tablecare.security import encryption, exposure, rights
from tablecare.security.lookups import find_customer
from tablecare.session import run_concurrently
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import materialize

INPUTS = ("shop_customers", "catalog_columns", "statement_log")
OUTPUTS = (
    "protected_columns",
    "readable_emails",
    "grants",
    "effective_privileges",
    "customers",
    "audit_log",
)


def run_security(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: encryption.Secret | None = None,
) -> DataFrame:
    """Write exposure reports, privileges and customers with encrypted emails. Each run drops the previous outputs.

    The audit trail is then tested on the stored customers: a test account is inserted, and all test accounts
    are renamed and deleted. The secret never appears in outputs or logs.
    """
    secret = encryption.resolve_secret(secret, output_dir)
    inputs = InputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    customers, catalog, statements = inputs.read(*INPUTS)
    for name in OUTPUTS:
        output[name].drop()

    plaintext_counts = union_all(
        with_labels(exposure.count_plaintext_emails(inputs[name]), table_name=name)
        for name in INPUTS
    )
    customer_metrics, *_ = run_concurrently(
        spark,
        lambda: _protect_customers(customers, secret, output),
        lambda: _write_privileges(statements, catalog, output),
        lambda: output["protected_columns"].replace(
            exposure.protected_columns(catalog)
        ),
        lambda: output["readable_emails"].replace(plaintext_counts),
    )

    role_grants = statements.filter(
        (col("command") == "GRANT") & col("grantee").like("%_role")
    )
    return union_all(
        [
            metrics(output["protected_columns"].read(), protected_columns=count("*")),
            metrics(role_grants, roles=count_distinct("db_name", "grantee")),
            customer_metrics,
            metrics(output["audit_log"].read(), audit_entries=count("*")),
            metrics(output["customers"].read(), customers_after=count("*")),
        ]
    )


def _write_privileges(
    statements: DataFrame, catalog: DataFrame, output: OutputFolder
) -> None:
    grants = output["grants"].replace(
        rights.get_active_grants(rights.extract_grant_changes(statements, catalog))
    )
    memberships = rights.get_active_grants(
        rights.extract_membership_changes(statements)
    )
    output["effective_privileges"].replace(
        rights.compute_effective_privileges(grants, memberships)
    )


def _protect_customers(
    customers: DataFrame, secret: encryption.Secret, output: OutputFolder
) -> DataFrame:
    """Write customers with encrypted emails, run the audit trail test, and return metrics captured before the test."""
    encrypted_df = output["customers"].replace(
        encryption.encrypt_column(customers, "email", secret),
        check=lambda written_df: encryption.require_round_trip(
            written_df, "email", secret
        ),
    )
    lookups = [
        metrics(find_customer(encrypted_df, key), **{f"lookup_{key}": count("*")})
        for key in (1, 0)
    ]
    metrics_df = materialize(
        union_all(
            [
                metrics(encrypted_df, encrypted_customers=count("email_encrypted")),
                *lookups,
            ]
        )
    )
    test_mutations = [
        mutations.add_test_account(encrypted_df),
        mutations.Update(mutations.is_test_account(), {"first_name": lit("Updated")}),
        mutations.Delete(mutations.is_test_account()),
    ]
    mutations.commit_with_audit(
        encrypted_df,
        test_mutations,
        output["customers"],
        output["audit_log"],
        "audit-test",
    )
    return metrics_df
