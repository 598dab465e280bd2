"""Security queries that each run independently on a directory of input tables.

Output tables are written to ``output_dir``, or to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecare.operators.reports import with_labels, union_all
from tablecare.security import access, encryption, exposure, lookups, rights
from tablecare.sources.inputs import InputFolder
from tablecare.sources.stored import OutputFolder
from tablecare.sources.working import materialize

# Tables with user-entered text or text that includes customer data.
FREE_TEXT_TABLES = (
    "shop_customers",
    "crm_customers",
    "change_feed",
    "statement_log",
    "backup_runs",
)


def find_protected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns whose names suggest encrypted, hashed or secret content."""
    return exposure.protected_columns(InputFolder(spark, data_dir)["catalog_columns"])


def plaintext_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values containing a plaintext email address in each string column."""
    tables = InputFolder(spark, data_dir).by_name(*FREE_TEXT_TABLES)
    return union_all(
        with_labels(exposure.count_plaintext_emails(df), table_name=name)
        for name, df in tables.items()
    )


def encrypt_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: encryption.Secret | None = None,
    keep_plain: bool = True,
) -> DataFrame:
    """Write customers with encrypted emails and return the stored ciphertexts with their decrypted values."""
    secret = encryption.resolve_secret(secret, output_dir)
    customers = InputFolder(spark, data_dir)["shop_customers"]
    encrypted = encryption.encrypt_column(
        customers, "email", secret, keep_plain=keep_plain
    )
    stored = OutputFolder(spark, output_dir)["encrypted_customers"].replace(encrypted)
    emails = stored.select(
        "customer_id", *(["email"] if keep_plain else []), "email_encrypted"
    )
    return encryption.decrypt_column(emails, "email", secret, into="decrypted_email")


def role_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each database's users and roles, whether they log in, and their memberships."""
    return rights.list_principals(InputFolder(spark, data_dir)["statement_log"])


def grant_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = rights.SENSITIVE_TABLES,
    grantees: Sequence[str] | None = None,
) -> DataFrame:
    """List active grants on the sensitive tables, with wildcards expanded and revokes applied.

    Pass ``tables`` to select other tables (empty for all), and ``grantees`` to filter by role or user.
    """
    grants = rights.get_active_grants(
        rights.extract_grant_changes(*_read_log_and_catalog(spark, data_dir))
    )
    return rights.report_grants(grants, tables, grantees)


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each principal's effective table privileges, whether granted directly or inherited from its roles."""
    statements, catalog = _read_log_and_catalog(spark, data_dir)
    grants = materialize(
        rights.get_active_grants(rights.extract_grant_changes(statements, catalog))
    )
    return rights.compute_effective_privileges(
        grants, rights.get_active_grants(rights.extract_membership_changes(statements))
    )


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every role that a user or role belongs to, directly or transitively."""
    changes = rights.extract_membership_changes(
        InputFolder(spark, data_dir)["statement_log"]
    )
    return rights.compute_role_closure(rights.get_active_grants(changes))


def check_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each request against the grants active at the time, and write the decisions and per-user denial counts."""
    output = OutputFolder(spark, output_dir)
    decisions = output["access_verdicts"].replace(
        access.authorize_requests(*_read_log_and_catalog(spark, data_dir))
    )
    output["denied_requests"].replace(access.count_denials(decisions))
    return decisions


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active grants that no request ever used, as candidates for revocation."""
    return access.find_unused_grants(*_read_log_and_catalog(spark, data_dir))


def bound_customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer lookups, parsing user input as integers to prevent SQL injection."""
    return lookups.answer_lookups(
        *InputFolder(spark, data_dir).read("statement_log", "shop_customers")
    )


def customer_search(
    spark: SparkSession, data_dir: str, search: lookups.CustomerSearch | None = None
) -> DataFrame:
    """Filter customers by parameterized values, lists and patterns."""
    matches = InputFolder(spark, data_dir)["shop_customers"].filter(
        (search or lookups.CustomerSearch()).condition()
    )
    return matches.select(
        "customer_id",
        "company_name",
        "first_name",
        "last_name",
        "email",
        "country",
        "region",
    )


def _read_log_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return InputFolder(spark, data_dir).read("statement_log", "catalog_columns")
