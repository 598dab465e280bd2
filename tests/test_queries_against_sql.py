"""Check each deterministic query against its reference SQL on typical, edge-case and empty tables."""

import pytest

from tablecare.audit import queries as audit
from tablecare.audit import sql as audit_sql
from tablecare.backup import queries as backup
from tablecare.backup import sql as backup_sql
from tablecare.etl import queries as etl
from tablecare.etl import sql as etl_sql
from tablecare.plans import sql as plans_sql
from tablecare.plans.audit import run_audit
from tablecare.plans.backup_reporting import run_backup_reporting
from tablecare.plans.etl import run_etl
from tablecare.plans.provisioning import run_role_provisioning
from tablecare.plans.security import run_security
from tablecare.plans.tuning import run_tuning
from tablecare.plans.upgrade import run_upgrade_rehearsal
from tablecare.plans.versioning import run_schema_versioning
from tablecare.security import queries as security
from tablecare.security import sql as security_sql
from tablecare.streaming import queries as streaming
from tablecare.streaming import sql as streaming_sql
from tablecare.tuning import queries as tuning
from tablecare.tuning import sql as tuning_sql
from tablecare.versioning import queries as versioning
from tablecare.versioning import sql as versioning_sql
from tests.support import assert_matches_sql, get_query_plan

REFERENCE_SQL = {
    run_etl: plans_sql.ETL_REPORT,
    run_tuning: plans_sql.TUNING_REPORT,
    run_security: plans_sql.SECURITY_REPORT,
    run_audit: plans_sql.AUDIT_REPORT,
    run_schema_versioning: plans_sql.SCHEMA_VERSIONING_REPORT,
    run_backup_reporting: plans_sql.BACKUP_REPORT,
    run_role_provisioning: security_sql.ROLE_PLAN,
    run_upgrade_rehearsal: plans_sql.UPGRADE_REHEARSAL,
    etl.quality_issues: etl_sql.QUALITY_ISSUES,
    etl.validate_order_lines: etl_sql.REJECTED_ORDER_LINES,
    etl.reference_integrity: etl_sql.REFERENCE_INTEGRITY,
    etl.key_check: etl_sql.KEY_CHECK,
    etl.management_chain: etl_sql.MANAGEMENT_CHAIN,
    etl.clean_customers: etl_sql.CLEAN_CUSTOMERS,
    etl.clean_orders: etl_sql.CLEAN_ORDERS,
    etl.clean_products: etl_sql.CLEAN_PRODUCTS,
    etl.status_distribution: etl_sql.STATUS_DISTRIBUTION,
    etl.update_where: etl_sql.ORDERS_WITH_DATES_SWAPPED,
    etl.delete_where: etl_sql.VALID_ORDER_LINES,
    etl.append_log_rows: etl_sql.PAYMENT_LOG,
    etl.customer_segments: etl_sql.CUSTOMER_SEGMENTS,
    etl.segment_distribution: etl_sql.SEGMENT_DISTRIBUTION,
    etl.segments_monthly_refresh: etl_sql.MONTHLY_TIER_CHANGES,
    etl.product_sales: etl_sql.PRODUCT_SALES,
    etl.order_line_amounts: etl_sql.ORDER_LINE_AMOUNTS,
    etl.revenue_by_segment: etl_sql.REVENUE_BY_SEGMENT,
    etl.recode_countries: etl_sql.CUSTOMERS_IN_CRM_FORMAT,
    etl.standardize_sources: etl_sql.STANDARDIZED_CUSTOMERS,
    etl.reconcile_sources: etl_sql.COUNTRY_PAIRS,
    etl.crm_merge_customers: etl_sql.MERGED_CUSTOMERS,
    etl.crm_match_customers: etl_sql.CUSTOMERS_MATCHED_BY_NAME,
    tuning.busiest_tables: tuning_sql.BUSIEST_TABLES,
    tuning.column_profile: tuning_sql.COLUMN_PROFILE,
    tuning.top_customers_by_rentals: tuning_sql.TOP_RENTERS,
    tuning.top_customers_by_spend: tuning_sql.TOP_PAYERS,
    tuning.customer_rentals: tuning_sql.CUSTOMER_RENTALS,
    tuning.customer_activity: tuning_sql.CUSTOMER_ACTIVITY,
    tuning.sorted_orders: tuning_sql.SORTED_ORDERS,
    security.find_protected_columns: security_sql.PROTECTED_COLUMNS,
    security.plaintext_exposure: security_sql.PLAINTEXT_EXPOSURE,
    security.role_inventory: security_sql.ROLE_INVENTORY,
    security.grant_report: security_sql.GRANT_REPORT,
    security.effective_privileges: security_sql.EFFECTIVE_PRIVILEGES,
    security.role_closure: security_sql.ROLE_CLOSURE,
    security.check_access: security_sql.ACCESS_VERDICTS,
    security.unused_grants: security_sql.UNUSED_GRANTS,
    security.bound_customer_lookups: security_sql.ANSWERED_LOOKUPS,
    security.customer_search: security_sql.CUSTOMER_SEARCH,
    audit.apply_change_feed: audit_sql.RENTALS_AFTER_FEED,
    audit.changes_from_feed: audit_sql.CUSTOMER_CHANGES,
    audit.customer_versions: audit_sql.CUSTOMER_VERSIONS,
    audit.row_images: audit_sql.ROW_IMAGES,
    audit.audit_log: audit_sql.AUDIT_LOG,
    audit.audit_history: audit_sql.AUDIT_HISTORY,
    audit.audit_field_changes: audit_sql.FIELD_CHANGES,
    audit.audited_mutation: audit_sql.ACCOUNT_CLEANUP,
    versioning.schema_inventory: versioning_sql.SCHEMA_INVENTORY,
    versioning.upgrade_inventory: versioning_sql.OBJECT_COUNTS,
    versioning.schema_snapshot: versioning_sql.COLUMN_COUNTS,
    versioning.schema_change_log: versioning_sql.SCHEMA_CHANGE_LOG,
    versioning.schema_rollback_plan: versioning_sql.SCHEMA_ROLLBACK_PLAN,
    versioning.schema_drift: versioning_sql.SCHEMA_DRIFT,
    versioning.column_migration: versioning_sql.MIGRATION_STEPS,
    backup.backup_log: backup_sql.BACKUP_LOG,
    backup.backup_outcomes: backup_sql.BACKUP_OUTCOMES,
    backup.backup_alerts: backup_sql.BACKUP_ALERTS,
    backup.backup_history: backup_sql.BACKUP_HISTORY,
    backup.backup_storage_report: backup_sql.STORAGE_USED,
    backup.backup_agent_versions: backup_sql.AGENT_VERSIONS,
    backup.missed_backups: backup_sql.MISSED_BACKUPS,
    backup.missed_full_backups: backup_sql.MISSED_FULL_BACKUPS,
    backup.database_sizes: backup_sql.DATABASE_SIZES,
    backup.restore_plan: backup_sql.RESTORE_PLAN,
    backup.backup_chain_check: backup_sql.BACKUP_CHAINS,
    backup.backup_retention: backup_sql.BACKUP_RETENTION,
    streaming.stream_audit_log: audit_sql.AUDIT_ENTRIES,
    streaming.stream_customer_replica: streaming_sql.CUSTOMER_REPLICA,
    streaming.stream_change_activity: streaming_sql.CHANGE_ACTIVITY,
    streaming.stream_schema_changes: streaming_sql.TABLE_CHANGES,
    streaming.stream_failure_alerts: backup_sql.BACKUP_ALERTS,
    streaming.stream_backup_outcomes: streaming_sql.OUTCOMES_PER_DATABASE,
    streaming.stream_customer_segments: streaming_sql.SEGMENTS_OF_BUYERS,
    streaming.stream_injection_alerts: streaming_sql.SUSPECT_LOOKUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, any_dir, query):
    result_df = query(spark, any_dir)
    plan = get_query_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]
    assert_matches_sql(result_df, any_dir, REFERENCE_SQL[query])
