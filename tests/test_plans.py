"""End-to-end job tests: output tables, idempotent reruns and recovery from failures."""

from pathlib import Path

import pytest

from tablecare.audit import sql as audit_sql
from tablecare.backup import sql as backup_sql
from tablecare.cli import JOBS, STEPS, main
from tablecare.errors import SchemaError
from tablecare.etl import sql as etl_sql
from tablecare.plans import sql
from tablecare.plans.audit import run_audit
from tablecare.plans.backup_reporting import run_backup_reporting
from tablecare.plans.etl import run_etl
from tablecare.plans.maintenance import run_comparison
from tablecare.plans.security import run_security
from tablecare.plans.tuning import run_tuning
from tablecare.plans.versioning import run_schema_versioning
from tablecare.security import sql as security_sql
from tablecare.security.encryption import Secret, decrypt_column, require_round_trip
from tablecare.sources.inputs import MUTABLE_TABLES
from tablecare.sources.stored import OutputFolder
from tablecare.versioning import sql as versioning_sql
from tests.support import SimulatedJobFailure, assert_matches_sql, write_tables


def run_security_with_a_secret(spark, data_dir, output_dir):
    return run_security(spark, data_dir, output_dir, Secret.generate())


# Reference SQL for each job's report and output tables. A failure is injected while the first table is written.
EXPECTED_SQL_BY_PLAN = {
    run_etl: (
        sql.ETL_REPORT,
        {
            "product_sales": etl_sql.PRODUCT_SALES,
            "clean_customers": etl_sql.CLEAN_CUSTOMERS,
            "clean_orders": etl_sql.CLEAN_ORDERS,
            "clean_products": etl_sql.CLEAN_PRODUCTS,
            "status_counts": etl_sql.STATUS_DISTRIBUTION,
            "customer_segments": etl_sql.CUSTOMER_SEGMENTS,
            "segment_counts": etl_sql.SEGMENT_DISTRIBUTION,
            "standardized_customers": etl_sql.STANDARDIZED_CUSTOMERS,
            "country_pairs": etl_sql.COUNTRY_PAIRS,
        },
    ),
    run_tuning: (
        sql.TUNING_REPORT,
        {
            "rentals_by_customer": "FROM rentals",
            "payments_by_customer": "FROM payments",
        },
    ),
    run_security_with_a_secret: (
        sql.SECURITY_REPORT,
        {
            "effective_privileges": security_sql.EFFECTIVE_PRIVILEGES,
            "protected_columns": security_sql.PROTECTED_COLUMNS,
        },
    ),
    run_audit: (
        sql.AUDIT_REPORT,
        {
            "audit_log": audit_sql.AUDIT_ENTRIES,
            **{name: audit_sql.table_after_feed_sql(name) for name in MUTABLE_TABLES},
        },
    ),
    run_schema_versioning: (
        sql.SCHEMA_VERSIONING_REPORT,
        {
            "schema_inventory": versioning_sql.SCHEMA_INVENTORY,
            "schema_change_log": versioning_sql.SCHEMA_CHANGE_LOG,
        },
    ),
    run_backup_reporting: (
        sql.BACKUP_REPORT,
        {
            "backup_alerts": backup_sql.BACKUP_ALERTS,
            "backup_log": backup_sql.BACKUP_LOG,
            "backup_outcomes": backup_sql.BACKUP_OUTCOMES,
        },
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_PLAN)
def test_job_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, output, stop_once, job
):
    report_sql, sql_by_table = EXPECTED_SQL_BY_PLAN[job]
    stop_once(f"/{next(iter(sql_by_table))}/")
    with pytest.raises(SimulatedJobFailure):
        job(spark, awkward_dir, output.path)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, output.path), awkward_dir, report_sql
        )
    for name, expected_sql in sql_by_table.items():
        assert_matches_sql(output[name].read(), awkward_dir, expected_sql)
        assert_matches_sql(
            spark.read.parquet(f"{output.path}/{name}"), awkward_dir, expected_sql
        )


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_PLAN)
def test_job_writes_nothing_when_input_validation_fails(spark, tmp_path, output, job):
    with pytest.raises(SchemaError):
        job(spark, write_tables(tmp_path / "input", shop_customers=[]), output.path)
    assert not Path(output.path).exists()


def test_etl_skips_completed_tables_unless_refresh_is_set(
    spark, empty_dir, awkward_dir, output
):
    run_etl(spark, empty_dir, output.path)
    run_etl(spark, awkward_dir, output.path)
    assert output["customer_segments"].last_write().number == 1
    assert output["customer_segments"].read().isEmpty()
    assert_matches_sql(
        run_etl(spark, awkward_dir, output.path, refresh=True),
        awkward_dir,
        sql.ETL_REPORT,
    )


def test_cli_backs_up_and_restores_tables(spark, sample_dir, awkward_dir, tmp_path):
    backup_dir = str(tmp_path / "backups")
    backups = {"sunday": ("FULL", sample_dir), "monday": ("INCREMENTAL", awkward_dir)}
    for name, (kind, data_dir) in backups.items():
        assert (
            main(
                [
                    "backup",
                    "--input",
                    data_dir,
                    "--output",
                    backup_dir,
                    "--name",
                    name,
                    "--kind",
                    kind,
                ]
            )
            == 0
        )
    for name, (_, data_dir) in backups.items():
        assert (
            main(
                [
                    "restore",
                    "--input",
                    backup_dir,
                    "--output",
                    str(tmp_path / name),
                    "--name",
                    name,
                ]
            )
            == 0
        )
        for table in MUTABLE_TABLES:
            assert_matches_sql(
                OutputFolder(spark, str(tmp_path / name))[table].read(),
                data_dir,
                f"FROM {table}",
            )


def test_backup_verifies_only_against_its_source_tables(
    spark, awkward_dir, empty_dir, output
):
    assert (
        main(
            [
                "backup",
                "--input",
                awkward_dir,
                "--output",
                output.path,
                "--name",
                "sunday",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "verify",
                "--input",
                awkward_dir,
                "--backups",
                output.path,
                "--name",
                "sunday",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "verify",
                "--input",
                empty_dir,
                "--backups",
                output.path,
                "--name",
                "sunday",
            ]
        )
        == 1
    )


def test_cli_rolls_back_audited_tables(spark, awkward_dir, tmp_path, output):
    audit_dir = str(tmp_path / "audited")
    assert main(["audit", "--input", awkward_dir, "--output", audit_dir]) == 0
    assert (
        main(
            [
                "roll-back",
                "--input",
                audit_dir,
                "--output",
                output.path,
                "--since",
                "2000-01-01",
            ]
        )
        == 0
    )
    for table in MUTABLE_TABLES:
        assert_matches_sql(output[table].read(), awkward_dir, f"FROM {table}")


def test_comparison_with_empty_snapshot_reports_all_rows_as_inserts(
    spark, awkward_dir, empty_dir, output
):
    count_queries = [
        f"SELECT '{name}' AS table_name, 'INSERT' AS op, count(*) AS row_count FROM {name}"
        for name in MUTABLE_TABLES
    ]
    report_df = run_comparison(spark, awkward_dir, output.path, earlier_dir=empty_dir)
    assert_matches_sql(report_df, awkward_dir, " UNION ALL ".join(count_queries))


def test_cli_rotates_email_encryption_secret(spark, awkward_dir, tmp_path, output):
    # These passphrases are dummy test values.
    old_file = tmp_path / "old"
    new_file = tmp_path / "new"
    old_file.write_text("nine green teapots")
    new_file.write_text("ten blue saucers")
    table = output["encrypted_customers"]
    assert (
        main(
            [
                "encrypt_emails",
                "--input",
                awkward_dir,
                "--output",
                output.path,
                "--passphrase-file",
                str(old_file),
            ]
        )
        == 0
    )
    rotate_args = [
        "rotate-secret",
        "--input",
        table.path,
        "--passphrase-files",
        str(old_file),
        str(new_file),
    ]
    assert main([*rotate_args, "--plain"]) == 0
    require_round_trip(
        table.read(), "email", Secret.from_passphrase(new_file.read_text())
    )

    assert main(rotate_args) == 0
    assert "email" not in table.read().columns
    decrypted_df = decrypt_column(
        table.read(), "email", Secret.from_passphrase(new_file.read_text())
    )
    emails_df = decrypted_df.select("customer_id", "email")
    assert_matches_sql(
        emails_df, awkward_dir, "SELECT customer_id, email FROM shop_customers"
    )


def test_job_writes_full_report(spark, large_dir, output):
    assert (
        main(["schema-versioning", "--input", large_dir, "--output", output.path]) == 0
    )
    report_df = spark.read.parquet(f"{output.path}/schema_versioning_report")
    assert_matches_sql(report_df, large_dir, sql.SCHEMA_VERSIONING_REPORT)


def test_cli_exits_nonzero_when_backup_fails(spark, awkward_dir, output, capsys):
    missing_base_args = ["--name", "monday", "--kind", "INCREMENTAL"]
    assert (
        main(
            [
                "backup",
                "--input",
                awkward_dir,
                "--output",
                output.path,
                *missing_base_args,
            ]
        )
        == 1
    )
    assert "not every table was backed up" in capsys.readouterr().err


def test_cli_reads_passphrase_from_file_without_printing_it(
    spark, awkward_dir, tmp_path, output, capsys
):
    # This passphrase is a dummy test value.
    passphrase = "nine green teapots"
    file = tmp_path / "passphrase"
    file.write_text(f"{passphrase}\n")
    assert (
        main(
            [
                "security",
                "--input",
                awkward_dir,
                "--output",
                output.path,
                "--passphrase-file",
                str(file),
            ]
        )
        == 0
    )
    assert passphrase not in "".join(capsys.readouterr())
    require_round_trip(
        output["customers"].read(), "email", Secret.from_passphrase(passphrase)
    )


def test_single_step_writes_table_named_after_step(spark, awkward_dir, output):
    assert (
        main(["missed_backups", "--input", awkward_dir, "--output", output.path]) == 0
    )
    assert_matches_sql(
        output["missed_backups"].read(), awkward_dir, backup_sql.MISSED_BACKUPS
    )


def test_step_prints_rows_only_when_result_is_not_saved(
    spark, awkward_dir, output, capsys
):
    assert main(["clean_customers", "--input", awkward_dir]) == 0
    assert "@example" in capsys.readouterr().out
    assert (
        main(
            [
                "clean_customers",
                "--input",
                awkward_dir,
                "--result",
                output["result"].path,
            ]
        )
        == 0
    )
    assert "@example" not in capsys.readouterr().out
    assert_matches_sql(output["result"].read(), awkward_dir, etl_sql.CLEAN_CUSTOMERS)


def test_help_and_readme_list_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*JOBS, *STEPS} <= set(capsys.readouterr().out.split())
    assert {*JOBS, *STEPS} <= set(
        (Path(__file__).parent.parent / "README.md").read_text().split("`")
    )
