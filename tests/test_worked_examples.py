"""Small test cases with hand-computed expected results. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablecare.backup import queries as backup
from tablecare.errors import ConfigurationError
from tablecare.etl import queries as etl
from tablecare.plans.provisioning import run_role_provisioning
from tablecare.security import queries as security
from tablecare.security.provisioning import Entitlement
from tablecare.tuning import queries as tuning
from tablecare.versioning import queries as versioning
from tests.support import to_multiset, write_tables

GIB = 2**30


def january_datetime(day):
    return datetime(2025, 1, day)


def runs(*rows):
    fields = ("db_name", "kind", "status", "finished_at", "size_bytes", "base_run_id")
    return [
        {"run_id": run_id, **dict(zip(fields, row))}
        for run_id, row in enumerate(rows, start=1)
    ]


def columns(db_name, taken_at, table, schema="public", **types):
    common = {
        "db_name": db_name,
        "taken_at": taken_at,
        "table_schema": schema,
        "table_name": table,
    }
    return [
        {**common, "column_name": name, "ordinal_position": 1, "data_type": dtype}
        for name, dtype in types.items()
    ]


@pytest.fixture(scope="module")
def rights_dir(spark, tmp_path_factory):
    log_rows = [
        ("postgres", "GRANT", "*", "SELECT", "reader_role"),
        ("postgres", "GRANT", "payment", "DELETE", "reader_role"),
        ("postgres", "GRANT ROLE", "reader_role", None, "ann"),
        ("postgres", "GRANT", "payment", "UPDATE", "bob"),
        ("postgres", "GRANT", "film", "INSERT", "PUBLIC"),
        ("ann", "SELECT", "film"),
        ("bob", "SELECT", "film"),
        ("bob", "SELECT", "payment"),
        ("bob", "INSERT", "film"),
    ]
    fields = ("user_name", "command", "object_name", "privilege", "grantee")
    common = {"db_name": "main", "logged_at": january_datetime(2)}
    statements = [
        {**common, "statement_id": i, **dict(zip(fields, row))}
        for i, row in enumerate(log_rows)
    ]
    catalog = columns("main", january_datetime(1), "film", id="int") + columns(
        "main", january_datetime(1), "payment", id="int"
    )
    return write_tables(
        tmp_path_factory.mktemp("rights"),
        statement_log=statements * 2,
        catalog_columns=catalog,
    )


def test_backup_reports_with_three_successes_and_one_failure(spark, tmp_path):
    backup_runs = runs(
        ("main", "FULL", "SUCCEEDED", january_datetime(1), 10 * GIB),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(2), GIB),
        ("main", "DIFFERENTIAL", "SUCCEEDED", january_datetime(3), 2 * GIB),
        ("main", "FULL", "FAILED", january_datetime(4), 0),
    )
    input_dir = write_tables(tmp_path, backup_runs=backup_runs + backup_runs[3:])
    outcomes = [("FULL", 2, 1, 1), ("INCREMENTAL", 1, 1, 0), ("DIFFERENTIAL", 1, 1, 0)]
    assert to_multiset(backup.backup_outcomes(spark, input_dir)) == to_multiset(
        outcomes
    )
    assert backup.backup_alerts(spark, input_dir).collect() == [
        (4, "main", "WARNING: FULL backup failed!", january_datetime(4))
    ]
    assert to_multiset(
        backup.restore_plan(spark, input_dir).select("step", "run_id")
    ) == to_multiset([(1, 1), (2, 3)])
    assert backup.database_sizes(spark, input_dir).collect() == [
        ("main", january_datetime(1), 10 * GIB, "10 GB")
    ]


def test_detects_missed_daily_and_weekly_backups(spark, tmp_path):
    backup_runs = runs(
        ("main", "FULL", "SUCCEEDED", january_datetime(6)),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(7)),
        ("main", "FULL", "FAILED", january_datetime(13)),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(27)),
        ("new", "FULL", "CANCELLED", january_datetime(26)),
    )
    input_dir = write_tables(tmp_path, backup_runs=backup_runs)
    gaps = [
        ("main", date(2025, 1, 8), date(2025, 1, 26), 19, 1),
        ("new", date(2025, 1, 26), date(2025, 1, 27), 2, 0),
    ]
    missed_weeks = [
        ("main", date(2025, 1, 13), 1),
        ("main", date(2025, 1, 20), 0),
        ("new", date(2025, 1, 20), 0),
    ]
    assert to_multiset(backup.missed_backups(spark, input_dir)) == to_multiset(gaps)
    assert to_multiset(backup.missed_full_backups(spark, input_dir)) == to_multiset(
        missed_weeks
    )
    assert to_multiset(
        backup.restore_plan(spark, input_dir).select("step", "run_id")
    ) == to_multiset([(1, 1), (2, 2), (3, 4)])


def test_retention_keeps_dependencies_of_recent_backups(spark, tmp_path):
    backup_runs = runs(
        ("main", "FULL", "SUCCEEDED", january_datetime(1), 0, None),
        ("main", "FULL", "SUCCEEDED", january_datetime(2), 0, 1),
        ("main", "INCREMENTAL", "FAILED", january_datetime(3), 0, 2),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(4), 0, 3),
        ("main", "FULL", "SUCCEEDED", january_datetime(5), 0, None),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(6), 0, 5),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(20), 0, 4),
        ("main", "INCREMENTAL", "SUCCEEDED", january_datetime(27), 0, 8),
        ("other", "INCREMENTAL", "SUCCEEDED", january_datetime(7), 0, 6),
    )
    retention_df = backup.backup_retention(
        spark, write_tables(tmp_path, backup_runs=backup_runs), days=7
    )
    old_run_reasons = {
        1: "expired",
        2: "needed",
        4: "needed",
        5: "last_full",
        6: "expired",
    }
    assert dict(
        retention_df.select("run_id", "reason").collect()
    ) == old_run_reasons | dict.fromkeys((7, 8, 9), "recent")


def test_schema_drift_rollback_plan_and_upgrade_inventory(spark, tmp_path):
    baseline_time = datetime(2024, 12, 30)
    catalog = [
        *columns("a", baseline_time, "film", id="int", title="text", year="int"),
        *columns("a", baseline_time, "actor", id="int"),
        *columns(
            "a", january_datetime(6), "film", id="bigint", title="text", trial="text"
        ),
        *columns("a", january_datetime(6), "poster", id="int"),
        *columns("a", january_datetime(6), "film", schema="archive", id="int"),
        *columns("b", january_datetime(6), "film", id="int", title="text", year="int"),
        *columns("c", january_datetime(5), "film", id="int", title="text", year="int"),
    ]
    input_dir = write_tables(tmp_path, catalog_columns=catalog)
    assert versioning.schema_drift(spark, input_dir).collect() == [
        ("a", "film", "b", 1, 1, 1)
    ]
    assert to_multiset(
        versioning.schema_rollback_plan(spark, input_dir)
    ) == to_multiset(
        [
            ("a", "actor", "id", "CREATE TABLE", "int"),
            ("a", "film", "id", "ALTER TYPE", "int"),
            ("a", "film", "trial", "DROP COLUMN", None),
            ("a", "film", "year", "ADD COLUMN", "int"),
            ("a", "poster", None, "DROP TABLE", None),
        ]
    )
    counts = [
        ("a", "public", 2, 4),
        ("a", "archive", 1, 1),
        ("b", "public", 1, 3),
        ("c", "public", 1, 3),
    ]
    assert to_multiset(
        versioning.upgrade_inventory(spark, input_dir).drop("taken_at")
    ) == to_multiset(counts)


def test_unused_grants_role_inventory_and_busiest_tables(spark, rights_dir):
    unused = [
        ("reader_role", "payment", "SELECT"),
        ("reader_role", "payment", "DELETE"),
        ("bob", "payment", "UPDATE"),
    ]
    assert to_multiset(
        security.unused_grants(spark, rights_dir).drop("db_name")
    ) == to_multiset(unused)
    roles = [("reader_role", False, 1, 0), ("ann", True, 0, 1), ("bob", True, 0, 0)]
    assert to_multiset(
        security.role_inventory(spark, rights_dir).drop("db_name")
    ) == to_multiset(roles)
    assert to_multiset(tuning.busiest_tables(spark, rights_dir)) == to_multiset(
        [("film", 2, 1, 1, 1), ("payment", 1, 0, 1, 2)]
    )


def test_grant_report_filters_by_grantee_and_table(spark, rights_dir):
    def get_grants(**filters):
        return to_multiset(
            security.grant_report(spark, rights_dir, **filters).drop("db_name")
        )

    assert get_grants(grantees=["bob", "PUBLIC"]) == to_multiset(
        [("bob", "payment", "UPDATE")]
    )
    assert get_grants(grantees=["PUBLIC"], tables=[]) == to_multiset(
        [("PUBLIC", "film", "INSERT")]
    )
    assert get_grants(tables=["film"]) == to_multiset(
        [("reader_role", "film", "SELECT")]
    )


def test_role_provisioning_plans_keep_grant_and_revoke_actions(
    spark, rights_dir, output
):
    roles = {
        "reader_role": [Entitlement(["SELECT", "INSERT"], ["film", "absent"])],
        "bob": [Entitlement(["DELETE"])],
    }
    plan_df = run_role_provisioning(
        spark, rights_dir, output.path, ["reader_role"], roles
    ).drop("db_name", "role_name")
    revoked = [("payment", "SELECT", "REVOKE"), ("payment", "DELETE", "REVOKE")]
    assert to_multiset(plan_df) == to_multiset(
        [("film", "SELECT", "KEEP"), ("film", "INSERT", "GRANT"), *revoked]
    )
    assert output["role_grants"].read().count() == 3
    with pytest.raises(ConfigurationError):
        run_role_provisioning(spark, rights_dir, output.path, ["mistyped"], roles)


def test_revenue_by_tier_country_and_category(spark, tmp_path):
    order_lines = [
        (1, 1, "100", 60, "0.50"),
        (1, 2, "100", 40, "0"),
        (2, 1, "0.01", 1, "0.50"),
        (3, 1, "3", 1, "0"),
    ]
    input_dir = write_tables(
        tmp_path,
        shop_customers=[
            {"customer_id": i, "country": "UK" if i > 1 else "USA"}
            for i in (1, 2, 3, 4)
        ],
        shop_orders=[{"order_id": i, "customer_id": i} for i in (1, 2, 3)],
        products=[{"product_id": 1, "category_name": "Tea"}, {"product_id": 2}],
        order_details=[
            {
                "order_id": order,
                "product_id": product,
                "unit_price": Decimal(price),
                "quantity": qty,
                "discount": Decimal(discount),
            }
            for order, product, price, qty, discount in order_lines
        ],
    )
    revenue = [
        ("VIP", "United States", "Tea", 1, 1, 3000),
        ("Low", "United Kingdom", "Tea", 2, 2, Decimal("3.01")),
    ]
    assert to_multiset(etl.revenue_by_segment(spark, input_dir)) == to_multiset(revenue)
    assert dict(etl.segment_distribution(spark, input_dir).collect()) == {
        "VIP": 1,
        "Low": 3,
    }


def test_fuzzy_name_match_tolerates_case_whitespace_and_one_edit(
    spark, as_if_large, tmp_path
):
    long_name = "".join(map(str, range(400)))
    company_names = ["Café Nord", "Acme", "ACME", "Acmes", long_name, "x", " ", None]
    expected = {
        "  café   NORD ": ("matched", 0, 0, 1),
        "CafÉ Nord": ("matched", 0, 1, 1),
        "Café Nord😀": ("matched", 0, 1, 1),
        "Café Nrod": ("unmatched", None, None, 0),
        "acme": ("ambiguous", None, 0, 2),
        "acmex": ("ambiguous", None, 1, 3),
        "y": ("matched", 5, 1, 1),
        "": ("unmatched", None, None, 0),
        long_name[:500] + "ab" + long_name[502:]: ("unmatched", None, None, 0),
    }
    for i in (0, 17, 18, len(long_name) - 1):
        variants = (
            long_name[:i] + long_name[i + 1 :],
            f"{long_name[:i]}😀{long_name[i:]}",
            f"{long_name[:i]}z{long_name[i + 1 :]}",
        )
        expected |= dict.fromkeys(variants, ("matched", 4, 1, 1))
    crm_records = [
        {"record_id": i, "customer_id": 99, "company_name": name}
        for i, name in enumerate(expected)
    ]
    input_dir = write_tables(
        tmp_path,
        shop_customers=[
            {"customer_id": i, "company_name": name}
            for i, name in enumerate(company_names)
        ],
        crm_customers=[
            *crm_records,
            *crm_records,
            {"record_id": -1, "customer_id": 1, "company_name": "Acme"},
        ],
    )
    assert [
        row[1:] for row in sorted(etl.crm_match_customers(spark, input_dir).collect())
    ] == list(expected.values())
