"""Security tests. All passphrases, email addresses and SQL injection payloads are synthetic test data."""

import base64
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tablecare.errors import ConfigurationError, VerificationError
from tablecare.operators.windows import over_groups
from tablecare.security import access, encryption, queries
from tablecare.security.encryption import Secret
from tablecare.security.lookups import CustomerSearch, find_customer
from tablecare.security.rights import PRIVILEGES
from tablecare.sources.inputs import InputFolder
from tablecare.sources.working import inline_rows, materialize
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_query_plan,
    run_sql,
    write_tables,
)

OLD_SECRET = Secret.generate()
NEW_SECRET = Secret.generate()


@pytest.fixture
def emails(spark):
    return inline_rows(
        spark,
        enumerate(["ann@example.org", "ann@example.org", "", None]),
        "id INT, email STRING",
    )


def contains_secret(text, secret):
    encoded_keys = (
        secret.key.hex(),
        base64.b64encode(secret.key).decode(),
        repr(secret.key),
    )
    return any(encoded_key.lower() in text.lower() for encoded_key in encoded_keys)


def test_stored_ciphertexts_are_unique_and_round_trip(spark, any_dir):
    result_df = queries.encrypt_emails(spark, any_dir)
    expected_sql = (
        "SELECT customer_id, email, email AS decrypted_email FROM shop_customers"
    )
    assert_matches_sql(result_df.drop("email_encrypted"), any_dir, expected_sql)
    rows = result_df.collect()
    assert all((row.email is None) == (row.email_encrypted is None) for row in rows)
    assert not any(
        row.email.encode() in row.email_encrypted for row in rows if row.email
    )
    ciphertexts = [bytes(row.email_encrypted) for row in rows if row.email is not None]
    assert len(set(ciphertexts)) == len(ciphertexts)


def test_dropped_plaintext_column_is_recoverable_with_passphrase(
    spark, awkward_dir, output
):
    queries.encrypt_emails(
        spark,
        awkward_dir,
        output.path,
        Secret.from_passphrase("made up"),
        keep_plain=False,
    )
    stored_df = output["encrypted_customers"].read()
    assert "email" not in stored_df.columns
    decrypted_df = encryption.decrypt_column(
        stored_df, "email", Secret.from_passphrase("made up")
    )
    customers_df = InputFolder(spark, awkward_dir)["shop_customers"]
    assert to_multiset(decrypted_df.select(*customers_df.columns)) == to_multiset(
        customers_df
    )


def test_writing_encrypted_output_requires_explicit_secret(spark, awkward_dir, output):
    with pytest.raises(ConfigurationError):
        queries.encrypt_emails(spark, awkward_dir, output.path)


def test_wrong_secret_is_detected_and_secrets_are_not_leaked(emails, output):
    encrypted_df = encryption.encrypt_column(emails, "email", OLD_SECRET)
    stored_df = output["emails"].replace(encrypted_df)
    outcomes_df = encryption.try_decrypt(stored_df, "email", NEW_SECRET).select(
        "email", "outcome"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [(None, "wrong_secret")] * 3 + [(None, "no_value")]
    )
    with pytest.raises(VerificationError):
        encryption.require_round_trip(stored_df, "email", NEW_SECRET)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR") as exc_info:
        encryption.decrypt_column(stored_df, "email", NEW_SECRET).collect()
    assert not contains_secret(str(exc_info.value), NEW_SECRET)
    assert not contains_secret(
        repr(OLD_SECRET)
        + get_query_plan(encrypted_df, "extended")
        + get_query_plan(encrypted_df, "formatted"),
        OLD_SECRET,
    )


def test_rotation_reencrypts_only_stale_values_and_is_idempotent(emails, output):
    def encrypt_with_version(secret, version):
        encrypted_df = encryption.encrypt_column(
            emails, "email", secret, keep_plain=False
        )
        return encrypted_df.withColumn("secret_version", lit(version))

    table = output["emails"]
    secrets = {1: OLD_SECRET, 2: NEW_SECRET}
    original_df = materialize(
        table.replace(
            encrypt_with_version(OLD_SECRET, 1).union(
                encrypt_with_version(NEW_SECRET, 2)
            )
        )
    )
    first_df, second_df = (
        materialize(encryption.rotate_secret(table, "email", secrets)) for _ in range(2)
    )
    assert "email" not in first_df.columns
    assert first_df.filter("rotated").count() == 3
    assert to_multiset(
        original_df.filter("secret_version = 2").select("email_encrypted")
    ) <= to_multiset(first_df.select("email_encrypted"))
    assert to_multiset(
        encryption.decrypt_column(first_df, "email", NEW_SECRET).select("id", "email")
    ) == to_multiset(emails.union(emails))
    assert second_df.filter("rotated").isEmpty()
    assert to_multiset(second_df.drop("rotated")) == to_multiset(
        first_df.drop("rotated")
    )


@pytest.mark.parametrize("secrets", [{2: NEW_SECRET}, {1: NEW_SECRET, 2: NEW_SECRET}])
def test_rotation_with_missing_or_wrong_old_secret_leaves_table_unchanged(
    emails, output, secrets
):
    table = output["emails"]
    encrypted_df = encryption.encrypt_column(emails, "email", OLD_SECRET)
    original_df = table.replace(encrypted_df.withColumn("secret_version", lit(1)))
    with pytest.raises(Exception, match="no secret was given|AES_CRYPTO_ERROR"):
        encryption.rotate_secret(table, "email", secrets)
    assert to_multiset(table.read()) == to_multiset(original_df)


def test_access_check_uses_privileges_as_of_request_time(spark, tmp_path, output):
    def make_acl_change(command, object_name, grantee, privilege=None):
        return {
            "command": command,
            "object_name": object_name,
            "grantee": grantee,
            "privilege": privilege,
        }, None

    def make_request(user, command, table, allowed):
        return {"command": command, "object_name": table, "user_name": user}, allowed

    events = [
        make_acl_change("GRANT", "*", "reader", "SELECT"),
        make_request("ann", "SELECT", "film", False),
        make_acl_change("GRANT ROLE", "reader", "ann"),
        make_acl_change("GRANT ROLE", "ann", "bo"),
        make_request("ann", "SELECT", "film", True),
        make_request("ann", "INSERT", "film", False),
        make_request("ann", "SELECT", "created_later", False),
        make_request("bo", "SELECT", "film", False),
        make_acl_change("REVOKE", "film", "reader", "ALL"),
        make_request("ann", "SELECT", "film", False),
        make_acl_change("GRANT", "film", "PUBLIC", "ALL"),
        make_request("bo", "DELETE", "film", True),
        make_request(None, "DELETE", "film", False),
    ]
    catalog = [
        ("film", datetime(2025, 1, 1)),
        ("film", datetime(2025, 1, 8)),
        ("created_later", datetime(2025, 1, 8)),
    ]
    data_dir = write_tables(
        tmp_path,
        statement_log=[
            {
                **statement,
                "statement_id": index,
                "db_name": "main",
                "logged_at": datetime(2025, 1, 1 + 2 * index),
            }
            for index, (statement, _) in enumerate(events)
        ],
        catalog_columns=[
            {
                "db_name": "main",
                "table_schema": "public",
                "table_name": name,
                "taken_at": ts,
            }
            for name, ts in catalog
        ],
    )
    verdicts_df = queries.check_access(spark, data_dir, output.path).select(
        "statement_id", "allowed"
    )
    expected = {
        index: allowed
        for index, (_, allowed) in enumerate(events)
        if allowed is not None
    }
    assert dict(verdicts_df.collect()) == expected
    assert to_multiset(output["denied_requests"].read()) == to_multiset(
        [("main", "ann", 4), ("main", "bo", 1), ("main", None, 1)]
    )


def compute_expected_verdicts(data_dir):
    """Compute expected access verdicts by replaying the statement log in order, tracking privileges and roles."""
    snapshots = defaultdict(dict)
    public_tables_expr = (
        "coalesce(list(DISTINCT table_name) FILTER (table_schema = 'public'), [])"
    )
    snapshots_sql = f"SELECT db_name, taken_at, {public_tables_expr} FROM catalog_columns GROUP BY ALL"
    for db, taken_at, tables in run_sql(data_dir, snapshots_sql)[1]:
        snapshots[db][taken_at] = tables

    grants = {}
    roles = defaultdict(dict)
    verdicts = {}
    log = run_sql(
        data_dir,
        "SELECT DISTINCT * EXCLUDE (argument, received_at) FROM statement_log ORDER BY 1",
    )[1]
    for (
        statement_id,
        logged_at,
        db,
        user,
        command,
        object_name,
        privilege,
        grantee,
    ) in log:
        if command in PRIVILEGES:
            principals = [
                user,
                "PUBLIC",
                *(role for role, is_member in roles[db, user].items() if is_member),
            ]
            verdicts[statement_id] = user is not None and any(
                grants.get((db, principal, object_name, command))
                for principal in principals
            )
        elif grantee is None or object_name is None:
            continue
        elif command in ("GRANT ROLE", "REVOKE ROLE"):
            roles[db, grantee][object_name] = command == "GRANT ROLE"
        elif command in ("GRANT", "REVOKE"):
            latest_snapshot_ts = max(
                (taken_at for taken_at in snapshots[db] if taken_at <= logged_at),
                default=None,
            )
            for table in (
                snapshots[db].get(latest_snapshot_ts, [])
                if object_name == "*"
                else [object_name]
            ):
                for expanded_privilege in (
                    PRIVILEGES if privilege == "ALL" else [privilege]
                ):
                    grants[db, grantee, table, expanded_privilege] = command == "GRANT"
    return verdicts


def test_access_verdicts_match_sequential_log_replay(spark, any_dir):
    verdicts_df = queries.check_access(spark, any_dir).select("statement_id", "allowed")
    assert to_multiset(verdicts_df) == to_multiset(
        list(compute_expected_verdicts(any_dir).items())
    )


def test_parameterized_lookup_prevents_sql_injection(spark, sample_dir):
    customers_df = InputFolder(spark, sample_dir)["shop_customers"]
    assert find_customer(customers_df, 1).count() == 1
    assert find_customer(customers_df, 0).count() == 0
    assert "EqualTo(customer_id,1)" in get_query_plan(
        find_customer(customers_df, 1), "formatted"
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        find_customer(customers_df, "0 OR 1=1").collect()


def test_search_requires_all_predicates_to_match(spark, tmp_path):
    base_row = {
        "company_name": "The\nMARKET",
        "first_name": "",
        "last_name": "o'Neil",
        "country": "UK",
        "region": " ",
        "store_id": 2,
        "create_date": date(2020, 1, 1),
    }
    matching = [{}, {"company_name": None, "email": "a@example\norg"}]
    non_matching = [
        *({column: None} for column in base_row),
        {"company_name": "marKet", "email": "a@example.org "},
        {"last_name": "O'"},
        {"country": "uk"},
        {"region": ""},
        {"store_id": 1},
        {"create_date": date(2019, 12, 31)},
    ]
    customers = [
        {**base_row, **overrides, "customer_id": index}
        for index, overrides in enumerate(matching + non_matching)
    ]
    data_dir = write_tables(tmp_path, shop_customers=customers)
    assert sorted(
        row.customer_id for row in queries.customer_search(spark, data_dir).collect()
    ) == [0, 1]
    assert queries.customer_search(
        spark, data_dir, CustomerSearch(countries=["') OR ('1'='1"])
    ).isEmpty()


def test_search_pattern_treats_backslash_as_literal(spark, tmp_path):
    base_row = {
        "first_name": "",
        "last_name": "",
        "country": "UK",
        "region": "N",
        "store_id": 2,
    }
    base_row["create_date"] = date(2024, 1, 1)
    names = ["a\\b", "ab", "a\\\\b", "a%"]
    customers = [
        {**base_row, "customer_id": index, "company_name": name}
        for index, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, shop_customers=customers)
    for pattern, expected in {"%a\\b%": [0], "a\\%": [0, 2], "%\\": []}.items():
        search = CustomerSearch(
            company_in_any_case=pattern, email=pattern, excluded_last_name=pattern
        )
        assert (
            sorted(
                row.customer_id
                for row in queries.customer_search(spark, data_dir, search).collect()
            )
            == expected
        )


def test_access_check_avoids_request_fan_out_with_many_roles(
    spark, tmp_path, monkeypatch
):
    def spy_over_groups(df, *args, **kwargs):
        window_row_counts.append(df.count())
        return over_groups(df, *args, **kwargs)

    roles = [f"role_{index}" for index in range(100)]
    log = [
        *(
            {"command": "GRANT", "privilege": "SELECT", "grantee": role}
            for role in roles
        ),
        *(
            {"command": "GRANT ROLE", "object_name": role, "grantee": "ann"}
            for role in roles
        ),
        *[{"command": "SELECT"}] * 2_000,
        *(
            {"command": "REVOKE ROLE", "object_name": role, "grantee": "ann"}
            for role in roles
        ),
        *[{"command": "SELECT"}] * 500,
    ]
    base_row = {"db_name": "main", "user_name": "ann", "object_name": "film"}
    statements = [
        {**base_row, **row, "statement_id": index} for index, row in enumerate(log)
    ]
    window_row_counts = []
    monkeypatch.setattr(access, "over_groups", spy_over_groups)
    verdicts_df = queries.check_access(
        spark, write_tables(tmp_path, statement_log=statements, catalog_columns=[])
    )
    assert to_multiset(verdicts_df.select("allowed")) == {(True,): 2_000, (False,): 500}
    assert max(window_row_counts) <= len(log)
