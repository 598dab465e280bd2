import json
import re
import time
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tablecare.functions.images import (
    field_to_string,
    parse_image,
    row_hashes,
    row_image,
)
from tablecare.functions.money import net_amount, round_money
from tablecare.functions.sizes import bytes_to_mb, integer_divide, pretty_size
from tablecare.functions.stamps import AuditStamp, timestamp_ntz_literal, utc_now
from tablecare.functions.text import (
    ascii_lower,
    contains_email,
    parse_amount,
    parse_integer,
    recode,
)
from tablecare.sources.working import inline_rows


def evaluate_column_function(spark, column_fn, data_type, values):
    df = inline_rows(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, data_type, expected):
    assert evaluate_column_function(spark, column_fn, data_type, expected) == expected


def test_round_money_rounds_half_away_from_zero(spark):
    schema = "unit_price DECIMAL(12,2), quantity INT, discount DECIMAL(4,2)"
    lines_df = inline_rows(
        spark,
        [(Decimal("0.25"), quantity, Decimal("0.50")) for quantity in (1, -1, None)],
        schema,
    )
    amounts = [
        amount for (amount,) in lines_df.select(round_money(net_amount())).collect()
    ]
    assert amounts == [Decimal("0.13"), Decimal("-0.13"), None]


def test_pretty_size_changes_unit_at_10240(spark):
    expected = {
        None: None,
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        -10752: "-11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        21 * 2**39 - 1: "10 TB",
        21 * 2**39: "11 TB",
        2**63 - 1: "8192 PB",
    }
    assert_maps(spark, pretty_size, "BIGINT", expected)


def test_bytes_to_mb_avoids_double_rounding(spark):
    expected = {
        131072: Decimal("0.13"),
        131071: Decimal("0.12"),
        -131072: Decimal("-0.13"),
        None: None,
    }
    assert_maps(spark, bytes_to_mb, "BIGINT", expected)


def test_integer_divide_truncates_toward_zero(spark):
    assert_maps(
        spark, lambda value: integer_divide(value, lit(10)), "BIGINT", {19: 1, -19: -1}
    )


def test_parse_integer_accepts_only_plain_integers(spark):
    valid = {" +007 ": 7, "-9223372036854775808": -(2**63), "0" * 5000 + "1": 1}
    # The SQL injection string is synthetic test data.
    invalid = [
        "",
        "-",
        "5.0",
        "1e3",
        "7\n",
        "\t7",
        "٤٢",
        "9223372036854775808",
        "1 OR 1=1",
        None,
    ]
    assert_maps(spark, parse_integer, "STRING", {**valid, **dict.fromkeys(invalid)})


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {
        " 12 ": "12.00",
        "-0.005": "-0.01",
        "0.004" + "9" * 80: "0.00",
        "999999999.995": "1000000000.00",
    }
    invalid = ["", "12,50", "1e4", "+1", ".5", "5.", "1234567890", "5\n", None]
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    assert_maps(spark, parse_amount, "STRING", {**expected, **dict.fromkeys(invalid)})


def test_recode_replaces_only_exact_matches(spark):
    expected = {"USA": "US", "usa": "usa", "USA ": "USA ", None: None}
    assert_maps(spark, lambda value: recode(value, {"USA": "US"}), "STRING", expected)
    assert_maps(spark, lambda value: recode(value, {}), "STRING", {"USA": "USA"})


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert_maps(spark, ascii_lower, "STRING", {"AbZ İK": "abz İK"})


@given(texts=st.lists(st.text("aZ9._-@ \né", max_size=12), min_size=100, max_size=200))
def test_contains_email_matches_reference_regex(spark, texts):
    reference_regex = re.compile(r"[A-Za-z0-9._-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}")
    texts = [*texts, *(f"{text}.aZ" for text in texts)]
    assert_maps(
        spark,
        contains_email,
        "STRING",
        {text: bool(reference_regex.search(text)) for text in texts},
    )


def test_contains_email_avoids_excessive_backtracking_on_long_input(spark):
    start_time = time.monotonic()
    long_text = "@ " + "a" * 1_000_000
    assert_maps(
        spark,
        contains_email,
        "STRING",
        {long_text: False, f"{long_text} x@example.org": True},
    )
    assert time.monotonic() - start_time < 30


def test_row_image_round_trips(spark):
    schema = "id BIGINT, note STRING, amount DECIMAL(12,2), at TIMESTAMP_NTZ"
    df = inline_rows(
        spark,
        [(2**62 + 1, None, Decimal("0.50"), datetime(2025, 1, 9, 8, 5, 0, 1))],
        schema,
    )
    images_df = df.select(row_image(df.columns).alias("image"))
    assert json.loads(images_df.first().image) == {
        "id": 2**62 + 1,
        "note": None,
        "amount": 0.5,
        "at": "2025-01-09T08:05:00.000001",
    }
    assert images_df.select(parse_image("image", df.schema)).first()[0] == df.first()


def test_parse_image_rejects_malformed_json(spark):
    # The malformed JSON is synthetic test data.
    malformed_df = inline_rows(spark, [('{"id": 1, "no',)], "image STRING")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        malformed_df.select(parse_image("image", spark.range(1).schema)).collect()


def test_timestamps_are_formatted_with_microsecond_precision(spark):
    df = inline_rows(
        spark,
        [(datetime(2025, 1, 9, 8, 5, 0, micros),) for micros in (0, 120000)],
        "at TIMESTAMP_NTZ",
    )
    formatted = [
        text for (text,) in df.select(field_to_string(df.schema["at"])).collect()
    ]
    assert formatted == ["2025-01-09 08:05:00.000000", "2025-01-09 08:05:00.120000"]


def test_row_hashes_distinguish_null_positions_and_column_boundaries(spark):
    values = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    df = inline_rows(spark, values, "first STRING, second STRING")
    assert df.select(row_hashes(df.columns)).distinct().count() == len(values)


def test_audit_stamp_captures_timestamp_once_and_defaults_to_current_user(spark):
    start_time = utc_now()
    stamped_df = spark.range(1).withColumns(AuditStamp().columns())
    first_result = stamped_df.first()
    second_result = stamped_df.first()
    assert first_result == second_result
    assert start_time <= first_result.changed_at <= utc_now()
    assert first_result.actor == spark.sql("SELECT current_user()").first()[0]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_datetime = datetime(2025, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(timestamp_ntz_literal(aware_datetime)).first()[
        0
    ] == datetime(2025, 1, 1)
