import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tablecare.etl import cleaning, matching, quality, queries, sql
from tablecare.etl.repairs import convert_to_ledger
from tablecare.etl.spend_models import fit_tier_thresholds
from tablecare.operators.joins import fits_broadcast
from tablecare.session import TASK_ROWS_SETTING, settings
from tablecare.sources.inputs import InputFolder
from tablecare.sources.working import inline_rows, materialize
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measure_peak_task_memory,
    get_query_plan,
    run_sql,
    write_tables,
)

GROSS_SPEND_SQL = f"""
SELECT customer_id, country, sum({sql.GROSS}) AS gross
FROM order_details d JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY ALL HAVING gross IS NOT NULL
"""


def test_customer_segments_count_lines_and_use_gross_spend(spark, tmp_path, output):
    lines = [
        (1, "100", 50, "0.10"),
        (1, "100", 50, "0.10"),
        (2, "50", 100, "0"),
        (3, "4999.99", 1, "0"),
    ]
    input_dir = write_tables(
        tmp_path,
        shop_customers=[{"customer_id": i} for i in range(1, 6)],
        shop_orders=[{"order_id": i, "customer_id": i} for i in range(1, 5)],
        order_details=[
            {
                "order_id": order_id,
                "unit_price": Decimal(price),
                "quantity": quantity,
                "discount": Decimal(discount),
            }
            for order_id, price, quantity, discount in lines
        ],
    )
    segments_df = queries.customer_segments(spark, input_dir, output.path).drop(
        "company_name", "country"
    )
    assert sorted(segments_df.collect()) == [
        (1, 2, 1, Decimal("9000.00"), "VIP"),
        (2, 1, 1, Decimal("5000.00"), "Standard"),
        (3, 1, 1, Decimal("4999.99"), "Low"),
        (4, 1, 1, None, "Low"),
        (5, 0, 0, None, "Low"),
    ]
    assert dict(output["segment_counts"].read().collect()) == {
        "VIP": 1,
        "Standard": 1,
        "Low": 3,
    }


def test_segment_distribution_prunes_notes_column(spark, sample_dir):
    assert "notes" not in get_query_plan(
        queries.segment_distribution(spark, sample_dir), "formatted"
    )


@pytest.mark.parametrize(
    ("clean", "table"),
    [
        (cleaning.clean_customers, "shop_customers"),
        (cleaning.clean_orders, "shop_orders"),
        (cleaning.clean_products, "products"),
    ],
)
def test_cleaning_is_shuffle_free_and_idempotent(spark, awkward_dir, clean, table):
    cleaned_df = clean(InputFolder(spark, awkward_dir)[table])
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert clean(cleaned_df).columns == cleaned_df.columns
    assert to_multiset(clean(cleaned_df)) == to_multiset(cleaned_df)


def test_accepted_and_quarantined_lines_reconcile_with_input(
    spark, awkward_dir, output
):
    rejected_df = queries.validate_order_lines(spark, awkward_dir, output.path).drop(
        "reason"
    )
    accepted_df = (
        output["checked_order_lines"]
        .read()
        .filter("verdict = 'accepted'")
        .drop("reason", "verdict")
    )
    assert to_multiset(accepted_df) + to_multiset(rejected_df) == to_multiset(
        InputFolder(spark, awkward_dir)["order_details"]
    )


def test_update_where_is_idempotent(spark, awkward_dir, output):
    first_run_df, second_run_df = (
        materialize(queries.update_where(spark, awkward_dir, output.path))
        for _ in range(2)
    )
    assert not first_run_df.filter("updated").isEmpty()
    assert second_run_df.filter("updated").isEmpty()
    assert to_multiset(second_run_df.drop("updated")) == to_multiset(
        first_run_df.drop("updated")
    )


def test_delete_where_records_deleted_count_and_is_idempotent(
    spark, awkward_dir, output
):
    initial_count = InputFolder(spark, awkward_dir)["order_details"].count()
    remaining_count = queries.delete_where(spark, awkward_dir, output.path).count()
    assert output["order_details"].last_write().facts() == {
        "deleted_rows": initial_count - remaining_count
    }
    queries.delete_where(spark, awkward_dir, output.path)
    assert output["order_details"].last_write().facts() == {"deleted_rows": 0}


def test_stored_payments_are_converted_to_ledger_schema_in_place(
    spark, tmp_path, output
):
    payment = {
        "payment_id": 1,
        "customer_id": -7,
        "amount": Decimal("0.50"),
        "payment_date": datetime(2024, 1, 2, 23),
    }
    output["payments"].replace(
        InputFolder(spark, write_tables(tmp_path, payments=[payment]))["payments"]
    )
    convert_to_ledger(output["payments"])
    assert output["payments"].read().collect() == [
        (1, "-7", Decimal("0.50"), date(2024, 1, 2), None)
    ]


def test_appending_payment_batches_is_idempotent(spark, awkward_dir, output):
    queries.append_log_rows(spark, awkward_dir, output.path)
    assert_matches_sql(
        queries.append_log_rows(spark, awkward_dir, output.path),
        awkward_dir,
        sql.PAYMENT_LOG,
    )


def test_incremental_monthly_refresh_matches_full_load(spark, sample_dir, output):
    for cutoff_date in (date(2023, 6, 15), date(2023, 6, 15), date(2024, 3, 1)):
        changes_df = queries.segments_monthly_refresh(
            spark, sample_dir, output.path, cutoff_date
        )
        assert max(
            row.month_start for row in changes_df.collect()
        ) < cutoff_date.replace(day=1)
    changes_df = queries.segments_monthly_refresh(spark, sample_dir, output.path)
    assert_matches_sql(changes_df, sample_dir, sql.MONTHLY_TIER_CHANGES)

    latest_tiers_sql = f"SELECT customer_id, arg_max(new_segment, month_start) AS segment FROM ({sql.MONTHLY_TIER_CHANGES})"
    stored_df = (
        output["customer_tiers"]
        .read()
        .filter("segment <> 'Low'")
        .select("customer_id", "segment")
    )
    assert_matches_sql(
        stored_df, sample_dir, f"{latest_tiers_sql} GROUP BY 1 HAVING segment <> 'Low'"
    )


def test_recode_countries_applies_mapping_and_preserves_existing_table(
    spark, awkward_dir, output
):
    first_run_df = queries.recode_countries(
        spark, awkward_dir, output.path, {"Germany": "DE"}
    )
    assert {"DE", "USA"} <= {row.country_code for row in first_run_df.collect()}
    assert to_multiset(
        queries.recode_countries(spark, awkward_dir, output.path)
    ) == to_multiset(first_run_df)


def test_crm_merge_is_idempotent(spark, awkward_dir, output):
    first_run_df, second_run_df = (
        materialize(queries.crm_merge_customers(spark, awkward_dir, output.path))
        for _ in range(2)
    )
    assert to_multiset(second_run_df.drop("outcome")) == to_multiset(
        first_run_df.drop("outcome")
    )
    assert {row.outcome for row in second_run_df.collect()} == {"unchanged"}
    assert "notes" in output["merged_customers"].read().columns
    null_key_sql = "SELECT DISTINCT * FROM crm_customers WHERE customer_id IS NULL"
    assert_matches_sql(output["crm_without_customer"].read(), awkward_dir, null_key_sql)


def test_crm_load_quarantines_raw_invalid_records_and_deduplicates(
    spark, tmp_path, output
):
    # All records, including the malformed ones, are synthetic test data.
    header = "record_id,customer_id,company_name,country_code,region,credit_limit,exported_at\n"
    valid_csv = '1,10,"Jam, ""Best""",US,"", 12.345 ,2024-12-01T23:00:00\n'
    invalid_csv = '2,,Tea,GB,,5,2024-12-01T23:00:00\n3,11,Oats,,,"12,50",2024-12-01T23:00:00\n4,eleven,Rye\nno id at all\n'
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "monday.csv").write_text(
        header + valid_csv + valid_csv + invalid_csv
    )
    first_run_rows = queries.load_crm_delivery(
        spark, str(delivery_dir), output.path
    ).collect()
    assert {row.record_id: row.outcome for row in first_run_rows} == {
        1: "loaded",
        2: "no_customer_id",
        3: "bad_credit_limit",
        4: "malformed",
        None: "malformed",
    }
    assert output["crm_records"].read().first()[2:6] == (
        'Jam, "Best"',
        "US",
        "",
        Decimal("12.35"),
    )
    quarantined = {
        row.record_id: row for row in output["crm_quarantine"].read().collect()
    }
    assert quarantined[3].credit_limit == "12,50"
    assert quarantined[4].malformed_record.strip() == "4,eleven,Rye"

    (delivery_dir / "tuesday.csv").write_text(
        header + valid_csv + "5,12,Figs,,,,2024-12-02T23:00:00\n"
    )
    new_rows = to_multiset(
        queries.load_crm_delivery(spark, str(delivery_dir), output.path)
    ) - to_multiset(first_run_rows)
    assert [row[0] for row in new_rows.elements()] == [5]


def test_spend_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    spends_by_country = defaultdict(list)
    for _, country, gross in run_sql(any_dir, GROSS_SPEND_SQL)[1]:
        spends_by_country[
            {"USA": "United States", "UK": "United Kingdom"}.get(country, country)
        ].append(gross)

    estimates = queries.approx_spend_quantiles(spark, any_dir).collect()
    assert to_multiset([row[:2] for row in estimates]) == to_multiset(
        [(name, p) for name in spends_by_country for p in (25, 50, 75, 90, 99)]
    )
    for country, percentile, customer_count, estimate in estimates:
        ranks = [
            rank
            for rank, gross in enumerate(sorted(spends_by_country[country]), start=1)
            if gross == estimate
        ]
        assert customer_count == len(spends_by_country[country])
        assert (
            min(abs(rank - customer_count * percentile / 100) for rank in ranks)
            <= 0.005 * customer_count + 1
        )


def within_tier_sum_of_squares(*tiers):
    return sum(
        np.var(np.log(np.array(tier, dtype=float))) * len(tier) for tier in tiers
    )


def min_within_tier_sum_of_squares(spends):
    log_spends = np.log(np.array(sorted(spends), dtype=float))
    prefix_sums = np.concatenate([[0], log_spends.cumsum()])
    n = len(log_spends)
    split1, split2 = np.array(list(combinations(range(1, n), 2))).T
    explained = prefix_sums[split1] ** 2 / split1 + (
        prefix_sums[split2] - prefix_sums[split1]
    ) ** 2 / (split2 - split1)
    return (log_spends**2).sum() - (
        explained + (prefix_sums[-1] - prefix_sums[split2]) ** 2 / (n - split2)
    ).max()


def test_learned_tiers_are_ordered_and_near_optimal(spark, any_dir, output):
    rows = queries.learn_spend_tiers(spark, any_dir, output.path).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [row[::2] for row in run_sql(any_dir, GROSS_SPEND_SQL)[1] if row[2] > 0]
    )
    if rows:
        low, standard, vip = (
            [r.gross_spend for r in rows if r.segment == tier]
            for tier in ("Low", "Standard", "VIP")
        )
        assert max(low) < min(standard) <= max(standard) < min(vip)
        assert output["learned_tiers"].read().first() == (min(standard), min(vip))
        assert within_tier_sum_of_squares(
            low, standard, vip
        ) <= 1.001 * min_within_tier_sum_of_squares(low + standard + vip)


@pytest.mark.parametrize(
    ("spends", "thresholds"),
    [
        (["5", "5"], (None, None)),
        (["5", "5", "6"], ("6", None)),
        (["0.01", f"{10**20}.01", f"{10**20}.02"], (f"{10**20}.01", f"{10**20}.02")),
    ],
)
def test_low_cardinality_spends_get_one_tier_per_value(spark, spends, thresholds):
    tiers = fit_tier_thresholds(
        inline_rows(
            spark, [(Decimal(spend),) for spend in spends], "gross_spend DECIMAL(38,2)"
        )
    )
    assert (tiers.standard_from, tiers.vip_from) == tuple(
        amount and Decimal(amount) for amount in thresholds
    )


def test_tier_thresholds_split_tight_clusters(spark):
    rng = random.Random(2)
    spends = [
        Decimal(centre + rng.randrange(centre // 1000))
        for centre in (10**6, 10**15)
        for _ in range(600)
    ]
    tiers = fit_tier_thresholds(
        inline_rows(spark, zip(spends), "gross_spend DECIMAL(38,2)")
    )
    bounds = (0, tiers.standard_from, tiers.vip_from, math.inf)
    spends_by_tier = [
        [spend for spend in spends if low <= spend < high]
        for low, high in zip(bounds, bounds[1:])
    ]
    assert within_tier_sum_of_squares(
        *spends_by_tier
    ) <= 1.01 * min_within_tier_sum_of_squares(spends)


def compute_region_accuracies(spark, input_dir, output):
    """Return the test-set accuracy of the model and of a baseline that predicts each store's most frequent region."""
    customers = {
        row.customer_id: row
        for row in InputFolder(spark, input_dir)["shop_customers"].collect()
    }
    predictions = queries.impute_regions(spark, input_dir, output.path).collect()
    store_region_counts = defaultdict(Counter)
    for customer in (
        customers[row.customer_id] for row in predictions if row.subset == "train"
    ):
        store_region_counts[customer.store_id][customer.region] += 1

    assert sorted(row.customer_id for row in predictions) == sorted(customers)
    assert {row.predicted_region for row in predictions} <= {
        region for counts in store_region_counts.values() for region in counts
    }
    rules = {
        (customers[key].store_id, customers[key].country, region)
        for key, _, region in predictions
    }
    assert len(rules) == len({rule[:2] for rule in rules})

    test_predictions = [
        (customers[key], region)
        for key, subset, region in predictions
        if subset == "test"
    ]
    mode_by_store = {
        store: min(counts, key=lambda region: (-counts[region], region))
        for store, counts in store_region_counts.items()
    }
    return (
        np.mean([customer.region == region for customer, region in test_predictions]),
        np.mean(
            [
                customer.region == mode_by_store.get(customer.store_id)
                for customer, _ in test_predictions
            ]
        ),
    )


def test_region_model_outperforms_store_baseline(spark, large_dir, output):
    accuracy, baseline_accuracy = compute_region_accuracies(spark, large_dir, output)
    assert accuracy > baseline_accuracy
    assert output["region_model_accuracy"].read().first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize("countries", [3, 40, 150, 600])
def test_region_model_is_robust_to_uninformative_country_feature(
    spark, tmp_path, output, countries
):
    rng = random.Random(countries)
    customers = [
        {
            "customer_id": i,
            "store_id": i % 7,
            "country": str(rng.randrange(countries)),
            "region": str(i % 7 + rng.choice([0, 0, 0, 1, 1, 2])),
        }
        for i in range(10_000)
    ]
    accuracy, baseline_accuracy = compute_region_accuracies(
        spark, write_tables(tmp_path, shop_customers=customers), output
    )
    assert accuracy >= baseline_accuracy - 0.01


def test_regions_are_predicted_for_null_and_unseen_inputs(
    spark, as_if_large, awkward_dir, output
):
    compute_region_accuracies(spark, awkward_dir, output)


def test_predicted_region_is_null_without_training_rows(spark, tmp_path):
    regions = {1: None, 2: "  UnKnown ", 3: " ", -5: "North"}
    customers = [
        {"customer_id": customer_id, "region": region}
        for customer_id, region in regions.items()
    ]
    input_dir = write_tables(tmp_path, shop_customers=customers)
    expected = [
        (1, "missing", None),
        (2, "missing", None),
        (3, "missing", None),
        (-5, "test", None),
    ]
    assert to_multiset(queries.impute_regions(spark, input_dir)) == to_multiset(
        expected
    )


def test_fuzzy_name_matching_avoids_broadcast_join_on_gap_key(
    spark, tmp_path, monkeypatch
):
    # The company names are synthetic test data.
    shop_names = ["Alder Foods", "Birch Deli", "Birch Dell"]
    crm_names = [" ALDER  food", "Birch Del", "Cedar", None]
    input_dir = write_tables(
        tmp_path,
        shop_customers=[
            {"customer_id": i, "company_name": name}
            for i, name in enumerate(shop_names)
        ],
        crm_customers=[
            {"record_id": i, "company_name": name} for i, name in enumerate(crm_names)
        ],
    )
    plans = []
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    unmatched = [(record_id, "unmatched", None, None, 0) for record_id in (2, 3)]
    expected = [(0, "matched", 0, 1, 1), (1, "ambiguous", None, 1, 2), *unmatched]
    assert to_multiset(queries.crm_match_customers(spark, input_dir)) == to_multiset(
        expected
    )
    assert (
        "SortMergeJoin [gap" in plans[-1] and "BroadcastHashJoin [gap" not in plans[-1]
    )


@pytest.fixture
def many_lines_dir(spark, as_if_large, tmp_path):
    """Write enough single-line orders for four tasks per core at 100 rows per task.

    Some lines reference a missing order or product.
    """
    line_count = 400 * max(8, spark.sparkContext.defaultParallelism)
    amounts = {
        "unit_price": Decimal("99.50"),
        "quantity": 2,
        "discount": Decimal("0.10"),
    }
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        yield write_tables(
            tmp_path / "input",
            shop_customers=[{"customer_id": i, "country": "UK"} for i in range(80)],
            shop_orders=[
                {"order_id": i, "customer_id": i % 90} for i in range(5, line_count)
            ],
            order_details=[
                {"order_id": i, "product_id": i, **amounts} for i in range(line_count)
            ],
            products=[
                {"product_id": i, "category_name": str(i % 7)}
                for i in range(line_count - 5)
            ],
        )


def test_revenue_join_partitions_scale_with_line_count(spark, many_lines_dir):
    revenue_df = queries.revenue_by_segment(spark, many_lines_dir)
    num_partitions = InputFolder(spark, many_lines_dir)["order_details"].count() // 100
    assert (
        get_query_plan(revenue_df).count(f", {num_partitions}), REPARTITION_BY_NUM")
        == 4
    )
    assert_matches_sql(revenue_df, many_lines_dir, sql.REVENUE_BY_SEGMENT)


def test_order_line_validation_bounds_partition_size(spark, many_lines_dir, output):
    tables = InputFolder(spark, many_lines_dir).read(
        "order_details", "shop_orders", "products"
    )
    checked_df = quality.check_order_lines(*tables).selectExpr(
        "spark_partition_id() AS task", "reason"
    )
    assert max(Counter(line.task for line in checked_df.collect()).values()) < 200
    rejected_df = queries.validate_order_lines(spark, many_lines_dir, output.path)
    assert_matches_sql(rejected_df, many_lines_dir, sql.REJECTED_ORDER_LINES)
    assert to_multiset(
        output["checked_order_lines"].read().select(*tables[0].columns)
    ) == to_multiset(tables[0])


def write_lines_and_orders(spark, input_dir, line_count, order_count):
    """Write order lines and orders as one Parquet file each and return the input directory.

    Some lines reference a missing order or product, or have zero quantity.
    """
    write_tables(
        input_dir, shop_orders=[], products=[{"product_id": i} for i in range(1, 500)]
    )
    empty_orders_df = InputFolder(spark, str(input_dir))["shop_orders"]
    orders_df = empty_orders_df.unionByName(
        spark.range(1, order_count + 1).toDF("order_id"), allowMissingColumns=True
    )
    orders_df.coalesce(1).write.parquet(
        f"{input_dir}/shop_orders.parquet", mode="append"
    )
    lines_df = spark.range(line_count, numPartitions=1).selectExpr(
        "id % 701 AS order_id",
        "id % 499 AS product_id",
        "CAST(99.5 AS DECIMAL(12,2)) AS unit_price",
        "int(id % 907) AS quantity",
        "CAST(0.1 AS DECIMAL(4,2)) AS discount",
    )
    lines_df.write.parquet(f"{input_dir}/order_details.parquet")
    return str(input_dir)


def test_orders_over_row_limit_are_not_broadcast_despite_small_file_size(
    spark, tmp_path
):
    input_dir = write_lines_and_orders(
        spark, tmp_path, line_count=2_000, order_count=1_500_000
    )
    lines_df, orders_df, products_df = InputFolder(spark, input_dir).read(
        "order_details", "shop_orders", "products"
    )
    plan = get_query_plan(quality.check_order_lines(lines_df, orders_df, products_df))
    assert fits_broadcast(orders_df)
    assert "SortMergeJoin [order_id" in plan and "BroadcastHashJoin [product_id" in plan
    assert_matches_sql(
        queries.validate_order_lines(spark, input_dir),
        input_dir,
        sql.REJECTED_ORDER_LINES,
    )


def test_peak_task_memory_does_not_grow_with_order_line_count(
    spark, tmp_path_factory, output
):
    def measure_validation_memory(line_count):
        input_dir = write_lines_and_orders(
            spark, tmp_path_factory.mktemp("input"), line_count, order_count=1_000
        )
        validate = partial(queries.validate_order_lines, spark, input_dir, output.path)
        peak_memory = measure_peak_task_memory(
            spark, tmp_path_factory.mktemp("events"), validate
        )
        assert output["checked_order_lines"].read().count() == line_count
        return peak_memory

    assert measure_validation_memory(400_000) <= measure_validation_memory(2_000)
