"""Test that results are unchanged when lost shuffle output forces stage recomputation, as after executor loss."""

import pytest

from tablecare.audit.queries import audit_log
from tablecare.etl.queries import management_chain, order_line_amounts
from tablecare.tuning.queries import sorted_orders
from tests.support import assert_matches_sql
from tests.test_queries_against_sql import REFERENCE_SQL


@pytest.mark.parametrize(
    "query", [order_line_amounts, sorted_orders, audit_log, management_chain]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, as_if_large, sample_dir, losing_shuffle_output, query
):
    assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])
