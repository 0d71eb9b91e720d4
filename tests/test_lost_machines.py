"""Tests that jobs which number rows or write tables return the same results after repeated shuffle file loss."""

import pytest

from orderloom.demand.queries import rejected_basket_lines
from orderloom.store.queries import customer_spend, store_apply_calls
from tests.support import assert_recovers_from_shuffle_loss, get_data_dir


@pytest.mark.parametrize(
    ("query", "every"),
    [(store_apply_calls, 2), (customer_spend, 1), (rejected_basket_lines, 1)],
)
def test_job_returns_same_result_after_shuffle_loss(spark, query, every):
    assert_recovers_from_shuffle_loss(
        spark, lambda: query(spark, get_data_dir("sf0.001")), every
    )
