"""Retraining does not collect the register or previous models to the Spark driver."""

import pytest
from sectorsift.operators.labels import attach_codes
from tests.support import assert_rows_equal, executed_plan

pytestmark = pytest.mark.filterwarnings("ignore:Not all nodes converged")


def test_attach_codes_uses_sort_merge_join_even_for_small_register(spark):
    pages = spark.sql("SELECT id AS row_no, id AS entity_id FROM range(3)")
    register = spark.sql(
        "SELECT id AS entity_id, '47110' code, now() recorded_at FROM range(2)"
    )
    labelled_df = attach_codes(pages, register)
    assert "SortMergeJoin [entity_id" in executed_plan(labelled_df)
    assert_rows_equal(labelled_df, [(0, 0, "47110"), (1, 1, "47110"), (2, 2, None)])
