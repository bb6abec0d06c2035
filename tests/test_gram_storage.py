"""Test that n-gram text is written without an intermediate sort or shuffle."""

import re

import pytest

from sectorsift.plans.cleaning import CleaningSteps, run_cleaning
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import load, table_path
from tests.support import get_parquet_mtimes


def _get_plan_after_ngrams(spark, folder) -> str:
    """Return the part of the physical plan between n-gram generation and the write to ``folder``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    reversed_indices = range(executions.size())[::-1]
    plans = (
        executions.apply(index).physicalPlanDescription() for index in reversed_indices
    )
    write_plan = next(
        plan for plan in plans if str(folder) in plan and "ArrowEvalPython" in plan
    )
    return write_plan.partition("ArrowEvalPython")[0]


def _assert_written_directly(spark, folder) -> None:
    plan = _get_plan_after_ngrams(spark, folder)
    assert "WriteFiles" in plan and not re.search("Sort|Exchange", plan)
    assert {file.split(".")[-2] for file in get_parquet_mtimes(folder)} == {"zstd"}


@pytest.mark.filterwarnings("ignore::UserWarning")
@pytest.mark.parametrize("attach_codes", [False, True])
def test_cleaning_writes_ngrams_without_sort_or_shuffle(
    spark, awkward_dir, tmp_path, attach_codes
):
    source = table_path(awkward_dir, "corpus")
    steps = CleaningSteps(attach_codes=attach_codes)
    run_cleaning(source, steps, Resources(spark, awkward_dir), output=str(tmp_path))
    _assert_written_directly(spark, tmp_path)
