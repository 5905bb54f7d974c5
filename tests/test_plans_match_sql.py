"""Check that every plan with a reference SQL query matches it on sample and edge-case data.

The executed plans must not use Cartesian products, nested loop joins or row-at-a-time Python UDFs.
"""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from trailkeep.operators.skew import MIN_SLICE_ROWS_SETTING
from trailkeep.plans.catalog import discover_plans

PLANS = discover_plans()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, with_settings, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def check_plan(name: str) -> None:
        result_df = PLANS[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_reference_sql(name))
        executed_plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with with_settings({MIN_SLICE_ROWS_SETTING: "10"}), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
