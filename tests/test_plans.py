"""Compare each plan with its SQL definition on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltide.plans.index import PLANS, sql_definition
from tests.compare import assert_matches_sql, assert_same_rows

PLANS_WITH_SQL = [name for name in PLANS if sql_definition(name)]
# The estimate, model and streaming tests validate these plans by checking properties of their output.
PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(PLANS_WITH_SQL))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one plan on small tables leaves most cores idle."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(PLANS[name](spark, folder), sql_definition(name), folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_sql_definition_runs_on_empty_tables(spark, empty_folder, name):
    expected_row_count = (
        4 if name == "rating_regression" else 0
    )  # One row per regression term.
    assert len(PLANS[name](spark, empty_folder).collect()) == expected_row_count


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 2.5), (1, 2.5)],
        [(1, 2.5000000001)],
        [(1, None)],
        [(1.0, 2.5)],
        [(True, 2.5)],
    ],
)
def test_assert_same_rows_detects_count_value_and_type_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.5)], other, ["movie_id", "popularity"])
