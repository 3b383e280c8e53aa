"""Tests for physical plan properties that determine scalability on a cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from reeltide.history import readings
from reeltide.plans import checks, history, reports
from reeltide.plans.index import PLANS
from reeltide.schemas import SILVER
from reeltide.sources.folder import TableFolder

QUERIES = [
    name
    for name, plan in PLANS.items()
    if plan.__module__ in {m.__name__ for m in (checks, history, reports)}
]


@pytest.fixture
def explain(spark):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def get_physical_plan(df) -> str:
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
        return re.sub(r"#\d+L?", "", output.getvalue())

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_physical_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_python_workers_and_cross_joins(spark, odd_folder, explain, name):
    assert not re.search(
        r"Python|Pandas|Cartesian|NestedLoop", explain(PLANS[name](spark, odd_folder))
    )


@pytest.mark.parametrize("reduce", [readings.movie_master, readings.daily_snapshots])
def test_raw_rows_are_preaggregated_before_single_shuffle_then_parsed_once(
    spark, odd_folder, explain, reduce
):
    plan = explain(reduce(TableFolder(spark, odd_folder).movie_raw()))
    assert re.findall(r"from_json|Exchange|Partial", plan) == [
        "from_json",
        "Exchange",
        "Partial",
    ]


@pytest.mark.parametrize(
    "name",
    ["check_types", "check_pulls", "payload_key_profile", "movie_attribute_history"],
)
def test_filters_do_not_duplicate_json_parsing(spark, odd_folder, explain, name):
    assert explain(PLANS[name](spark, odd_folder)).count("from_json") == 1


def test_daily_rank_window_is_range_partitioned(spark, odd_folder, explain):
    plan = explain(reports.rank_change(spark, odd_folder))
    assert re.findall(
        r"rank\(millionths\) windowspecdefinition\((.*?), millionths", plan
    ) == ["snapshot_date, _band, _part"]


def test_rank_change_reuses_fact_table_exchange(spark, odd_folder, explain):
    ranked_df = reports.rank_change(spark, odd_folder)
    ranked_df.collect()
    assert "ReusedExchange [movie_id, snapshot_date, popularity]" in explain(ranked_df)


def test_reports_prune_unused_columns(spark, odd_folder, explain):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        explain(reports.rating_by_decade(spark, odd_folder)),
    )
    assert sorted(scans) == ["movie_id,release_date", "movie_id,vote_average"]


@pytest.mark.parametrize("report", [reports.top_trending, reports.top_genre])
def test_latest_date_reports_use_partition_pruning(
    spark, odd_folder, warehouse, explain, report
):
    warehouse.import_tables(TableFolder(spark, odd_folder), SILVER)
    assert re.search(
        r"PartitionFilters: \[[^\]]*snapshot_date = Subquery",
        explain(report(spark, warehouse.root)),
    )
