"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from platemart.catalog import discover_jobs
from platemart.operators.lookups import BROADCAST_CONFIG_KEY


@pytest.fixture
def plan(spark, small, capsys):
    def explain_job(name: str) -> str:
        result: DataFrame = discover_jobs()[name](spark, small)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_market_panel_uses_single_scan_with_column_pruning_and_filter_pushdown(plan):
    plan_text = plan("monthly_market_panel")
    assert (
        plan_text.count("registrations.parquet") == 1
        and "EqualTo(im_ri,10)" in plan_text
    )
    assert (
        "ReadSchema: struct<datv:date,im_ri:int,marque:string,march:string>"
        in plan_text
    )


def test_year_filters_are_pushed_down_to_both_scans(plan):
    plan_text = plan("forecast_error_metrics")
    assert (
        "GreaterThanOrEqual(datv,2025-01-01)" in plan_text
        and "GreaterThanOrEqual(month_start,2025-01-01)" in plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "market_type_resolution",
        "segment_two_pass_lookup",
        "brand_group_resolution",
        "categorical_mode_fill",
        "numeric_value_fill",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(r"\bExchange\b|Python", plan(name))


@pytest.mark.parametrize("name", ["dealer_daily_features", "daily_gap_fill"])
def test_series_are_not_shuffled_after_explode(plan, name):
    assert "Exchange" not in plan(name).partition("Generate")[0]


@pytest.mark.parametrize(
    "name",
    [
        "share_training_frame",
        "next_month_share_features",
        "segment_monthly_panel",
        "scenario_index_adjustment",
        "dashboard_market_kpis",
        "daily_gap_report",
    ],
)
def test_grids_avoid_cross_joins_and_broadcasting_exploded_series(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|BuildLeft", plan(name))


def test_rankings_apply_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 16, Partial", plan("top_brands_and_cities"))


def test_feed_id_range_is_pushed_down_to_registrations_scan(plan):
    assert "GreaterThanOrEqual(reg_id," in plan("feed_domain_checks")


def test_header_detection_avoids_sort(plan):
    assert "Sort" not in plan("annual_upload_validation")


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_enrichment_scans_registrations_twice(spark, small, setting, broadcast_bytes):
    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(recent.apply, range(recent.size()))
        }

    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    last_id = max(get_recent_plans(), default=-1)
    discover_jobs()["enrich_registrations"](spark, small)
    # Deduplicate scans: AQE lists each one in both the initial and the final plan.
    scans = (
        set(re.findall(r"/registrations\.parquet]\n.*", text))
        for execution_id, text in get_recent_plans().items()
        if execution_id > last_id
    )
    assert sum(map(len, scans)) == 2
