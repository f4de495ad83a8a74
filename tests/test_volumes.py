"""Every job weights registration rows by their sales volume without exploding them into one row per vehicle."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from platemart.catalog import discover_jobs
from platemart.operators.statistics import exact_quantiles
from platemart.plans.monthly.panels import monthly_market_panel
from platemart.settings import Study
from platemart.sources.literals import create_literal_df
from platemart.sources.tables import read_table
from platemart.statements import build_query
from tests.support import (
    make_input_table,
    assert_same_rows,
    connect_duckdb,
    write_input_tables,
    sale,
    read_arrow_table,
    to_sorted_tuples,
)

DAY = date(2025, 1, 1)

# One representative job for each way registrations are aggregated.
AGGREGATION_JOBS = """continent_shares daily_gap_report dashboard_market_kpis brand_profiles frequent_itemsets
    market_exploration_report monthly_market_panel next_month_share_features prepare_daily_features registration_rules
    seasonal_naive_forecast selection_breakdown share_training_frame top_brands_and_cities top_groups""".split()
# These jobs return one row per registration and use volume-weighted modes and medians.
IMPUTATION_JOBS = [
    "brand_group_resolution",
    "categorical_mode_fill",
    "enrich_registrations",
    "numeric_value_fill",
]
MODELLING_JOBS = """approx_distinct_counts approx_measure_fences approx_top_type_codes attach_daily_features backtest_table
    brand_clusters cluster_volume_labels daily_forecast_bundle monthly_market_forecast retrain_after_upload
    segment_share_forecast share_training_frame walk_forward_evaluation""".split()


def write_weighted_inputs(
    target_dir, source_dir: str, volumes: list
) -> tuple[str, list]:
    registrations = read_arrow_table(source_dir, "registrations")
    sampled_volumes = random.Random(0).choices(volumes, k=registrations.num_rows)
    return (
        write_input_tables(
            target_dir,
            source_dir,
            registrations=registrations.append_column("ventes", [sampled_volumes]),
        ),
        sampled_volumes,
    )


@pytest.fixture(scope="module")
def outcomes(spark, small, tmp_path_factory):
    """Yield a future for each parametrized case. Cases run concurrently because small jobs leave most cores idle."""
    weighted_dir, volumes = write_weighted_inputs(
        tmp_path_factory.mktemp("weighted"), small, [1] * 40 + [2, 3, 400]
    )
    extreme_dir, _ = write_weighted_inputs(
        tmp_path_factory.mktemp("extreme"), small, [1, 1, 2.5, 0, -1, None] * 9 + [3e9]
    )
    registrations = read_arrow_table(small, "registrations")
    duplicates = registrations.take(
        np.repeat(np.arange(registrations.num_rows), np.array(volumes) - 1)
    )
    duplicates = duplicates.set_column(
        0, registrations.field(0), pa.array(-1 - np.arange(duplicates.num_rows))
    )
    exploded_table = pa.concat_tables([registrations, duplicates])
    exploded_dir = write_input_tables(
        tmp_path_factory.mktemp("unfolded"), small, registrations=exploded_table
    )

    def assert_matches_exploded(name: str) -> None:
        actual = discover_jobs()[name](spark, weighted_dir).toArrow()
        expected = connect_duckdb(exploded_dir).sql(build_query(name))
        expected = (
            expected.filter("reg_id >= 0") if name in IMPUTATION_JOBS else expected
        ).to_arrow_table()
        assert_same_rows(
            actual.select(expected.column_names).cast(expected.schema), expected
        )

    def run_with_extreme_volumes(name: str) -> pa.Table:
        job = discover_jobs()[name]
        job_kwargs = (
            {"study": Study(share_trees=5, daily_trees=5)}
            if "study" in job.__annotations__
            else {}
        )
        return job(spark, extreme_dir, **job_kwargs).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    comparison_futures = {
        ("compare", name): pool.submit(assert_matches_exploded, name)
        for name in AGGREGATION_JOBS + IMPUTATION_JOBS
    }
    yield comparison_futures | {
        ("run", name): pool.submit(run_with_extreme_volumes, name)
        for name in MODELLING_JOBS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", AGGREGATION_JOBS + IMPUTATION_JOBS)
def test_integer_volumes_match_results_on_exploded_rows(outcomes, name):
    outcomes["compare", name].result()


@pytest.mark.parametrize("name", MODELLING_JOBS)
def test_zero_fractional_negative_and_huge_volumes_produce_finite_results(
    outcomes, name
):
    result = outcomes["run", name].result()
    float_columns = [
        column.drop_null().to_numpy()
        for column in result.columns
        if pa.types.is_floating(column.type)
    ]
    assert result.num_rows and all(
        np.isfinite(column).all() for column in float_columns
    )


def test_totals_sum_volumes_without_exploding_rows(spark, tmp_path):
    volumes = [12, 0, 2.5, -3, 3e9, None, float("nan")]
    registrations = make_input_table(
        "registrations", [sale(DAY)] * len(volumes)
    ).append_column("VENTES", [volumes])
    data_dir = write_input_tables(tmp_path, registrations=registrations)
    assert to_sorted_tuples(monthly_market_panel(spark, data_dir), "total") == [
        (3e9 + 11.5,)
    ]
    assert read_table(spark, data_dir, "registrations").count() == len(volumes)


def test_quartiles_and_top_type_codes_are_weighted_by_volume(spark, tmp_path):
    rows = [
        sale(DAY, marque="A", cd_typ_cons=f"K{power}", puissance=float(power))
        for power in (4, 5, 6, 7, 8)
    ]
    registrations = make_input_table("registrations", rows).append_column(
        "ventes", [[0.5, 300, -2, 100, 600]]
    )
    data_dir = write_input_tables(tmp_path, registrations=registrations)
    fences_df = discover_jobs()["approx_measure_fences"](spark, data_dir)
    assert to_sorted_tuples(fences_df, "n_values", "q1", "q2", "q3") == [
        (1000.5, 5, 8, 8)
    ]
    assert to_sorted_tuples(
        discover_jobs()["approx_top_type_codes"](spark, data_dir),
        "cd_typ_cons",
        "ventes",
        "year_total",
    ) == [("K5", 300, 998.5), ("K7", 100, 998.5), ("K8", 600, 998.5)]


def test_weighted_quantiles_sum_weights_per_value_and_accept_fractional_weights(spark):
    df = create_literal_df(
        spark,
        [(1, 2), (1, -2), (2, 3e9), (3, 0.25), (9, 3e9 + 8)],
        "value double, n double",
    )
    assert exact_quantiles(df, "value", [0, 0.25, 0.5, 1], weight="n") == approx(
        [2, 2, 9, 9]
    )
    assert exact_quantiles(df.filter("value = 3"), "value", [0.5], weight="n") == [3]
