"""Tests that compare sketch-based estimates with exact results."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from platemart.plans.market.estimates import (
    MEASURES,
    approx_distinct_counts,
    approx_measure_fences,
    approx_top_type_codes,
)
from tests.support import (
    assert_same_rows,
    to_pandas_df,
    write_input_tables,
    sale,
    stated,
)

DATASETS = ["medium", "awkward", "crowded"]


def make_high_cardinality_register() -> list[dict]:
    """Build registrations with more distinct values in one group than any sketch can track exactly."""
    rng = np.random.default_rng(0)
    codes = [*rng.zipf(1.3, 30_000), *range(10**6, 10**6 + 30_000)]
    return [
        sale(
            date(2025, 1, 1),
            ville="a",
            marque="b",
            cd_typ_cons=f"c{code}",
            puissance=power,
        )
        for code, power in zip(rng.permutation(codes), rng.lognormal(size=len(codes)))
    ]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("crowded"),
        registrations=make_high_cardinality_register(),
    )


@pytest.mark.parametrize("data", DATASETS)
def test_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vehicles = stated(data_dir, "new_vehicles")
    vehicles["company"] = vehicles.societe.str.upper().replace({"": None})
    groups = vehicles.groupby(["ville_label", vehicles.datv.map(lambda day: day.year)])
    result = to_pandas_df(approx_distinct_counts(spark, data_dir), "ville", "annee")
    assert list(result.ventes) == list(groups.size())
    exact_counts = (
        groups[["marque_label", "cd_typ_cons_label", "company"]].nunique().values
    )
    assert result[["n_brands", "n_type_codes", "n_companies"]].values == approx(
        exact_counts, rel=0.03
    )


def test_distinct_counts_ignore_order_duplicates_case_and_whitespace(
    spark, crowded, tmp_path
):
    reformatted_rows = [
        {**row, "cd_typ_cons": f" {row['cd_typ_cons'].upper()}\t"}
        for row in reversed(make_high_cardinality_register())
    ]
    result_df = approx_distinct_counts(
        spark,
        write_input_tables(
            tmp_path, registrations=reformatted_rows + reformatted_rows[:100]
        ),
    )
    assert_same_rows(
        result_df.drop("ventes"), approx_distinct_counts(spark, crowded).drop("ventes")
    )


@pytest.mark.parametrize("data", DATASETS)
def test_quartile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    measurements = (
        stated(data_dir, "labelled_registrations")
        .melt("marque_label", MEASURES)
        .dropna()
        .query("value != 0")
    )
    groups = measurements.groupby(["marque_label", "variable"]).value
    result = to_pandas_df(
        approx_measure_fences(spark, data_dir), "marque", "measure_name"
    )
    assert list(result.n_values) == list(groups.size())
    for row, (_, values) in zip(result.itertuples(), groups):
        for probability, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (values == quartile).any()
            assert (values < quartile).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.01) * len(values) - 1
        assert row.upper_fence == approx(row.q3 + 1.5 * (row.q3 - row.q1))


@pytest.mark.parametrize("data", DATASETS)
def test_top_type_codes_include_all_heavy_hitters_and_exclude_rare_codes(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sales = stated(data_dir, "sales")
    result = to_pandas_df(approx_top_type_codes(spark, data_dir))
    for year, year_sales in sales.groupby(sales.datv.map(lambda day: day.year)):
        estimates = result[result.annee == year].set_index("cd_typ_cons")
        exact_counts = year_sales.cd_typ_cons_label.value_counts()
        assert (
            set(exact_counts.index[exact_counts >= 0.005 * len(year_sales)])
            <= set(estimates.index)
            <= set(exact_counts.index[exact_counts >= 0.004 * len(year_sales)])
        )
        assert estimates.ventes.values == approx(
            exact_counts[estimates.index].values, abs=0.001 * len(year_sales)
        )
        assert set(estimates.year_total) == {len(year_sales)}
