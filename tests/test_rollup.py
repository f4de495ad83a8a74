"""Tests that rolled-up registrations produce the same results as the detailed table."""

from datetime import date
from functools import partial

import pytest

from platemart.catalog import discover_jobs
from platemart.errors import InputError
from platemart.plans.intake.rollup import register_rollup
from platemart.session import run_concurrently
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table
from platemart.statements import build_query
from tests.support import (
    make_input_table,
    assert_same_rows,
    connect_duckdb,
    write_input_tables,
    report,
    sale,
    to_sorted_tuples,
)
from tests.test_uploads import get_data_file_mtimes

ANALYSES = """city_watch continent_shares dashboard_market_kpis energy_mix_monthly focus_brand_monthly frequent_itemsets
    monthly_market_panel new_vs_used_monthly prepare_daily_features seasonality_profile top_brands_and_cities
    top_groups""".split()
EARLIER = date(2024, 5, 1)
LATER = date(2025, 5, 1)


def test_analyses_on_rollup_match_detailed_table(spark, awkward, tmp_path):
    register_rollup(spark, awkward, str(tmp_path))

    def compare(name: str) -> None:
        expected = connect_duckdb(awkward).sql(build_query(name)).to_arrow_table()
        assert_same_rows(
            discover_jobs()[name](spark, str(tmp_path)).toArrow().cast(expected.schema),
            expected,
        )

    run_concurrently(spark, *(partial(compare, name) for name in ANALYSES))


def test_rollup_normalizes_keys_sums_volumes_and_skips_unchanged_partitions(
    spark, tmp_path
):
    rows = [sale(EARLIER), *(sale(LATER, marque=brand) for brand in ("a", " A", "A\t"))]
    output_dir = tmp_path / "out"

    def run_rollup(*volumes: float | None) -> list[tuple]:
        registrations = make_input_table("registrations", rows).append_column(
            "ventes", [volumes]
        )
        rollup_df = register_rollup(
            spark,
            write_input_tables(tmp_path / "data", registrations=registrations),
            str(output_dir),
        )
        return to_sorted_tuples(rollup_df, "reg_id", "marque", "ventes", "n_rows")

    assert run_rollup(0.0, 2.5, -3, None) == [(1, None, 0, 1), (2, "A", -0.5, 3)]
    mtimes_before = get_data_file_mtimes(
        output_dir / "registrations.parquet/annee=2024"
    )
    assert run_rollup(0.0, 2.5, -3, 3e9)[1] == (2, "A", 3e9 - 0.5, 3)
    assert mtimes_before and mtimes_before == get_data_file_mtimes(
        output_dir / "registrations.parquet/annee=2024"
    )
    assert (
        report(output_dir, "rollup").items() >= {"rows_read": 4, "rows_kept": 2}.items()
    )


def test_rollup_rejects_overwriting_detailed_table_and_grouping_by_id(
    spark, awkward, tmp_path
):
    OutputFolder(spark, str(tmp_path)).write(
        "registrations", read_table(spark, awkward, "registrations")
    )
    with pytest.raises(InputError, match="detailed register"):
        register_rollup(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(InputError, match="rolled up by reg_id"):
        register_rollup(spark, awkward, columns="marque,reg_id")
