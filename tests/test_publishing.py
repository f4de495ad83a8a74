"""Tests for job side effects: published tables, reports and input validation."""

import logging
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from platemart.catalog import discover_jobs
from platemart.errors import InputError
from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.plans.daily.modelling_tables import (
    DAILY_COLUMNS,
    SPLITS,
    attach_daily_features,
    future_daily_template,
    prepare_daily_features,
)
from platemart.plans.daily.readiness import readiness_report
from platemart.plans.enrichment.enriched import enrich_registrations
from platemart.plans.filed.scenarios import scenario_report
from platemart.plans.filed.scoring import annual_upload_comparison
from platemart.plans.intake.register import yearly_csv_export
from platemart.plans.intake.uploads import annual_upload_merge
from platemart.plans.intake.yearly_files import clean_yearly_files
from platemart.plans.market.dashboard import selection_breakdown
from platemart.plans.market.exploration import market_exploration_report
from platemart.plans.mining.associations import daily_context_rules, registration_rules
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import REGISTRATION_SCHEMA
from platemart.sources.workspace import CHECKPOINT_DIR_SETTING, get_shared_dir
from tests.support import (
    assert_matches_sql,
    to_pandas_df,
    write_input_tables,
    report,
    sale,
    stated,
    read_pandas_table,
    read_arrow_table,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "job",
    [clean_yearly_files, attach_daily_features, yearly_csv_export, scenario_report],
)
def test_rerun_overwrites_previous_output(
    spark, small, awkward, tmp_path, setting, job
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    job(spark, small, str(tmp_path))
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, job.__name__)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (enrich_registrations, "registrations", "march"),
        (enrich_registrations, "brand_groups", "distributeur"),
        (market_exploration_report, "registrations", "marque"),
        (prepare_daily_features, "registrations", "im_ri"),
        (annual_upload_comparison, "registration_feed", "cd_genre"),
        (annual_upload_comparison, "registration_feed", "march"),
        (annual_upload_merge, "registration_feed", "datv"),
    ],
)
def test_input_error_names_missing_column(spark, small, tmp_path, job, table, column):
    data_dir = write_input_tables(
        tmp_path,
        like=small,
        **{table: read_arrow_table(small, table).drop_columns(column)},
    )
    with pytest.raises(InputError, match=f"lacks columns: {column}; available: "):
        job(spark, data_dir)


def test_cleaning_reports_skipped_sheets_and_dropped_rows(
    spark, awkward, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        clean_yearly_files(spark, awkward, str(tmp_path))
    skipped = read_pandas_table(tmp_path, "skipped_sheets").sheet_name
    audit = stated(awkward, "cleaning_audit")
    loaded_sheets = audit[~audit.sheet_name.isin(skipped)]
    metrics = report(tmp_path, "cleaning")
    assert (
        sorted(skipped) == ["null header", "sheet3"]
        and "2 sheets have no usable header" in caplog.text
    )
    assert [
        metrics[f"{kind}_rows"] for kind in ("repeated", "undated", "kept")
    ] == list(loaded_sheets[["n_repeated", "n_undated", "n_kept"]].sum())
    assert metrics["empty_years"] == [2019, 2020, 2021, 2022] and "2019" in caplog.text


def test_enrichment_matches_sql_with_broadcast_disabled(
    spark, awkward, tmp_path, setting
):
    setting(BROADCAST_CONFIG_KEY, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        enrich_registrations(spark, awkward, str(tmp_path)),
        awkward,
        "enrich_registrations",
    )
    metrics = report(tmp_path, "enrichment")
    passes = stated(awkward, "segment_two_pass_lookup").matched_pass
    assert metrics["segment_pct_after_type_codes"] == pytest.approx(
        100 * (passes == 1).mean()
    )
    assert metrics["segment_pct_after_models"] == pytest.approx(
        100 * (passes > 0).mean()
    )
    assert (
        metrics["coverage_pct"]["segment"],
        metrics["coverage_pct"]["pays_dorigine"],
    ) == (100, 0)


def test_enrichment_rejects_duplicate_ids_and_preserves_previous_output(
    spark, tmp_path
):
    output = tmp_path / "out"
    valid_df = enrich_registrations(
        spark,
        write_input_tables(tmp_path, registrations=[sale(date(2025, 1, 1))] * 3),
        str(output),
    )
    duplicates_dir = write_input_tables(
        tmp_path / "repeated", registrations=[sale(date(2025, 1, 1), reg_id=1)] * 2
    )
    with pytest.raises(InputError, match="1 repeat an id"):
        enrich_registrations(spark, duplicates_dir, str(output))
    assert to_sorted_tuples(valid_df, "reg_id") == [(1,), (2,), (3,)] and not list(
        output.glob("_drafts/*")
    )


def test_failed_write_preserves_previous_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped for the test"):
        output.write(
            "numbers",
            spark.range(99).selectExpr(
                "IF(id < 98, id, raise_error('stopped for the test')) id"
            ),
        )
    assert to_sorted_tuples(output.read("numbers")) == [(0,), (1,)]


def test_missing_column_fails_only_jobs_that_use_it(spark, small, tmp_path):
    registrations = read_arrow_table(small, "registrations").drop_columns("marque")
    data_dir = write_input_tables(tmp_path, like=small, registrations=registrations)
    with pytest.raises(AnalysisException, match="`marque`"):
        discover_jobs()["monthly_market_panel"](spark, data_dir)
    assert_matches_sql(
        discover_jobs()["year_month_heatmap"](spark, data_dir),
        small,
        "year_month_heatmap",
    )


def test_daily_tables_have_consistent_schemas(spark, small, tmp_path):
    for job in (prepare_daily_features, future_daily_template, attach_daily_features):
        job(spark, small, str(tmp_path))
    daily = read_pandas_table(tmp_path, "daily_features")
    future = read_pandas_table(tmp_path, "daily_future")
    assert tuple(daily.columns) == tuple(future.columns) == DAILY_COLUMNS
    assert [len(read_pandas_table(tmp_path, f"daily_{name}")) for name in SPLITS] == [
        (daily.split_name == name).sum() for name in SPLITS
    ]
    assert report(tmp_path, "daily_future")["empty_columns"] == list(
        future.columns[future.isna().all()]
    )
    assert set(REGISTRATION_SCHEMA) < set(
        read_pandas_table(tmp_path, "transaction_features").columns
    )
    assert (
        report(tmp_path, "transaction_features")["rows"]
        == read_arrow_table(small, "registrations").num_rows
    )


def test_daily_gaps_can_be_interpolated_and_are_reported(spark, tmp_path, caplog):
    registrations = (
        [sale(date(2025, 1, 1))]
        + [sale(date(2025, 1, 3), march="VU")]
        + [sale(date(2025, 1, 5))] * 5
    )
    data_dir = write_input_tables(tmp_path / "in", registrations=registrations)
    with caplog.at_level(logging.WARNING):
        daily_df = prepare_daily_features(
            spark, data_dir, str(tmp_path), gap_strategy="interpolated"
        )
    assert list(to_pandas_df(daily_df, "marche", "jour").ventes) == [
        1,
        2,
        3,
        4,
        0,
        0,
        1,
        1,
    ]
    assert report(tmp_path, "daily_features") == {
        "rows": 8,
        "filled_gaps": 6,
        "replaced_outliers": 0,
    }
    assert "6 of 8 market days" in caplog.text


def test_readiness_reports_missing_and_corrupt_tables_without_raising(
    spark, small, tmp_path
):
    def get_check_statuses(output_dir: Path) -> dict:
        return dict(
            to_sorted_tuples(
                readiness_report(spark, small, str(output_dir)), "check_name", "status"
            )
        )

    missing_statuses = get_check_statuses(tmp_path / "nothing")
    assert len(missing_statuses) == 13 and missing_statuses["verdict"] == "BLOCKED"
    readiness_report(spark, small, str(tmp_path), publish=True)
    files_before = set(tmp_path.glob("*_f*.parquet/part-*"))
    assert get_check_statuses(tmp_path)["verdict"] == "READY" and files_before == set(
        tmp_path.glob("*_f*.parquet/part-*")
    )
    # Corrupt a Parquet file by overwriting it with dummy bytes.
    next(tmp_path.glob("daily_future.parquet/part-*")).write_bytes(b"not a table")
    corrupt_statuses = get_check_statuses(tmp_path)
    assert {name for name, status in corrupt_statuses.items() if status == "FAIL"} == {
        "future_rows",
        "missing_columns",
    }
    assert corrupt_statuses["verdict"] == "FIX"


def test_readiness_detects_overlapping_splits_and_missing_columns(
    spark, small, tmp_path
):
    rows = "(DATE'2024-01-02', 'train'), (DATE'2024-01-01', 'validation'), (DATE'2024-01-03', 'validation')"
    spark.sql(f"VALUES {rows} AS days(jour, split_name)").write.parquet(
        str(tmp_path / "daily_features.parquet")
    )
    checks = {
        name: rest
        for name, *rest in to_sorted_tuples(
            readiness_report(spark, small, str(tmp_path))
        )
    }
    assert checks["split_overlaps"] == [1, "FAIL"] and checks[
        "ventes_coverage_pct"
    ] == [0, "WARN"]
    assert (
        checks["daily_rows"] == [3, "PASS"] and checks["missing_columns"][1] == "FAIL"
    )


def test_exploration_publishes_tables_and_reports_missing_months(
    spark, small, tmp_path
):
    market_exploration_report(spark, small, str(tmp_path))
    table_to_job = {
        "years": "yearly_market_trend",
        "seasonality": "seasonality_profile",
        "continents": "continent_shares",
    }
    for table, job in (
        table_to_job | {"groups": "top_groups", "focus_brands": "focus_brand_monthly"}
    ).items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / f"{table}.parquet")), small, job
        )
    gaps = stated(small, "missing_months").query("series_kind == 'market'").month_start
    assert (
        report(tmp_path, "exploration")["missing_months"]
        == sorted(map(str, gaps))
        != []
    )


def test_scenario_report_writes_one_line_per_company_and_scenario(spark, tmp_path):
    base_row = {
        "societe": "S",
        "model_name": "trend",
        "marche": "VP",
        "month_start": date(2026, 1, 1),
    }
    forecasts = [
        base_row | {"scenario": "baseline", "prevision": 2000.0},
        base_row | {"scenario": "prudent", "prevision": 1900.5},
    ]
    scenario_report(
        spark,
        write_input_tables(tmp_path / "in", filed_forecasts=forecasts),
        str(tmp_path),
    )
    assert "".join(
        part.read_text() for part in tmp_path.glob("scenario_summary.txt/part-*")
    ).splitlines() == [
        "S, scenario baseline: 2,000 vehicles",
        "S, scenario prudent: 1,900 vehicles (-100 vs baseline, -5.0%)",
    ]
    assert list(read_pandas_table(tmp_path, "scenario_months").columns) == [
        "societe",
        "month_start",
        "total_baseline",
        "total_prudent",
    ]


def test_association_rules_are_published_and_configurable(spark, small, tmp_path):
    top_rules = to_pandas_df(
        daily_context_rules(spark, small, str(tmp_path)), "rule_rank"
    )
    assert list(
        read_pandas_table(tmp_path, "top_day_rules").sort_values("rule_rank").lift
    ) == list(top_rules.lift.round(4))
    assert (
        len(read_pandas_table(tmp_path, "day_rules")) > 15
        and read_pandas_table(tmp_path, "day_itemsets").support.min() >= 0.03
    )
    rules = to_pandas_df(
        registration_rules(
            spark, small, str(tmp_path), ("marche", "marque"), 0.02, 0.5, top=2
        )
    )
    assert (
        rules.antecedent.str.match("marche=|marque=").all()
        and rules.confidence.min() >= 0.5 > rules.support.min()
    )
    assert len(read_pandas_table(tmp_path, "top_sales_rules")) == 2


def test_daily_rule_mining_is_skipped_when_only_market_varies(spark, tmp_path, caplog):
    data_dir = write_input_tables(
        tmp_path, registrations=[sale(date(2025, 1, 7)), sale(date(2025, 1, 8))]
    )
    with caplog.at_level(logging.WARNING):
        assert daily_context_rules(spark, data_dir).isEmpty()
    assert "rule mining is skipped" in caplog.text


def test_selection_breakdown_filters_by_year_market_and_continent(spark, small):
    breakdown_df = selection_breakdown(
        spark, small, years=[2024, 2025], market="vu", continent="Asie"
    )
    kpis = stated(small, "dashboard_market_kpis").set_index(
        ["year_filter", "market_filter", "continent_filter"]
    )
    assert to_sorted_tuples(
        breakdown_df.where("dimension = 'marche'"), "label", "ventes"
    ) == [("VU", kpis.total["2024-2025", "VU", "ASIE"])]
    with pytest.raises(ValueError, match="unknown market"):
        selection_breakdown(spark, small, market="VX")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_upload_merge_is_order_independent_and_recovers_from_failure(
    spark, awkward, tmp_path, monkeypatch, setting, broadcast_bytes
):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    feed = read_arrow_table(awkward, "registration_feed")
    output = tmp_path / "out"
    late_dir, early_dir = (
        write_input_tables(tmp_path / name, like=awkward, registration_feed=batch)
        for name, batch in [("late", feed[150:]), ("early", feed[:200])]
    )
    annual_upload_merge(spark, late_dir, str(output))
    original_move_to = Location.move_to

    def fail_after_partition_move(source: Location, target: Location) -> None:
        original_move_to(source, target)
        if "annee=" in source.name:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "move_to", fail_after_partition_move)
        annual_upload_merge(spark, early_dir, str(output))
    assert_matches_sql(
        annual_upload_merge(spark, early_dir, str(output)),
        awkward,
        "annual_upload_merge",
    )
    files_before = set(output.glob("registrations.parquet/*/part-*"))
    annual_upload_merge(spark, late_dir, str(output))
    assert files_before == set(output.glob("registrations.parquet/*/part-*"))
    change_counts = stated(awkward, "annual_upload_merge").change_kind.value_counts()
    undated_count = feed.to_pandas().query("datv.isna()").delivery_id.nunique()
    assert report(output, "merge") == {
        "inserted": change_counts["inserted"],
        "updated": change_counts["updated"],
        "undated": undated_count,
    }


@pytest.mark.parametrize(("job", "table"), [(annual_upload_merge, "registrations")])
def test_externally_written_table_is_never_overwritten(
    spark, small, tmp_path, job, table
):
    data_dir = write_input_tables(tmp_path, like=small)
    with pytest.raises(InputError, match="was not published by platemart"):
        job(spark, data_dir, data_dir)
    assert read_arrow_table(data_dir, table) == read_arrow_table(small, table)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Generate every string of up to three characters from those that CSV readers treat specially.
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\\\r\n #\0\N{BOM}a', repeat=length)
    ]
    registrations = [
        sale(date(2025, 1, 1), typ_com=text, gps_coords=text)
        for text in [*texts, 'x,"\n' * 50_000]
    ]
    data_dir = write_input_tables(tmp_path, registrations=registrations)
    assert_matches_sql(
        yearly_csv_export(spark, data_dir), data_dir, "yearly_csv_export"
    )


@pytest.mark.parametrize(
    "name", ["daily_gap_fill", "segment_two_pass_lookup", "registration_rules"]
)
def test_result_survives_executor_loss(spark, awkward, name):
    result = discover_jobs()[name](spark, awkward)
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert java_context.getPersistentRDDs().isEmpty()
    assert_matches_sql(result, awkward, name)


def test_output_defaults_to_shared_dir(spark, small, tmp_path, setting):
    get_shared_dir(spark)
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    try:
        future_daily_template(spark, small)
    finally:
        spark.conf.unset(CHECKPOINT_DIR_SETTING)
    assert len(list(tmp_path.glob("*/daily_future.parquet"))) == 1


def test_cluster_requires_checkpoint_dir_setting():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_cluster_session({}))
    assert (
        [get_shared_dir(make_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///work"}))]
        == checkpoint_dirs
        == ["hdfs:///work"]
    )
