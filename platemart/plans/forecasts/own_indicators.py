"""Backtest and run the market forecast with user-defined indicators from the macro sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platemart.errors import InputError
from platemart.operators.sales import count_by, sales
from platemart.operators.series import get_time_range
from platemart.plans.forecasts.many_series import build_full_timeline
from platemart.plans.forecasts.scenario_runs import TOTAL_COLUMNS, ScenarioTotals
from platemart.plans.forecasts.total_market import (
    backtest_scores,
    forecast_total_per_sheet,
    held_out,
    require_test_year,
)
from platemart.plans.intake.importing import import_folder
from platemart.plans.intake.macro import MAX_INDICATORS, SheetIndicators
from platemart.plans.monthly.panels import monthly_totals
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table, read_tables
from platemart.sources.workspace import materialize


def publish_indicator_backtest(
    register: DataFrame,
    periods: DataFrame,
    macro: DataFrame,
    output: OutputFolder,
    study: Study = DEFAULT_STUDY,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Write each sheet's backtest, per-model scores, and selected columns with the reason for any exclusion.

    The models receive the test year's indicators, but not its sales. A sheet with no months or no indicators
    appears only in ``indicator_choices``.
    """
    indicators = SheetIndicators.of(macro, max_indicators)
    totals = materialize(monthly_totals(count_by(sales(register), "month_start")))
    history = totals.filter(col("month_start") < study.forecast_start)
    timeline = build_full_timeline(history, study)
    forecast = forecast_total_per_sheet(
        history, timeline, periods, indicators.without_bare_sheets(), timeline.last
    )
    backtest = held_out(forecast, study).withColumnRenamed("scenario", "sheet_name")

    indicator_values = indicators.unfold(
        indicators.vectors(*get_time_range(totals, "month_start"))
    ).join(totals, "month_start")
    indicator_values = indicator_values.selectExpr(
        "scenario AS sheet_name", "indicator", "month_start", "indicator_value", "total"
    )
    joined = indicator_values.join(backtest, ["sheet_name", "month_start"])
    written_tables = output.write_all(
        indicator_backtest=joined.selectExpr(
            *indicator_values.columns, "pred_ensemble AS predicted"
        ),
        indicator_scores=backtest_scores(backtest, ("sheet_name",)),
        indicator_choices=indicators.choices(),
    )
    return written_tables["indicator_backtest"]


def custom_indicator_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Detect each macro sheet's numeric indicators, regardless of name, and backtest the market forecast with them."""
    tables = read_tables(
        spark, data_dir, "registrations", "calendar_periods", "macro_rows"
    )
    return publish_indicator_backtest(
        *tables, OutputFolder(spark, output_dir), study, max_indicators
    )


def macro_file_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    macro_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Import user-supplied macro sheets from CSV and forecast the half-year using each scenario's indicators.

    Sheets are read from ``macro_dir`` (default: ``<data_dir>/macro_sheets``) and written to ``macro_rows`` with each
    column's header and position. The result has one row per scenario, indicator and month. A sheet with no months or
    no indicators appears only in ``indicator_choices``, which records why each column was excluded.
    """
    output = OutputFolder(spark, output_dir)
    input_dir = macro_dir or f"{data_dir}/macro_sheets"
    import_result = import_folder(input_dir, "macro_rows", output, separator)
    if import_result.records is None:
        raise InputError(f"there is no macro sheet in {input_dir}")
    macro = read_table(spark, output.root.path, "macro_rows")
    indicators = SheetIndicators.of(macro)
    output.write_all(
        import_manifest=import_result.manifest, indicator_choices=indicators.choices()
    )

    valid_macro = macro.join(
        indicators.names().selectExpr("scenario AS sheet_name"),
        "sheet_name",
        "left_semi",
    )
    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    scenario_totals = ScenarioTotals(
        register, periods, valid_macro, study, follow_indicators=True
    )
    require_test_year(scenario_totals.timeline, study)
    columns = (
        "scenario",
        "place",
        "month_start",
        "indicator",
        "indicator_value",
        *TOTAL_COLUMNS,
    )
    return scenario_totals.publish_totals(
        output.subfolder("indicator_paths"),
        indicators.unfold(scenario_totals.horizon()).select(*columns),
    )
