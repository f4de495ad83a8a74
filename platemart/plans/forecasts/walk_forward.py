"""Walk-forward backtest of the half-year forecast from quarterly origins."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from platemart.functions.dates import in_years, month_range, shift_month
from platemart.functions.numeric import snap
from platemart.operators.accuracy import blend_forecasts, score_table
from platemart.operators.forecasting import MONTHLY_MODELS, Timeline, forecast_series
from platemart.plans.filed.figures import aggregate_market_forecasts, read_baseline
from platemart.plans.forecasts.many_series import build_sales_series
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_tables
from platemart.sources.workspace import materialize

SERIES_KEYS = ("societe", "marche")
COMPARED_FORECASTS = ("predicted", "filed", "last_year")


def get_quarterly_origins(study: Study) -> list[date]:
    """Return the quarter starts, from the validation year onward, whose full horizon falls within the history."""
    return month_range(
        study.validation_start, shift_month(study.forecast_start, -study.horizon)
    )[::3]


def _forecast_from_origin(
    series: DataFrame, first: date, origin: date, periods: DataFrame, horizon: int
) -> DataFrame:
    """Forecast each series with sales before ``origin``, training only on the history before that month."""
    timeline = Timeline(
        first, origin, shift_month(origin, -1), shift_month(origin, horizon - 1)
    )
    n_history = max(timeline.n_history, 0)
    split_series = series.selectExpr(
        *SERIES_KEYS,
        f"slice(history, {n_history + 1}, {horizon}) AS outcome",
        f"slice(history, 1, {n_history}) AS history",
    )
    forecasts = forecast_series(
        split_series.filter("array_max(history) > 0"),
        timeline,
        list(MONTHLY_MODELS),
        periods,
    )
    return forecasts.select(
        *SERIES_KEYS,
        lit(origin).alias("origin_month"),
        "month_start",
        expr(f"outcome[int(months_between(month_start, DATE'{origin}'))] AS actual"),
        col("year_earlier").alias("last_year"),
        blend_forecasts("seasonal_naive").alias("predicted"),
    )


def walk_forward_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Backtest each company and market from quarterly origins, alongside submitted forecasts and prior-year sales.

    Both models are refitted at each origin on the preceding months; a series that neither can fit falls back to its
    calendar-month means. Scores are published per origin and per company. ``filed`` is scored only on submitted months.
    """
    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    series, timeline = build_sales_series(register, SERIES_KEYS, [], study)
    run_backtest = partial(
        _forecast_from_origin,
        materialize(series),
        timeline.first,
        periods=periods,
        horizon=study.horizon,
    )
    backtests = run_concurrently(
        spark,
        *(partial(run_backtest, origin) for origin in get_quarterly_origins(study)),
    )

    baseline = read_baseline(
        spark, data_dir, in_years("month_start", study.validation_year, study.test_year)
    )
    submitted = aggregate_market_forecasts(baseline).select(
        *SERIES_KEYS, "month_start", snap("forecast").alias("filed")
    )
    forecasts = reduce(DataFrame.union, backtests).join(
        submitted, [*SERIES_KEYS, "month_start"], "left"
    )
    output = OutputFolder(spark, output_dir)
    results = output.write(
        "walk_forward",
        forecasts.select(
            *SERIES_KEYS,
            "origin_month",
            "month_start",
            "actual",
            "last_year",
            "filed",
            "predicted",
        ),
    )
    score_by = partial(
        score_table, results, {name: ("actual", name) for name in COMPARED_FORECASTS}
    )
    output.write_all(
        origin_scores=score_by(["origin_month"]), company_scores=score_by(["societe"])
    )
    return results
