"""Forecast error metrics, ensembles and prediction intervals. Operands are column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from platemart.functions.formats import accuracy_status
from platemart.functions.numeric import EPSILON, at_least, as_column, snap

ENSEMBLE = "ensemble"

# Weights of the two monthly models in the blended forecast.
BLEND_WEIGHTS = {"seasonal_ar": 0.6, "trend": 0.4}

# Half-width of each prediction interval, in standard deviations of the backtest residuals.
INTERVAL_Z_SCORES = {80: 1.28, 95: 1.96}

# Interval bounds as multiples of the forecast, for forecasts that have no residuals.
FIXED_INTERVAL_FACTORS = {
    "lower80": 0.9,
    "upper80": 1.1,
    "lower95": 0.8,
    "upper95": 1.2,
}


def blend_forecasts(fallback: Column | str) -> Column:
    """Return the weighted mean of ``seasonal_ar`` and ``trend``, else whichever is non-null, else ``fallback``."""
    weighted_sql = " + ".join(
        f"{weight}D * {model}" for model, weight in BLEND_WEIGHTS.items()
    )
    return coalesce(expr(weighted_sql), *BLEND_WEIGHTS, as_column(fallback))


def with_ensemble(
    predictions: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Add an ``ensemble`` model whose ``predicted`` is the mean of the available models for the same ``keys``.

    ``extra_aggs`` are aggregate expressions for any other columns to keep.
    """
    exploded = predictions.withColumn(
        "model_name", explode(array("model_name", lit(ENSEMBLE)))
    )
    extra_columns = (column.alias(name) for name, column in extra_aggs.items())
    return exploded.groupBy(*keys, "model_name").agg(
        avg("predicted").alias("predicted"), *extra_columns
    )


def error_metrics(
    actual: str, predicted: str, condition: str = "true"
) -> dict[str, Column]:
    """Return ``mae``, ``rmse``, ``bias``, ``smape`` and ``mape`` aggregates over the rows matching ``condition``.

    sMAPE and MAPE skip rows with a zero denominator and are 0 if no rows remain.
    """
    error = f"IF({condition}, ({predicted}) - ({actual}), NULL)"

    def percentage_error_sql(scale: int, denominator: str) -> str:
        return f"coalesce({scale} * avg(try_divide(abs({error}), IF({denominator} < {EPSILON}, 0, {denominator}))), 0D)"

    metrics = {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg(pow({error}, 2)))",
        "bias": f"avg({error})",
        "smape": percentage_error_sql(200, f"abs({predicted}) + abs({actual})"),
        "mape": percentage_error_sql(100, f"abs({actual})"),
    }
    return {name: snap(expression) for name, expression in metrics.items()}


def backtest_metric_columns(
    actual: str, predicted: str, prefix: str = ""
) -> list[Column]:
    """Return the aggregates reported for a backtest: MAE, RMSE and sMAPE."""
    metrics = error_metrics(actual, predicted)
    return [metrics[name].alias(prefix + name) for name in ("mae", "rmse", "smape")]


def score_table(
    backtest: DataFrame, pairs: dict[str, tuple[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute backtest metrics per ``keys`` and ``name`` for each (actual, predicted) pair that has predictions."""
    stack_args = ", ".join(
        f"'{name}', double({actual}), double({predicted})"
        for name, (actual, predicted) in pairs.items()
    )
    unpivoted = backtest.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS (name, actual, predicted)"
    )
    return (
        unpivoted.filter("predicted IS NOT NULL")
        .groupBy(*keys, "name")
        .agg(*backtest_metric_columns("actual", "predicted"))
    )


def compare_models(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute validation MAPE, test MAPE, test RMSE and status per ``model_name``, including the ensemble.

    ``monthly`` has ``fold``, ``actual`` and ``predicted``. The ensemble is assigned the mean validation MAPE
    of its members, and its status is never worse than ``close``.
    """
    validation_metrics = error_metrics("actual", "predicted", "fold = 'validation'")
    test_metrics = error_metrics("actual", "predicted", "fold = 'test'")
    scores = monthly.groupBy(*keys, "model_name").agg(
        validation_metrics["mape"].alias("mape_val"),
        test_metrics["mape"].alias("mape_test"),
        test_metrics["rmse"].alias("rmse"),
    )
    is_member = col("model_name") != ENSEMBLE
    member_mape = when(is_member, col("mape_val"))
    status = accuracy_status("mape_test")
    return scores.withColumns(
        {
            "mape_val": coalesce(
                member_mape, avg(member_mape).over(Window.partitionBy(*keys))
            ),
            "status": when(is_member | (status == "reached"), status).otherwise(
                "close"
            ),
        }
    )


def with_forecast_errors(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each month's ``gap`` (``forecast - actual``) and ``gap_rank``, and each series' ``mape`` and ``bias``.

    ``mape`` is null if any actual in the series is 0.
    """
    series_window = Window.partitionBy(*keys)
    mape = 100 * avg(F.abs(try_divide("gap", "actual"))).over(series_window)
    return monthly.withColumn("gap", snap("forecast - actual")).withColumns(
        {
            "gap_rank": row_number().over(
                series_window.orderBy(expr("-round(abs(gap), 6)"), "month_start")
            ),
            "mape": when(bool_and(col("actual") != 0).over(series_window), mape),
            "bias": snap(avg("gap").over(series_window)),
        }
    )


def with_prediction_intervals(
    df: DataFrame, forecast: str, residual: Column, keys: Sequence[str]
) -> DataFrame:
    """Add ``sigma`` and the 80% and 95% prediction intervals around ``forecast``.

    ``residual`` is non-null on a series' backtest rows. ``sigma`` defaults to 1 if the residuals have no variance.
    """
    stddev = stddev_pop(residual).over(Window.partitionBy(*keys))
    bounds = {}
    for level, z_score in INTERVAL_Z_SCORES.items():
        bounds[f"lower{level}"] = snap(at_least(f"{forecast} - {z_score} * sigma"))
        bounds[f"upper{level}"] = snap(f"{forecast} + {z_score} * sigma")
    return df.withColumn(
        "sigma", when(stddev >= EPSILON, stddev).otherwise(1.0)
    ).withColumns(bounds)


def fixed_interval_columns(forecast: str) -> dict[str, Column]:
    """Return prediction interval bounds as fixed percentages of ``forecast``."""
    return {
        name: snap(f"{factor} * {forecast}")
        for name, factor in FIXED_INTERVAL_FACTORS.items()
    }
