"""Backtest and forecast any number of monthly time series.

Spark aggregates each series into one row that holds its history as an array. Rows are passed to the models in Arrow
batches, and each batch is fitted with a few matrix multiplications.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, pandas_udf

from platemart.functions.dates import month_index_of_date, month_range
from platemart.functions.numeric import EPSILON
from platemart.operators.linear_models import seasonal_ar, trend_and_seasons
from platemart.operators.periods import ramadan_days
from platemart.operators.series import monthly_array

MONTHLY_MODELS = {
    "seasonal_ar": partial(seasonal_ar, season=12, memory=3),
    "trend": partial(trend_and_seasons, harmonics={12: 6}),
}


@dataclass(frozen=True)
class Timeline:
    """History spans ``first`` to ``last``, the backtest starts at ``holdout`` and the forecast runs to ``end``."""

    first: date
    holdout: date
    last: date
    end: date

    def offset(self, month: date) -> int:
        return month_index_of_date(month) - month_index_of_date(self.first)

    @property
    def n_history(self) -> int:
        return self.offset(self.last) + 1

    @property
    def n_train(self) -> int:
        return min(max(self.offset(self.holdout), 0), self.n_history)


def build_histories(
    counts: DataFrame,
    keys: Sequence[str],
    timeline: Timeline,
    value_column: str = "ventes",
) -> DataFrame:
    """Aggregate one row per series and month into one ``history`` array per series, filling missing months with 0."""
    return counts.groupBy(*keys).agg(
        monthly_array(month_range(timeline.first, timeline.last), value_column).alias(
            "history"
        )
    )


def _calendar_regressors(periods: DataFrame, timeline: Timeline) -> np.ndarray:
    days_by_month = dict(
        ramadan_days(periods)
        .where(col("month_start").between(timeline.first, timeline.end))
        .collect()
    )
    day_counts = np.array(
        [
            days_by_month.get(month, 0)
            for month in month_range(timeline.first, timeline.end)
        ],
        dtype=float,
    )
    return np.column_stack([day_counts, day_counts > 0])


def _backtest_and_forecast(
    model: Callable, history: np.ndarray, regressors: np.ndarray, n_train: int
) -> np.ndarray:
    """Return the holdout predictions (fitted on the training months), then the forecast (fitted on all history)."""
    try:
        predictions = np.hstack(
            [
                model(history[:, :n_train], regressors[: history.shape[1]]),
                model(history, regressors),
            ]
        )
    except np.linalg.LinAlgError:
        if len(history) == 1:
            return np.full((1, len(regressors) - n_train), np.nan)
        return np.vstack(
            [
                _backtest_and_forecast(model, series[None], regressors, n_train)
                for series in history
            ]
        )
    return np.where(
        np.isfinite(predictions),
        np.where(predictions < EPSILON, 0.0, predictions),
        np.nan,
    )


def _model_prediction_column(
    model: Callable, calendar: np.ndarray, n_train: int, has_indicators: bool
) -> Column:
    @pandas_udf("array<double>")
    def fit_batch(history: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _backtest_and_forecast(
                    model, np.stack(history).astype(float), calendar, n_train
                )
            )
        )

    @pandas_udf("array<double>")
    def fit_per_series(history: pd.Series, indicators: pd.Series) -> pd.Series:
        predictions = []
        for values, monthly_indicators in zip(history, indicators):
            observed = (
                np.zeros((1, 0))
                if monthly_indicators is None
                else np.nan_to_num(np.stack(monthly_indicators))
            )
            forward_filled = observed[
                np.minimum(np.arange(len(calendar)), len(observed) - 1)
            ]
            predictions.extend(
                _backtest_and_forecast(
                    model,
                    values[None].astype(float),
                    np.hstack([calendar, forward_filled]),
                    n_train,
                )
            )
        return pd.Series(predictions)

    return (
        fit_per_series("history", "indicators")
        if has_indicators
        else fit_batch("history")
    )


def _seasonal_naive_sql(timeline: Timeline) -> str:
    def array_mean_sql(array_sql: str) -> str:
        return f"try_divide(aggregate({array_sql}, 0D, (sum, value) -> sum + value), size({array_sql}))"

    same_month_sql = "filter(history, (value, place) -> (step - place) % 12 = 0)"
    return f"""IF(step < {timeline.n_history},
                  coalesce(get(history, step - 12), {array_mean_sql(f"slice(history, 1, {timeline.n_train})")}),
                  coalesce({array_mean_sql(same_month_sql)}, {array_mean_sql("history")}))"""


def forecast_series(
    series: DataFrame,
    timeline: Timeline,
    models: Sequence[str] = (),
    periods: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return one row per series and month from ``since`` (default: the holdout start) to the end of the timeline.

    ``series`` comes from :func:`build_histories` and may have ``indicators``, one array of extra regressors per
    history month, which are forward-filled over the forecast horizon. The output has ``actual``, ``year_earlier``,
    the ``seasonal_naive`` baseline, one column per model (null if it cannot be fitted) and the month's indicators.
    """
    keys = [name for name in series.columns if name not in ("history", "indicators")]
    if models:
        calendar = _calendar_regressors(periods, timeline)
        has_indicators = "indicators" in series.columns
        prediction_columns = {
            name: _model_prediction_column(
                MONTHLY_MODELS[name], calendar, timeline.n_train, has_indicators
            )
            for name in models
        }
        series = series.withColumns(prediction_columns)
    indicator_exprs = [
        "get(indicators, least(step, size(indicators) - 1)) AS indicators"
    ] * ("indicators" in series.columns)
    steps_sql = f"sequence({timeline.offset(since or timeline.holdout)}, {timeline.offset(timeline.end)})"
    return series.withColumn("step", explode(expr(steps_sql))).selectExpr(
        *keys,
        f"add_months(DATE'{timeline.first}', step) AS month_start",
        f"IF(step < {timeline.n_history}, coalesce(get(history, step), 0), NULL) AS actual",
        "coalesce(get(history, step - 12), 0) AS year_earlier",
        f"{_seasonal_naive_sql(timeline)} AS seasonal_naive",
        *(
            f"nanvl(get({name}, step - {timeline.n_train}), NULL) AS {name}"
            for name in models
        ),
        *indicator_exprs,
    )
