"""Daily forecasting models, refitted for each target year. Each (series, model, year) fit runs in its own task."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import BooleanType, NumericType

from platemart.operators.boosting import fit_boosted_trees
from platemart.operators.linear_models import seasonal_ar, trend_and_seasons
from platemart.settings import MARKETS

LEARNING_RATE = 0.05


def _forecast_weekly_ar(sold: np.ndarray, calendar: np.ndarray) -> np.ndarray:
    return seasonal_ar(sold[None], calendar, season=7, memory=52)[0]


def _forecast_trend(sold: np.ndarray, calendar: np.ndarray) -> np.ndarray:
    return trend_and_seasons(sold[None], calendar, harmonics={365.25: 10, 7: 3})[0]


def _forecast_boosted_trees(
    sold: np.ndarray, calendar: np.ndarray, n_trees: int
) -> np.ndarray:
    return fit_boosted_trees(
        calendar[: len(sold)], sold, n_trees, LEARNING_RATE
    ).predict(calendar[len(sold) :])


# List the slowest model first so that its tasks are scheduled first.
DAILY_MODELS = {
    "boosted": _forecast_boosted_trees,
    "trend": _forecast_trend,
    "seasonal_ar": _forecast_weekly_ar,
}


def forecast_with_fallback(
    model: Callable, sold: np.ndarray, calendar: np.ndarray
) -> np.ndarray:
    """Forecast the ``calendar`` days after ``sold``, clipped at 0. Use the training mean if the model fails."""
    if not len(sold):
        return np.zeros(len(calendar))
    fallback = np.full(len(calendar) - len(sold), sold.mean())
    try:
        predicted = model(sold, calendar)
    except np.linalg.LinAlgError:
        return fallback
    return predicted.clip(0) if np.isfinite(predicted).all() else fallback


def select_shared_features(
    candidates: Sequence[str], history: DataFrame, template: DataFrame
) -> list[str]:
    """Return the ``candidates`` that are numeric or boolean in both tables; the models cannot use any others."""
    history_features, template_features = (
        {
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType | BooleanType)
        }
        for df in (history, template)
    )
    return [
        name
        for name in candidates
        if name in history_features and name in template_features
    ]


def _replicate_per_fit(
    days: DataFrame, models: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Replicate the days through the end of each ``year`` per ``model_name``, with one partition (``task``) per fit."""
    fit_structs = [
        f"named_struct('model_name', '{model}', 'year', {year})"
        for model in models
        for year in years
    ]
    market_index = array_position(lit(list(MARKETS)), col("marche")).cast("int") - 1
    return (
        days.selectExpr(
            "*", f"posexplode(array({', '.join(fit_structs)})) AS (fit_no, fit)"
        )
        .select(
            *days.columns,
            "fit.*",
            (col("fit_no") * len(MARKETS) + market_index).alias("task"),
        )
        .where("year(jour) <= year")
        .repartitionById(len(fit_structs) * len(MARKETS), "task")
    )


def predict_days(
    history: DataFrame,
    template: DataFrame,
    candidate_features: Sequence[str],
    models: Sequence[str],
    years: Sequence[int],
    n_trees: int,
) -> DataFrame:
    """Return ``actual`` and ``predicted`` per model, market and day of ``years``, training on the preceding days.

    ``template`` is the date spine from the first training day to the last forecast day, and ``history`` has ``ventes``
    for a contiguous range of it. The last year is the forecast horizon and has no actuals.
    """
    features = select_shared_features(candidate_features, history, template)
    forecasters = DAILY_MODELS | {
        "boosted": partial(_forecast_boosted_trees, n_trees=n_trees)
    }

    def fit_predict(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, model_name, year = key
        pdf = pdf.sort_values("jour")
        is_holdout = pd.DatetimeIndex(pdf.jour).year == year
        is_training = pdf.actual.notna().to_numpy() & ~is_holdout
        calendar = pdf[features].fillna(0).to_numpy(float)[is_training.argmax() :]
        predicted = forecast_with_fallback(
            forecasters[model_name], pdf.actual[is_training].to_numpy(), calendar
        )
        holdout = pdf.loc[is_holdout, ["model_name", "marche", "jour", "actual"]]
        return holdout.assign(predicted=predicted[-len(holdout) :])

    actuals = history.where(f"year(jour) < {max(years)}").selectExpr(
        "jour", "marche", "ventes AS actual"
    )
    days = template.select("jour", "marche", *features).join(
        actuals, ["jour", "marche"], "left"
    )
    schema = (
        "model_name string, marche string, jour date, actual double, predicted double"
    )
    return (
        _replicate_per_fit(days, models, years)
        .groupBy("task", "model_name", "year")
        .applyInPandas(fit_predict, schema)
    )
