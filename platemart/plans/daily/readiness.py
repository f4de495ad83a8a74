"""Data quality checks on the published modelling tables, run before forecasting."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platemart.errors import InputError
from platemart.operators.checks import missing_columns
from platemart.plans.daily.calendar import CALENDAR_FEATURES
from platemart.plans.daily.modelling_tables import (
    SPLITS,
    TRANSACTION_COLUMNS,
    publish_daily,
    publish_forecast_template,
    publish_transactions,
)
from platemart.plans.daily.series import MEASURES, build_market_features
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, MARKETS, Study
from platemart.sources.literals import create_literal_df
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked
from platemart.sources.workspace import materialize

log = logging.getLogger(__name__)

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
READY, FIX, BLOCKED = "READY", "FIX", "BLOCKED"

# At or above this percentage of zero-sales days, daily models have little signal to train on.
ZERO_DAYS_WARNING_PCT = 35
# Maximum number of failed checks for a FIX verdict; any more gives BLOCKED.
MAX_FIXABLE_FAILURES = 2

_DAILY_COUNTS = {
    "daily_rows": "count(*)",
    **{f"{name}_rows": f"count_if(split_name = '{name}')" for name in SPLITS},
    **{
        f"{market.lower()}_rows": f"count_if(marche = '{market}')" for market in MARKETS
    },
}


def _overlap_flag_sql(split_a: str, split_b: str) -> str:
    def ends_on_or_after_start(end_split: str, start_split: str) -> str:
        return f"max(IF(split_name = '{end_split}', jour, NULL)) >= min(IF(split_name = '{start_split}', jour, NULL))"

    return f"IF({ends_on_or_after_start(split_a, split_b)} AND {ends_on_or_after_start(split_b, split_a)}, 1, 0)"


_DAILY_METRICS = _DAILY_COUNTS | {
    "ventes_coverage_pct": "try_divide(100 * count(ventes), count(*))",
    "zero_days_pct": "try_divide(100 * count_if(ventes = 0), count(*))",
    "split_overlaps": " + ".join(_overlap_flag_sql(*pair) for pair in pairwise(SPLITS)),
}


@dataclass(frozen=True)
class _TableProfile:
    """Missing columns and metrics from one scan of a published table. ``figures`` is None if the table is unreadable."""

    absent_columns: list[str]
    figures: dict | None

    def check(
        self,
        name: str,
        predicate: Callable[[dict], bool] | None = None,
        otherwise: str = WARN,
    ) -> tuple:
        """Return a (name, value, status) report row. Without a ``predicate``, the metric is informational only."""
        if self.figures is None:
            return name, None, FAIL
        return (
            name,
            self.figures[name],
            PASS if predicate is None or predicate(self.figures) else otherwise,
        )


def _profile_table(
    folder: OutputFolder,
    name: str,
    columns: tuple[str, ...],
    metric_exprs: dict[str, str],
) -> _TableProfile:
    try:
        df = folder.read(name)
        missing = missing_columns(df, columns)
        padded_df = df.withColumns({column: lit(None) for column in missing})
        return _TableProfile(
            missing,
            dict(
                zip(metric_exprs, padded_df.selectExpr(*metric_exprs.values()).first())
            ),
        )
    except (InputError, PySparkException, Py4JJavaError) as error:
        log.error("table %s cannot be read: %s", name, str(error).partition("\n")[0])
        return _TableProfile(list(columns), None)


def audit_tables(folder: OutputFolder, output: OutputFolder) -> DataFrame:
    """Validate the modelling tables in ``folder`` and write the ``readiness`` table. Unreadable tables fail their checks."""
    daily_columns = ("jour", "marche", *MEASURES, "est_ramadan", "split_name")
    future_columns = ("jour", "marche", *CALENDAR_FEATURES, "ventes")
    daily_profile, transaction_profile, future_profile = profiles = run_concurrently(
        folder.spark,
        lambda: _profile_table(folder, "daily_features", daily_columns, _DAILY_METRICS),
        lambda: _profile_table(
            folder,
            "transaction_features",
            TRANSACTION_COLUMNS,
            {"transaction_rows": "count(*)"},
        ),
        lambda: _profile_table(
            folder,
            "daily_future",
            future_columns,
            {"future_rows": "count(*)", "known": "count(ventes)"},
        ),
    )
    missing = [column for profile in profiles for column in profile.absent_columns]
    checks = [
        *map(daily_profile.check, _DAILY_COUNTS),
        transaction_profile.check("transaction_rows"),
        ("missing_columns", len(missing), FAIL if missing else PASS),
        daily_profile.check(
            "ventes_coverage_pct", lambda metrics: metrics["ventes_coverage_pct"] == 100
        ),
        daily_profile.check(
            "zero_days_pct",
            lambda metrics: metrics["daily_rows"]
            and metrics["zero_days_pct"] < ZERO_DAYS_WARNING_PCT,
        ),
        daily_profile.check(
            "split_overlaps",
            lambda metrics: metrics["split_overlaps"] == 0,
            otherwise=FAIL,
        ),
        future_profile.check("future_rows", lambda metrics: metrics["known"] > 0),
    ]
    failures, warnings = (
        [name for name, _, status in checks if status == level]
        for level in (FAIL, WARN)
    )
    verdict = (
        BLOCKED if len(failures) > MAX_FIXABLE_FAILURES else FIX if failures else READY
    )
    output.report(
        "readiness",
        verdict=verdict,
        problems=failures,
        warnings=warnings,
        missing_columns=missing,
    )
    rows = [*checks, ("verdict", len(failures), verdict)]
    report_df = create_literal_df(
        folder.spark, rows, "check_name string, measured double, status string"
    )
    return output.write("readiness", report_df)


def publish_modelling_tables(
    registrations: DataFrame, periods: DataFrame, output: OutputFolder, study: Study
) -> None:
    """Write the daily, transaction and future tables, aggregating daily sales only once."""

    def publish_historical_tables() -> None:
        daily_df = materialize(build_market_features(registrations))
        run_concurrently(
            output.spark,
            lambda: publish_daily(daily_df, periods, output, study),
            lambda: publish_transactions(registrations, daily_df, output),
        )

    run_concurrently(
        output.spark,
        publish_historical_tables,
        lambda: publish_forecast_template(periods, output, study),
    )


def readiness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    publish: bool = False,
) -> DataFrame:
    """Validate the modelling tables in ``output_dir`` and report whether they are ready for forecasting.

    The audit does not modify the tables. They are built first only if ``publish`` is set or if no ``output_dir`` is
    given, in which case a new folder is used.
    """
    output = OutputFolder(spark, output_dir)
    if publish or not output_dir:
        registrations, periods = (
            read_checked(spark, data_dir, name)
            for name in ("registrations", "calendar_periods")
        )
        publish_modelling_tables(registrations, periods, output, study)
    return audit_tables(output, output)
