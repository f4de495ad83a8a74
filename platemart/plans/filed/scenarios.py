"""Compare forecasts across macroeconomic scenarios."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    format_string,
    greatest,
    isnotnull,
    least,
    regexp_replace,
    try_element_at,
    when,
)

from platemart.errors import InsufficientDataError
from platemart.functions.dates import in_years
from platemart.functions.formats import format_percent
from platemart.functions.numeric import percent, snap
from platemart.plans.filed.figures import (
    aggregate_company_forecasts,
    get_latest_filed_forecasts,
    read_baseline,
    forward_filled_forecast,
)
from platemart.plans.intake.macro import SheetIndicators, is_scenario
from platemart.session import run_concurrently
from platemart.settings import BASELINE, DEFAULT_STUDY, SCENARIOS, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

# Heuristic shares for splitting a total forecast between the markets.
MARKET_SPLIT = {"prev_vp": 0.78, "prev_vu": 0.22}


def align_scenario_months(forecasts: DataFrame) -> DataFrame:
    """Expand each scenario to every month present in any of the company's scenarios, forward-filling the forecast."""
    company_months = collect_set("month_start").over(Window.partitionBy("societe"))
    aligned_df = (
        forecasts.withColumn("months", company_months)
        .groupBy("societe", "scenario")
        .agg(
            F.expr("first(months) AS months"),
            F.expr("map_from_entries(collect_list((month_start, forecast))) AS own"),
        )
        .selectExpr("societe", "scenario", "own", "explode(months) AS month_start")
        .withColumn("forecast", try_element_at("own", "month_start"))
    )
    return aligned_df.withColumn(
        "forecast", forward_filled_forecast("societe", "scenario")
    ).drop("own")


def compute_half_year_totals(monthly_df: DataFrame) -> DataFrame:
    """Compute the total per company and scenario, rounded to whole vehicles, and its difference from the baseline."""
    totals = monthly_df.groupBy("societe", "scenario").agg(
        F.expr("round(sum(forecast), 6) AS exact")
    )
    baseline = F.max(when(col("scenario") == BASELINE, col("exact"))).over(
        Window.partitionBy("societe")
    )
    return (
        totals.withColumns(
            {"s1_total": F.expr("bigint(bround(exact))"), "baseline": baseline}
        )
        .withColumn("diff_abs", F.expr("s1_total - bigint(bround(baseline))"))
        .select(
            "societe",
            "scenario",
            "s1_total",
            "diff_abs",
            snap(percent("diff_abs", "baseline")).alias("diff_pct"),
        )
    )


def _format_summary_lines(totals: DataFrame) -> DataFrame:
    diff_text = concat_ws(
        ", ",
        format_string("%+,d vs baseline", "diff_abs"),
        format_percent("diff_pct", signed=True),
    )
    show_diff = isnotnull("diff_abs") & (col("scenario") != BASELINE)
    line = concat_ws(
        " ",
        format_string(
            "%s, scenario %s: %,d vehicles", "societe", "scenario", "s1_total"
        ),
        when(show_diff, format_string("(%s)", diff_text)),
    )
    return totals.sortWithinPartitions("societe", "scenario").select(
        regexp_replace(line, r"\R", " ")
    )


def _pivot_scenarios(monthly_df: DataFrame) -> DataFrame:
    """Pivot to one ``total_<scenario>`` column per scenario. Names that differ only in case get a numeric suffix."""
    pivoted_df = (
        monthly_df.groupBy("societe", "month_start").pivot("scenario").sum("forecast")
    )
    names = [f"total_{scenario}".lower() for scenario in pivoted_df.columns[2:]]
    unique_names = [
        name if names.index(name) == index else f"{name}_{index}"
        for index, name in enumerate(names)
    ]
    return pivoted_df.toDF("societe", "month_start", *unique_names)


def publish_scenario_report(forecasts: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the summary table, monthly table and text summary from a ``forecast`` per company, scenario and month."""
    monthly_df = materialize(align_scenario_months(forecasts))
    if monthly_df.isEmpty():
        raise InsufficientDataError("there is no scenario forecast to report on")
    totals = compute_half_year_totals(monthly_df)
    summary, _, _ = run_concurrently(
        output.spark,
        lambda: output.write("scenario_summary", totals),
        lambda: output.write("scenario_months", _pivot_scenarios(monthly_df)),
        lambda: output.publish(
            "scenario_summary.txt", _format_summary_lines(totals).write.text
        ),
    )
    return summary


def scenario_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish each company's half-year total under every filed scenario, with the difference from its baseline."""
    filed_forecasts = read_table(spark, data_dir, "filed_forecasts")
    filed_forecasts = filed_forecasts.filter(
        col("month_start").between(study.forecast_start, study.last_forecast_month)
    )
    return publish_scenario_report(
        aggregate_company_forecasts(get_latest_filed_forecasts(filed_forecasts)),
        OutputFolder(spark, output_dir),
    )


def scenario_monthly_envelope(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot the three scenarios into columns per company and month, and add their minimum and maximum."""
    filed_forecasts = read_table(spark, data_dir, "filed_forecasts")
    filed_forecasts = filed_forecasts.filter(
        in_years("month_start", study.forecast_year) & col("scenario").isin(*SCENARIOS)
    )
    grouped = align_scenario_months(
        aggregate_company_forecasts(get_latest_filed_forecasts(filed_forecasts))
    ).groupBy("societe", "month_start")
    total_exprs = {
        f"total_{name}": f"max(forecast) FILTER (WHERE scenario = '{name}')"
        for name in SCENARIOS
    }
    pivoted_df = grouped.agg(
        *(snap(expr).alias(name) for name, expr in total_exprs.items())
    )
    return pivoted_df.withColumns(
        {"lowest": least(*total_exprs), "highest": greatest(*total_exprs)}
    )


def scenario_index_adjustment(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Scale each company's baseline by each macro scenario's latest growth index and split it using ``MARKET_SPLIT``."""
    indicators = SheetIndicators.of(
        read_table(spark, data_dir, "macro_rows").filter(is_scenario())
    )
    multipliers = indicators.multipliers(col("month_start") < study.forecast_start)
    # One small entry per manually maintained scenario sheet; the list does not grow with companies or registrations.
    scenarios = multipliers.selectExpr(
        "collect_list(struct(sheet_name, multiplier))"
    ).scalar()
    forecasts = aggregate_company_forecasts(
        read_baseline(spark, data_dir, in_years("month_start", study.forecast_year))
    )
    return (
        forecasts.withColumn("scenarios", scenarios)
        .selectExpr("societe", "month_start", "forecast", "inline(scenarios)")
        .select(
            "societe",
            "sheet_name",
            "month_start",
            "multiplier",
            snap("forecast * multiplier").alias("prev_total"),
        )
        .withColumns(
            {
                name: snap(f"{share} * prev_total")
                for name, share in MARKET_SPLIT.items()
            }
        )
    )
