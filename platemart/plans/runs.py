"""Multi-stage pipelines that start from the raw workbooks. Rerunning with the same output folder resumes a run."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platemart.errors import InputError, InsufficientDataError
from platemart.functions.text import category
from platemart.operators.sales import count_by, sales
from platemart.plans.daily.modelling_tables import DAILY_COLUMNS
from platemart.plans.daily.readiness import (
    READY,
    audit_tables,
    publish_modelling_tables,
)
from platemart.plans.enrichment.enriched import (
    ENRICHED_COLUMNS,
    LOOKUP_TABLES,
    publish_enriched,
    read_lookups,
)
from platemart.plans.enrichment.segments import SEGMENT_LEVELS
from platemart.plans.filed.scenarios import publish_scenario_report
from platemart.plans.forecasts.daily_models import publish_monthly_forecasts
from platemart.plans.forecasts.market_split import publish_market_forecast
from platemart.plans.forecasts.scenario_runs import publish_scenario_runs
from platemart.plans.intake.macro import is_scenario, row_month
from platemart.plans.intake.yearly_files import to_register_schema, publish_cleaned
from platemart.plans.market.exploration import explore_enriched
from platemart.plans.mining.associations import publish_day_rules
from platemart.plans.mining.brands import brand_families, publish_brand_clusters
from platemart.plans.mining.type_codes import (
    cluster_codes,
    publish_code_clusters,
    label_clusters_by_volume,
)
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, FILTER_ALL, Study
from platemart.sources.literals import create_literal_df
from platemart.sources.outputs import OutputFolder, StageTracker
from platemart.sources.tables import REGISTRATION_SCHEMA, read_checked

log = logging.getLogger(__name__)

REFRESH_INPUTS = ("workbook_rows", *LOOKUP_TABLES)
STUDY_INPUTS = (*REFRESH_INPUTS, "calendar_periods", "macro_rows")


def _refresh_register(stages: StageTracker, data_dir: str, study: Study) -> DataFrame:
    """Clean and enrich the register, and return it with the free-text market label replaced by the resolved market."""
    spark = stages.output.spark

    def clean(output: OutputFolder) -> None:
        publish_cleaned(read_checked(spark, data_dir, "workbook_rows"), output, study)

    def enrich(output: OutputFolder) -> None:
        cleaned_df = stages.finished["cleaning"].read(
            "cleaned_registrations", list(REGISTRATION_SCHEMA)
        )
        publish_enriched(
            to_register_schema(cleaned_df), read_lookups(spark, data_dir), output
        )

    stages.run("cleaning", clean)
    enriched_df = stages.run("enrichment", enrich).read(
        "enriched_registrations", ENRICHED_COLUMNS
    )
    return enriched_df.withColumn("march", col("type_marche"))


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Clean and enrich the yearly files, then count monthly sales by market, segment and group, in resumable stages."""
    stages = StageTracker(
        OutputFolder(spark, output_dir), data_dir, REFRESH_INPUTS, study
    )
    register = _refresh_register(stages, data_dir, study)
    group_keys = ("month_start", "type_marche", "segment", "groupe")
    sales_output = stages.run(
        "monthly_sales",
        lambda output: output.write(
            "monthly_sales", count_by(sales(register), *group_keys)
        ),
    )
    return sales_output.read("monthly_sales", group_keys)


@dataclass(frozen=True)
class _AnalysisStages:
    """The stages downstream of enrichment. Independent stages run concurrently."""

    stages: StageTracker
    register: DataFrame
    periods: DataFrame
    macro: DataFrame
    study: Study

    def run(self) -> None:
        self.stages.run_all(
            exploration=self._explore,
            clusters=self._cluster,
            features=self._build_features,
        )
        self.stages.run("readiness", self._check_readiness)
        self.stages.run_all(
            market_forecast=self._forecast_market,
            daily_forecast=self._forecast_days,
            rules=self._mine_rules,
            scenarios=self._forecast_scenarios,
        )
        if "scenarios" in self.stages.finished:
            self.stages.run("scenario_report", self._report_scenarios)

    def _daily_features(self) -> DataFrame:
        return self.stages.finished["features"].read("daily_features", DAILY_COLUMNS)

    def _explore(self, output: OutputFolder) -> None:
        explore_enriched(self.register, output, self.study)

    def _cluster(self, output: OutputFolder) -> None:
        clusters, _ = run_concurrently(
            output.spark,
            lambda: cluster_codes(self.register),
            lambda: publish_brand_clusters(brand_families(self.register), output),
        )
        publish_code_clusters(clusters, output)
        output.write("cluster_volumes", label_clusters_by_volume(clusters))

    def _build_features(self, output: OutputFolder) -> None:
        publish_modelling_tables(self.register, self.periods, output, self.study)

    def _check_readiness(self, output: OutputFolder) -> None:
        checks = audit_tables(self.stages.finished["features"], output)
        if checks.filter("check_name = 'verdict'").first().status != READY:
            raise InputError(
                "the modelling tables are not ready; the readiness report lists the problems"
            )

    def _forecast_market(self, output: OutputFolder) -> None:
        publish_market_forecast(
            self.register, self.periods, self.macro, output, self.study
        )

    def _forecast_days(self, output: OutputFolder) -> None:
        publish_monthly_forecasts(
            self._daily_features(), self.periods, output, self.study
        )

    def _mine_rules(self, output: OutputFolder) -> None:
        publish_day_rules(self._daily_features(), output)

    def _forecast_scenarios(self, output: OutputFolder) -> None:
        if self.macro.filter(is_scenario() & row_month().isNotNull()).isEmpty():
            raise InsufficientDataError("no macro sheet is named as a scenario")
        counts = count_by(sales(self.register), "month_start", *SEGMENT_LEVELS)
        segment_counts = counts.withColumns(
            {level: category(level) for level in SEGMENT_LEVELS}
        )
        publish_scenario_runs(
            self.register, segment_counts, self.periods, self.macro, output, self.study
        )

    def _report_scenarios(self, output: OutputFolder) -> None:
        totals = self.stages.finished["scenarios"].read(
            "scenario_forecast", ("scenario", "month_start", "prev_total")
        )
        market_forecast = totals.withColumns(
            {"societe": lit(FILTER_ALL), "forecast": col("prev_total")}
        )
        publish_scenario_report(market_forecast, output)


def _build_run_inventory(stages: StageTracker) -> DataFrame:
    """List every skipped stage and every published table with its row count, without reading any table columns."""
    spark = stages.output.spark
    skipped_rows = [
        (stage, None, None, reason) for stage, reason in sorted(stages.skipped.items())
    ]
    inventory_dfs = [
        create_literal_df(
            spark,
            skipped_rows,
            "stage string, table_name string, n_rows bigint, skipped_because string",
        )
    ]
    for stage, folder in sorted(stages.finished.items()):
        for table_name in folder.table_names():
            table_df = spark.read.schema("unread int").parquet(
                folder.table(table_name).path
            )
            inventory_dfs.append(
                table_df.selectExpr(f"'{stage}'", f"'{table_name}'", "count(*)", "NULL")
            )
    return reduce(DataFrame.union, inventory_dfs)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the whole study, from the raw files to forecasts, clusters and rules, and list the published tables.

    An analysis with insufficient data is skipped and listed with the reason instead of failing the run.
    """
    stages = StageTracker(
        OutputFolder(spark, output_dir), data_dir, STUDY_INPUTS, study
    )
    periods = read_checked(spark, data_dir, "calendar_periods")
    macro = read_checked(spark, data_dir, "macro_rows")
    _AnalysisStages(
        stages, _refresh_register(stages, data_dir, study), periods, macro, study
    ).run()
    return _build_run_inventory(stages)
