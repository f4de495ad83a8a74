"""Build the enriched registrations table by applying all lookups and imputing missing values."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, year

from platemart.errors import InputError
from platemart.functions.dates import period_columns
from platemart.functions.numeric import percent
from platemart.functions.text import label, normalize_key
from platemart.operators.checks import repeated_ids
from platemart.operators.lookups import Lookup
from platemart.operators.picking import weighted_mode
from platemart.operators.sales import filter_valid_labels
from platemart.operators.statistics import (
    count_rows_by,
    count_rows_by_grouping_sets,
    value_counts,
)
from platemart.operators.volumes import volume_column
from platemart.plans.enrichment.brands import (
    GROUP_COLUMNS,
    ORIGIN_COLUMNS,
    brand_lookup,
    get_first_entry_per_brand,
    with_brand_details,
)
from platemart.plans.enrichment.filling import (
    CODE_COLUMNS,
    impute_numbers,
    impute_text,
    compute_text_modes,
    typical_numbers,
)
from platemart.plans.enrichment.market_types import build_genre_lookup, with_market_type
from platemart.plans.enrichment.segments import (
    SEGMENT_LEVELS,
    SegmentLookups,
    read_segment_lookups,
)
from platemart.session import run_concurrently
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked, read_table

LOOKUP_TABLES = (
    "type_codes",
    "brand_models",
    "brand_groups",
    "brand_origins",
    "genre_markets",
)

# Output columns, in their fixed order.
ENRICHED_COLUMNS = (
    "reg_id",
    "datv",
    "cd_typ_cons",
    "im_ri",
    "marque",
    "modele",
    "genre",
    "usage_veh",
    "cd_ville",
    "ville",
    "energie",
    "puissance",
    "type_marche",
    "societe",
    "date_mec",
    "annee",
    "mois",
    "annee_mois",
    "segment",
    "sous_segment",
    "pays_dorigine",
    "continent",
    "groupe",
    "distributeur",
)
OUTPUT_COLUMN_RENAMES = {"typ_com": "modele"}

# Input columns for the segment and brand lookups, and for market type resolution, respectively.
_VEHICLE_COLUMNS = ("typ_com", "cd_typ_cons", "marque")
_USAGE_COLUMNS = ("usage_veh", "march", "cd_genre")


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five lookup tables, validate their columns and return them by name."""
    tables = run_concurrently(
        spark, *(partial(read_checked, spark, folder, name) for name in LOOKUP_TABLES)
    )
    return dict(zip(LOOKUP_TABLES, tables))


def _segment_coverage() -> list[Column]:
    """Return aggregate expressions that count the rows matched by each segment lookup pass."""
    conditions = {
        "n_rows": "true",
        "n_pass1": "matched_pass = 1",
        "n_pass2": "matched_pass = 2",
        "n_sous_segment": "sous_segment IS NOT NULL",
    }
    return [
        expr(f"coalesce(sum(n_rows) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    ]


class Enrichment:
    """Registrations with all lookups applied (``looked_up``) and their imputation values (``texts``, ``numbers``).

    The imputation values are computed in a single scan of the registrations. The lookups are applied to counts
    pre-aggregated by lookup key rather than to individual rows, and each row is weighted by its volume.
    """

    def __init__(self, registrations: DataFrame, lookups: dict[str, DataFrame]) -> None:
        spark = registrations.sparkSession
        (
            (vehicle_counts, usage_counts, code_counts, engine_counts, company_counts),
            segment_lookups,
            genre_lookup,
        ) = run_concurrently(
            spark,
            lambda: count_rows_by_grouping_sets(
                registrations,
                _VEHICLE_COLUMNS,
                _USAGE_COLUMNS,
                (*CODE_COLUMNS, "ville"),
                ("energie", "puissance"),
                ("societe",),
            ),
            lambda: SegmentLookups.prepare(
                lookups["type_codes"], lookups["brand_models"]
            ),
            lambda: build_genre_lookup(lookups["genre_markets"]),
        )
        brands, self.numbers, segmented_counts = run_concurrently(
            spark,
            partial(
                brand_lookup,
                lookups["brand_groups"],
                lookups["brand_origins"],
                vehicle_counts,
            ),
            partial(typical_numbers, code_counts, engine_counts),
            partial(segment_lookups.attach, vehicle_counts),
        )
        enriched_counts = with_brand_details(segmented_counts, brands)
        market_type_df = with_market_type(registrations, genre_lookup, usage_counts)
        text_value_counts = (
            value_counts(
                enriched_counts,
                [*_VEHICLE_COLUMNS, *SEGMENT_LEVELS, *GROUP_COLUMNS, *ORIGIN_COLUMNS],
                "n_vehicles",
            ),
            value_counts(
                with_market_type(usage_counts, genre_lookup),
                ["usage_veh", "type_marche"],
                "n_vehicles",
            ),
            value_counts(code_counts, ["ville"], "n_vehicles"),
            value_counts(engine_counts, ["energie"], "n_vehicles"),
            value_counts(company_counts, ["societe"], "n_vehicles"),
        )
        self.texts, self.passes, looked_up = run_concurrently(
            spark,
            lambda: compute_text_modes(
                reduce(DataFrame.unionByName, text_value_counts)
            ),
            lambda: segmented_counts.agg(*_segment_coverage()).first(),
            lambda: with_brand_details(
                segment_lookups.attach(market_type_df, vehicle_counts),
                brands,
                vehicle_counts,
            ),
        )
        # observe() exposes the metrics to query listeners. It also splits lookups and imputation into separate codegen
        # stages; a single generated method would be too large for the JVM to compile.
        metrics = F.count("*").alias("rows"), F.count("segment").alias("segmented")
        self.looked_up = looked_up.observe("enrichment", *metrics)

    def percent_of_rows(self, count: int) -> float | None:
        return 100 * count / self.passes.n_rows if self.passes.n_rows else None

    def publish(self, output: OutputFolder) -> DataFrame:
        """Write ``enriched_registrations`` partitioned by year, validate row count and unique IDs, and report coverage.

        If the input has a volume column, it is kept as the last column.
        """
        imputed_df = impute_numbers(
            impute_text(self.looked_up, self.texts), self.numbers
        ).withColumns(period_columns("datv"))
        output_df = imputed_df.withColumnsRenamed(OUTPUT_COLUMN_RENAMES).select(
            *ENRICHED_COLUMNS, *volume_column(imputed_df)
        )
        non_null_counts = Observation()
        match_counts = self.passes
        output_df = output_df.observe(
            non_null_counts, *(F.count(name).alias(name) for name in ENRICHED_COLUMNS)
        )
        enriched = output.write(
            "enriched_registrations",
            output_df,
            ["annee"],
            partial(_validate_enriched_rows, n_rows=match_counts.n_rows),
        )
        output.report(
            "enrichment",
            rows=match_counts.n_rows,
            segment_pct_after_type_codes=self.percent_of_rows(match_counts.n_pass1),
            segment_pct_after_models=self.percent_of_rows(
                match_counts.n_pass1 + match_counts.n_pass2
            ),
            coverage_pct={
                name: self.percent_of_rows(count)
                for name, count in non_null_counts.get.items()
            },
        )
        return enriched


def publish_enriched(
    registrations: DataFrame, lookups: dict[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Enrich ``registrations`` and publish the result. See :meth:`Enrichment.publish`."""
    return Enrichment(registrations, lookups).publish(output)


def _validate_enriched_rows(enriched: DataFrame, n_rows: int) -> None:
    count_tasks = enriched.count, partial(repeated_ids, enriched, "reg_id")
    n_written, n_duplicates = run_concurrently(enriched.sparkSession, *count_tasks)
    if n_written != n_rows or n_duplicates:
        raise InputError(
            f"{n_rows} registrations became {n_written} rows, of which {n_duplicates} repeat an id"
        )


def enrich_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the registrations with market, segment, group and origin, imputing any values that are still missing.

    Columns are imputed independently after the lookups, so an imputed brand may not match the row's group.
    """
    registrations = read_checked(spark, data_dir, "registrations")
    return publish_enriched(
        registrations, read_lookups(spark, data_dir), OutputFolder(spark, output_dir)
    )


def lookup_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations each lookup matches per year, before imputation, to help detect stale lookups."""
    vehicle_counts = count_rows_by(
        read_table(spark, data_dir, "registrations"),
        *_VEHICLE_COLUMNS,
        year("datv").alias("annee"),
    )
    vehicle_counts = read_segment_lookups(spark, data_dir).attach(vehicle_counts)
    brand_match_exprs = []
    for table, name in (("brand_groups", "n_group"), ("brand_origins", "n_origin")):
        brands = get_first_entry_per_brand(
            read_table(spark, data_dir, table)
        ).withColumn(table, lit(True))
        vehicle_counts = Lookup(brands, "brand").attach(
            vehicle_counts, normalize_key("marque")
        )
        brand_match_exprs.append(
            expr(f"coalesce(sum(n_rows) FILTER (WHERE {table}), 0) AS {name}")
        )
    yearly_df = vehicle_counts.groupBy("annee").agg(
        *_segment_coverage(), *brand_match_exprs
    )
    segment_pct = percent("n_pass1 + n_pass2", "n_rows").alias("segment_pct")
    return yearly_df.select(
        "annee",
        "n_rows",
        "n_pass1",
        "n_pass2",
        "n_sous_segment",
        segment_pct,
        "n_group",
        "n_origin",
    )


def unlisted_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the type codes that have no segment in the lookup, for the lookup's maintainers.

    Each row has the registration count, the latest registration date and the most frequent segment by brand and model.
    """
    registrations = filter_valid_labels(
        read_table(spark, data_dir, "registrations"), "cd_typ_cons"
    )
    vehicle_counts = registrations.groupBy(*_VEHICLE_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.max("datv").alias("last_day")
    )
    agg_exprs = (F.sum("n_rows").alias("n_rows"), F.max("last_day").alias("last_day"))
    return (
        read_segment_lookups(spark, data_dir)
        .attach(vehicle_counts)
        .filter("matched_pass != 1")
        .groupBy(
            label("cd_typ_cons").alias("cd_typ_cons"), label("segment").alias("segment")
        )
        .agg(*agg_exprs)
        .groupBy("cd_typ_cons")
        .agg(*agg_exprs, weighted_mode("segment", "n_rows").alias("suggested_segment"))
    )
