"""Audit log of the cells imputed during enrichment, used to distinguish imputed values from observed ones."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    struct,
    when,
    year,
)

from platemart.functions.text import is_missing, label, normalize_key
from platemart.operators.volumes import row_volume_sql
from platemart.plans.enrichment.enriched import (
    ENRICHED_COLUMNS,
    OUTPUT_COLUMN_RENAMES,
    Enrichment,
    read_lookups,
)
from platemart.plans.enrichment.filling import numeric_code_columns
from platemart.settings import NEW_VEHICLE_CODE, USED_VEHICLE_CODE
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked

_VALUE_COLUMN_TYPES = {
    "old_text": "string",
    "old_number": "double",
    "new_text": "string",
    "new_number": "double",
    "new_date": "date",
}


def _build_log_entry(
    is_filled: Column, column_name: str, fill_rule: str, **values: Column
) -> dict[str, Column]:
    """Return the ``is_filled`` flag and the log field expressions for one column."""
    typed_values = {
        name: values.get(name, lit(None)).cast(data_type)
        for name, data_type in _VALUE_COLUMN_TYPES.items()
    }
    return {
        "is_filled": is_filled,
        "column_name": lit(column_name),
        "fill_rule": lit(fill_rule),
        **typed_values,
    }


def _entries(
    text_modes: dict[str, str], numeric_fill_values: dict[str, float]
) -> Iterator[dict[str, Column]]:
    """Yield a :func:`_build_log_entry` result per imputable column, skipping columns that have no fill value."""
    for name, mode in text_modes.items():
        yield _build_log_entry(
            is_missing(name),
            OUTPUT_COLUMN_RENAMES.get(name, name),
            "mode",
            old_text=col(name),
            new_text=lit(mode),
        )
    numeric_columns = numeric_code_columns() | {"puissance": col("puissance")}
    fill_specs = {
        "genre": ("mode", {"old_text": col("cd_genre")}),
        "cd_ville": ("mode", {"old_text": col("cd_ville")}),
        "puissance": ("median", {"old_number": col("puissance")}),
    }
    for name, (rule, old_values) in fill_specs.items():
        if name in numeric_fill_values:
            yield _build_log_entry(
                isnull(nullifzero(numeric_columns[name])),
                name,
                rule,
                **old_values,
                new_number=lit(numeric_fill_values[name]),
            )
    is_invalid = isnull("im_ri") | ~col("im_ri").isin(
        NEW_VEHICLE_CODE, USED_VEHICLE_CODE
    )
    yield _build_log_entry(
        is_invalid,
        "im_ri",
        "mode",
        old_number=col("im_ri"),
        new_number=lit(numeric_fill_values.get("im_ri", NEW_VEHICLE_CODE)),
    )
    yield _build_log_entry(isnull("date_mec"), "date_mec", "datv", new_date=col("datv"))


def _build_fill_log(df: DataFrame, entries: list[dict[str, Column]]) -> DataFrame:
    """Return one log row per imputed cell in ``df``.

    Only the per-column flags are exploded; the other fields are selected after filtering to imputed cells. Exploding
    whole entries would generate a method too large for the JVM to compile.
    """

    def build_field_array(field: str) -> Column:
        return array(*(entry[field] for entry in entries))

    # Use an outer explode so that Spark does not infer a filter, which would evaluate the flags twice.
    flags = posexplode_outer("flags").alias("place", "is_filled")
    imputed_cells = (
        df.withColumn("flags", build_field_array("is_filled"))
        .select("*", flags)
        .filter("is_filled")
    )
    fields = (
        get(build_field_array(name), "place").alias(name)
        for name in ("column_name", "fill_rule", *_VALUE_COLUMN_TYPES)
    )
    return imputed_cells.select("reg_id", *fields)


def filled_cell_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched registrations and a log of each imputed cell with its rule, old value and new value.

    Lookups, lookup fallbacks and parsing text as numbers do not count as imputation. The log is derived from the same
    rows and fill values as the enriched table, so no join between the two is needed.
    """
    output = OutputFolder(spark, output_dir)
    enrichment = Enrichment(
        read_checked(spark, data_dir, "registrations"), read_lookups(spark, data_dir)
    )
    enrichment.publish(output)
    log_df = _build_fill_log(
        enrichment.looked_up, list(_entries(enrichment.texts, enrichment.numbers))
    )

    fill_counts = Observation()
    count_exprs = (
        count_if(col("column_name") == name).alias(name) for name in ENRICHED_COLUMNS
    )
    written_df = output.write(
        "filled_cell_log", log_df.observe(fill_counts, *count_exprs)
    )
    filled_pct = {
        name: enrichment.percent_of_rows(count)
        for name, count in fill_counts.get.items()
    }
    output.report("filling", filled_cells=fill_counts.get, filled_pct=filled_pct)
    return written_df


def filled_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per year how much imputation inflates the share of each column's most frequent label.

    Returns one row per year and text column with imputed cells. ``observed`` and ``filled`` count the vehicles whose
    ``label`` was observed or imputed. ``published_share`` is the label's share of all vehicles and ``observed_share``
    its share of non-imputed vehicles. A share is null unless its denominator is positive.
    """
    enrichment = Enrichment(
        read_checked(spark, data_dir, "registrations"), read_lookups(spark, data_dir)
    )
    volume = expr(f"double({row_volume_sql(enrichment.looked_up)})")
    column_stats = (
        struct(
            lit(OUTPUT_COLUMN_RENAMES.get(name, name)).alias("column_name"),
            normalize_key(lit(mode)).alias("label"),
            F.sum(
                when(label(name) == normalize_key(lit(mode)), volume).otherwise(0)
            ).alias("observed"),
            F.sum(when(is_missing(name), volume)).alias("filled"),
        )
        for name, mode in enrichment.texts.items()
    )
    stats_array = array(*column_stats).cast(
        "array<struct<column_name string, label string, observed double, filled double>>"
    )
    by_year = enrichment.looked_up.groupBy(year("datv").alias("annee"))
    by_year = by_year.agg(F.sum(volume).alias("total"), stats_array.alias("columns"))
    share_columns = {
        "published_share": expr("IF(total > 0, (observed + filled) / total, NULL)"),
        "observed_share": expr(
            "IF(round(total - filled, 9) > 0, observed / (total - filled), NULL)"
        ),
    }
    stats_df = by_year.selectExpr("annee", "total", "inline(columns)").filter(
        "filled IS NOT NULL"
    )
    return stats_df.withColumns(share_columns).drop("total")
