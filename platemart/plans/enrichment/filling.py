"""Impute missing values so that no registration is excluded from aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, nullifzero, when

from platemart.functions.parsing import parse_number
from platemart.functions.text import is_missing
from platemart.operators.statistics import (
    exact_quantiles,
    compute_modes,
    count_rows_by_grouping_sets,
    value_counts,
)
from platemart.operators.volumes import row_volume_sql
from platemart.session import run_concurrently
from platemart.settings import NEW_VEHICLE_CODE, USED_VEHICLE_CODE
from platemart.sources.tables import read_table

FREE_TEXT_COLUMNS = (
    "cd_typ_cons",
    "marque",
    "typ_com",
    "usage_veh",
    "ville",
    "energie",
    "societe",
)
CODE_COLUMNS = ("cd_genre", "cd_ville", "im_ri")


def compute_text_modes(counts: DataFrame) -> dict[str, str]:
    """Return each column's most frequent non-missing value in ``counts``. Spelling variants are counted separately."""
    return compute_modes(counts, ~is_missing("value"))


def impute_text(df: DataFrame, fill_values: dict[str, str]) -> DataFrame:
    """Replace missing text with ``fill_values`` and add ``n_filled``, the number of imputed cells per row."""
    missing_flags = {name: is_missing(name) for name in fill_values}
    imputed_columns = {
        name: when(missing_flags[name], fill_values[name]).otherwise(col(name))
        for name in fill_values
    }
    return df.withColumns(
        {
            **imputed_columns,
            "n_filled": sum(
                (flag.cast("int") for flag in missing_flags.values()), lit(0)
            ),
        }
    )


def numeric_code_columns() -> dict[str, Column]:
    """Return expressions that parse the vehicle category and city codes as numbers, keyed by output column name."""
    return {"genre": parse_number("cd_genre"), "cd_ville": parse_number("cd_ville")}


def typical_numbers(codes: DataFrame, powers: DataFrame) -> dict[str, float]:
    """Compute the modes of the vehicle category, city and registration codes and the median power, ignoring zeros.

    ``codes`` holds ``n_vehicles`` per combination of ``CODE_COLUMNS``, and ``powers`` holds it per ``puissance``.
    """
    valid_im_ri = expr(
        f"IF(im_ri IN ({NEW_VEHICLE_CODE}, {USED_VEHICLE_CODE}), double(im_ri), NULL)"
    )
    codes = codes.withColumns({**numeric_code_columns(), "im_ri": valid_im_ri})
    modes, median = run_concurrently(
        codes.sparkSession,
        lambda: compute_modes(
            value_counts(codes, ["genre", "cd_ville", "im_ri"], "n_vehicles"),
            col("value") != 0,
        ),
        lambda: exact_quantiles(
            powers.filter("puissance != 0"), "puissance", [0.5], weight="n_vehicles"
        ),
    )
    return modes | ({"puissance": median[0]} if median else {})


def impute_numbers(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Parse the codes as numbers, replace nulls and zeros with ``fill_values``, and default ``date_mec`` to ``datv``."""
    numeric_columns = ("genre", "cd_ville", "puissance")
    parsed_df = df.withColumns(numeric_code_columns())
    return parsed_df.withColumns(
        {
            **{
                name: coalesce(nullifzero(name), lit(fill_values[name]))
                for name in numeric_columns
                if name in fill_values
            },
            "im_ri": expr(
                f"IF(im_ri IN ({NEW_VEHICLE_CODE}, {USED_VEHICLE_CODE}), im_ri, {int(fill_values.get('im_ri', NEW_VEHICLE_CODE))})"
            ),
            "date_mec": coalesce("date_mec", "datv"),
        }
    )


def categorical_mode_fill(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Replace null and placeholder text with each column's most frequent value."""
    registrations = read_table(spark, data_dir, "registrations")
    modes = compute_text_modes(
        value_counts(registrations, columns, row_volume_sql(registrations))
    )
    return impute_text(registrations.select("reg_id", *columns), modes)


def numeric_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute codes with their modes, power with the median, and the first-use date with the registration date."""
    registrations = read_table(spark, data_dir, "registrations")
    imputed_df = impute_numbers(
        registrations,
        typical_numbers(
            *count_rows_by_grouping_sets(registrations, CODE_COLUMNS, ["puissance"])
        ),
    )
    return imputed_df.select(
        "reg_id", "genre", "cd_ville", "puissance", "im_ri", "date_mec"
    )
