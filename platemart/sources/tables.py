"""Input table schemas and readers. Each table is a file or a directory of files at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from platemart.errors import InputError
from platemart.functions.text import quoted
from platemart.operators.checks import missing_columns, require_columns
from platemart.operators.volumes import VOLUME, volume_column
from platemart.session import run_concurrently
from platemart.sources.location import Location


def _typed(dtype: str, column_names: str) -> dict[str, str]:
    return dict.fromkeys(column_names.split(), dtype)


REGISTRATION_SCHEMA = {
    "reg_id": "bigint",
    "datv": "date",
    "im_ri": "int",
    **_typed(
        "string",
        "cd_typ_cons marque typ_com cd_genre march usage_veh energie cd_ville ville societe",
    ),
    **_typed("double", "puissance ptac pvid cyl place_assise"),
    "date_mec": "date",
    "gps_coords": "string",
}

# Standard macroeconomic indicators. All are optional, and a table may include others.
INDICATOR_COLUMNS = ("pib_index", "inflation", "taux_chmg", "taux_interet")

_ENTRY_ID_SCHEMA = {"entry_id": "bigint"}

SCHEMAS = {
    "registrations": REGISTRATION_SCHEMA,
    "registration_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        **REGISTRATION_SCHEMA,
    },
    "workbook_rows": {
        "row_id": "bigint",
        **_typed("string", "file_name sheet_name"),
        "cells": "array<string>",
    },
    "filed_forecasts": {
        "forecast_id": "bigint",
        **_typed("string", "societe scenario model_name marche"),
        "month_start": "date",
        "prevision": "double",
    },
    "type_codes": _ENTRY_ID_SCHEMA
    | _typed(
        "string", "sheet_name cd_typ_cons marque modele segment sous_segment modele_pop"
    ),
    "brand_models": _ENTRY_ID_SCHEMA
    | _typed("string", "marque modele segment sous_segment"),
    "brand_groups": _ENTRY_ID_SCHEMA | _typed("string", "marque groupe distributeur"),
    "brand_origins": _ENTRY_ID_SCHEMA
    | _typed("string", "marque pays_dorigine continent"),
    "genre_markets": _ENTRY_ID_SCHEMA
    | _typed("string", "genre_label cd_genre_num march_type"),
    "calendar_periods": _ENTRY_ID_SCHEMA
    | {"kind": "string", "date_debut": "date", "date_fin": "date"},
    "macro_rows": _ENTRY_ID_SCHEMA
    | _typed("string", "sheet_name date_txt annee mois")
    | dict.fromkeys(INDICATOR_COLUMNS, "string"),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        raise InputError(
            f"table {name} is absent or has no files in {data_dir}"
        ) from error


def _build_volume_exprs(raw_df: DataFrame) -> list[str]:
    """Build SQL that casts the volume column, if present, to double. Null, invalid and non-finite values become 0."""
    cast_expr = f"try_cast({VOLUME} AS double)"
    return [
        f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, 0) AS {name}"
        for name in volume_column(raw_df)
    ]


def _build_cast_exprs(raw_df: DataFrame, declared_types: dict[str, str]) -> list[str]:
    """Build SQL that selects all columns in their original order, casting those listed in ``declared_types``."""
    return [
        (
            f"CAST({name} AS {declared_types[name.lower()]}) AS {name.lower()}"
            if name.lower() in declared_types
            else quoted(name)
        )
        for name in raw_df.columns
    ]


def _apply_declared_schema(raw_df: DataFrame, name: str) -> DataFrame:
    """Select the declared and optional columns present in ``raw_df``, cast to their declared types.

    The macro table also keeps any extra columns, which are indicators, and preserves its column order.
    """
    declared_types = SCHEMAS[name]
    if name == "macro_rows":
        return raw_df.selectExpr(*_build_cast_exprs(raw_df, declared_types))
    missing = missing_columns(raw_df, declared_types)
    cast_exprs = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in declared_types.items()
        if column not in missing
    )
    return raw_df.selectExpr(
        *cast_exprs,
        *(_build_volume_exprs(raw_df) if "reg_id" in declared_types else []),
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table, raising if any ``required`` column is missing.

    Other missing columns are omitted, so a job that references one also fails with an error naming it.
    """
    return _apply_declared_schema(
        require_columns(read_raw_table(spark, data_dir, name), required, name), name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently with :func:`read_table`."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_checked(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read an input table for a publishing job. ``required`` defaults to all declared columns except indicators."""
    declared_columns = [
        column for column in SCHEMAS[name] if column not in INDICATOR_COLUMNS
    ]
    return read_table(spark, data_dir, name, required or declared_columns)


def read_full_register(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str] = tuple(REGISTRATION_SCHEMA),
) -> DataFrame:
    """Read the registrations table including undeclared columns, for jobs that rewrite it."""
    raw_df = require_columns(
        read_raw_table(spark, data_dir, "registrations"), required, "registrations"
    )
    return raw_df.selectExpr(
        *_build_cast_exprs(raw_df.drop(VOLUME), REGISTRATION_SCHEMA),
        *_build_volume_exprs(raw_df),
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table with the same columns as :func:`read_table`, or its declared schema if it has no files."""
    try:
        reader = spark.readStream.schema(read_raw_table(spark, data_dir, name).schema)
    except InputError:
        reader = spark.readStream.schema(
            ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
        )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    return _apply_declared_schema(reader.parquet(path), name)
