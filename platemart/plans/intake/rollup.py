"""Aggregate the register to one row, with a volume, per day and combination of dimension columns.

Every analysis weights rows by volume, so it gives the same results on the rollup as on the register. The rollup's size
is bounded by the number of days and dimension combinations, regardless of how many vehicles are registered. A single
scan of a very large register can therefore serve many reports and forecasts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from platemart.errors import InputError
from platemart.functions.text import normalize_key
from platemart.operators.volumes import VOLUME, vehicle_count
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import (
    REGISTRATION_SCHEMA,
    SCHEMAS,
    read_raw_table,
    read_table,
    table_path,
)
from platemart.sources.workspace import stage

# Columns, other than the date, read by the market reports, the daily and monthly tables and the market forecast.
MARKET_COLUMNS = ("im_ri", "march", "marque", "energie", "ville")

# The analyses ignore case and padding in these columns, so their values can be normalized before grouping.
_FREE_TEXT_COLUMNS = (
    "march",
    "marque",
    "energie",
    "ville",
    "cd_typ_cons",
    "typ_com",
    "usage_veh",
)

_LOOKUP_TABLES = tuple(
    name for name, columns in SCHEMAS.items() if "entry_id" in columns
)


def roll_up(register: DataFrame, columns: Sequence[str] = MARKET_COLUMNS) -> DataFrame:
    """Group by ``datv`` and ``columns``, returning the lowest ``reg_id``, total ``ventes`` and source ``n_rows``."""
    if invalid_columns := sorted(
        set(columns) - (REGISTRATION_SCHEMA.keys() - {"reg_id"})
    ):
        raise InputError(
            f"a register cannot be rolled up by {', '.join(invalid_columns)}"
        )
    group_keys = dict.fromkeys(("datv", *columns))
    rollup = register.groupBy(
        *(
            normalize_key(name).alias(name) if name in _FREE_TEXT_COLUMNS else name
            for name in group_keys
        )
    ).agg(
        F.min("reg_id").alias("reg_id"),
        vehicle_count(register).cast("double").alias(VOLUME),
        count("*").alias("n_rows"),
    )
    return rollup.select("reg_id", *group_keys, VOLUME, "n_rows")


def register_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] | str = MARKET_COLUMNS,
) -> DataFrame:
    """Publish the register's daily volumes and lookup tables as a smaller data folder that gives the same results.

    ``columns`` may be a comma-separated string. A job that needs an omitted column fails with an error naming it, and
    a job that lists or counts rows sees the aggregated rows. A rerun rewrites only the year partitions that changed.
    A detailed register in ``output_dir`` is never overwritten. Corrections by id require the detailed register, since
    each id in the rollup represents many rows.
    """
    output = OutputFolder(spark, output_dir)
    columns = columns.split(",") if isinstance(columns, str) else columns
    existing_files = output.claim_table("registrations").find("{*/,}*.parquet")
    if (
        existing_files
        and "n_rows"
        not in read_raw_table(spark, output.root.path, "registrations").columns
    ):
        raise InputError(
            f"{output.root.path} holds a detailed register; choose another output folder"
        )

    rollup = stage(
        roll_up(
            read_table(spark, data_dir, "registrations", ("reg_id", "datv", *columns)),
            columns,
        )
    )
    stored = output.refresh(
        "registrations", rollup.withColumn("annee", year("datv")), "annee"
    )
    existing_lookups = (
        name
        for name in _LOOKUP_TABLES
        if Location(spark, table_path(data_dir, name)).exists()
    )
    output.write_all(
        **{name: read_raw_table(spark, data_dir, name) for name in existing_lookups}
    )
    row_counts = rollup.selectExpr(
        "coalesce(sum(n_rows), 0) AS rows_read", "count(*) AS rows_kept"
    ).first()
    output.report("rollup", columns=list(columns), **row_counts.asDict())
    return stored.drop("annee")
