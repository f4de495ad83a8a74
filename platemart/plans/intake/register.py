"""Jobs on the full stored register: column coverage, deduplication and CSV export."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, xxhash64, year

from platemart.errors import InputError
from platemart.functions.text import row_digest
from platemart.operators.bloom import with_bloom_flag
from platemart.operators.checks import MIN_COVERAGE, compute_coverage
from platemart.operators.lookups import Lookup, left_join_by_id
from platemart.operators.sales import sales
from platemart.operators.volumes import row_volume_sql, vehicle_count
from platemart.sources.csv_files import read_csv, write_csv
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import (
    REGISTRATION_SCHEMA,
    read_checked,
    read_full_register,
    read_table,
)
from platemart.sources.workspace import materialize, stage


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each register column per year, and flag columns that are less than half populated.

    :func:`platemart.operators.checks.require_coverage` uses the same metric to fail a job.
    """
    register = read_table(spark, data_dir, "registrations").withColumn(
        "annee", year("datv")
    )
    coverage = compute_coverage(register, list(REGISTRATION_SCHEMA), by=["annee"])
    return coverage.withColumn("passes", expr(f"n_filled >= {MIN_COVERAGE} * n_rows"))


def _dedup_key_exprs(columns: list[str]) -> dict[str, str]:
    """Return a SQL expression for each of ``columns`` except the id. Adding 0 to a double normalizes -0.0 to 0.0."""
    key_columns = [name for name in columns if name != "reg_id"]
    return {
        name: (
            f"{name} + 0D" if REGISTRATION_SCHEMA.get(name) == "double" else f"`{name}`"
        )
        for name in key_columns
    }


def _row_digest(columns: list[str]) -> Column:
    """Return the digest of ``columns``, excluding the id."""
    return row_digest(*_dedup_key_exprs(columns).values())


def _entry_hash(columns: list[str]) -> Column:
    """Return a cheap 64-bit hash shared by duplicates. Extra columns may have any type, so they are cast to string."""
    key_exprs = _dedup_key_exprs(columns).items()
    return xxhash64(
        *(
            expr(sql if name in REGISTRATION_SCHEMA else f"CAST({sql} AS string)")
            for name, sql in key_exprs
        )
    )


def repeated_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registrations: rows that are identical except for their id.

    Returns one row per duplicate group, regardless of its size. Rows are compared by a 256-bit digest, so only the
    digest and a few small columns are shuffled.
    """
    groups = read_table(spark, data_dir, "registrations").groupBy(
        _row_digest([*REGISTRATION_SCHEMA]), "datv", "societe"
    )
    group_stats = groups.agg(
        F.min("reg_id").alias("first_reg_id"),
        F.max("reg_id").alias("last_reg_id"),
        count("*").alias("n_entries"),
    )
    return group_stats.filter("n_entries > 1").select(
        "first_reg_id", "last_reg_id", "n_entries", "datv", "societe"
    )


def _find_duplicate_candidates(register: DataFrame) -> DataFrame:
    """Return all duplicated rows and a few false positives, with their ``_digest``. Only hashes are shuffled."""
    row_hash = _entry_hash(register.columns)
    duplicate_hashes = materialize(
        register.groupBy(row_hash.alias("_hash")).count().filter("count > 1")
    )
    flagged = with_bloom_flag(
        register.withColumn("_hash", row_hash),
        duplicate_hashes,
        duplicate_hashes.count(),
        col("_hash"),
        "_hit",
    )
    return stage(
        flagged.filter("_hit")
        .drop("_hash", "_hit")
        .withColumn("_digest", _row_digest(register.columns))
    )


def _find_duplicates(candidates: DataFrame) -> DataFrame:
    """Return each duplicated row's ``reg_id`` with its group's lowest id (``counted_reg_id``) and ``n_entries``."""
    digests = candidates.selectExpr("reg_id", "_digest AS digest")
    groups = digests.groupBy("digest").agg(
        F.min("reg_id").alias("counted_reg_id"), count("*").alias("n_entries")
    )
    duplicate_groups = materialize(groups.filter("n_entries > 1"))
    group_sizes = duplicate_groups.withColumnRenamed("n_entries", "n_rows")
    joined = Lookup(duplicate_groups, "digest").attach(
        digests, col("digest"), counts=group_sizes
    )
    return materialize(joined.filter("n_entries IS NOT NULL").drop("digest"))


def register_deduplication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated register and restate monthly sales from it.

    Among rows that are identical except for their id, the one with the lowest id is kept, with the group size in
    ``n_entries``. The rest are written to ``removed_registrations`` with the kept row's id. A short hash selects
    candidates and a digest confirms the duplicates, which avoids grouping the register's full rows. The output folder
    must differ from the data folder.
    """
    output = OutputFolder(spark, output_dir)
    if output.root.qualified == Location(spark, data_dir).qualified:
        raise InputError(
            "the register is not de-duplicated in place; choose another output folder"
        )
    register = read_full_register(spark, data_dir).drop("n_entries")
    candidates = _find_duplicate_candidates(register)
    duplicates = _find_duplicates(candidates)

    is_removed = expr("coalesce(reg_id != counted_reg_id, false)")
    observation = Observation()
    metrics = count_if(~is_removed).alias("kept_rows"), count_if(is_removed).alias(
        "removed_rows"
    )
    flagged = left_join_by_id(register, duplicates, "reg_id").observe(
        observation, *metrics
    )
    deduplicated = output.write(
        "registrations",
        flagged.filter(~is_removed).drop("counted_reg_id").fillna(1, ["n_entries"]),
    )

    # Rows are removed by id. The candidates include them all, unless another row shares a removed duplicate's id.
    has_shared_ids = (
        observation.get["removed_rows"] > duplicates.filter(is_removed).count()
    )
    rows_to_scan = register if has_shared_ids else candidates.drop("_digest")
    removed_rows = (
        left_join_by_id(rows_to_scan, duplicates, "reg_id")
        .filter(is_removed)
        .drop("n_entries")
    )

    sales_by_month = sales(deduplicated).groupBy("month_start", "marche")
    volume_before = expr(
        f"sum(n_entries * {row_volume_sql(deduplicated)}) AS ventes_before"
    )
    restated_sales = sales_by_month.agg(
        volume_before, vehicle_count(deduplicated).alias("ventes_after")
    )
    output.write_all(removed_registrations=removed_rows, restated_sales=restated_sales)
    output.report("deduplication", **observation.get)
    return deduplicated.select(*REGISTRATION_SCHEMA, "n_entries")


def yearly_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the register as CSV files partitioned by year, and return the data read back from the export."""
    register = read_checked(spark, data_dir, "registrations").withColumn(
        "annee", year("datv")
    )
    output = OutputFolder(spark, output_dir)
    export = output.publish(
        "registrations_csv", lambda path: write_csv(register, path, ["annee"])
    )
    return read_csv(spark, export.path, register.schema)
