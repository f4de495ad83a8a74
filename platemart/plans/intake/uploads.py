"""Validate the new year's deliveries and merge them into the register."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    size,
    when,
    year,
)

from platemart.errors import InputError
from platemart.functions.markets import market_of
from platemart.functions.parsing import parse_number
from platemart.operators.checks import require_columns
from platemart.operators.deliveries import (
    VERSION_COLUMNS,
    filter_dated_deliveries,
    latest_versions,
    undated,
)
from platemart.operators.lookups import left_join_by_id, in_id_range, anti_join_ids
from platemart.operators.sheets import extract_sheet_headers
from platemart.operators.volumes import union_with_volumes, volume_column
from platemart.plans.intake.yearly_files import filter_yearly_rows
from platemart.session import run_concurrently
from platemart.settings import NEW_VEHICLE_CODE, USED_VEHICLE_CODE
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import (
    REGISTRATION_SCHEMA,
    read_raw_table,
    read_checked,
    read_table,
)
from platemart.sources.workspace import materialize

# Required columns; an upload missing any of them is rejected.
UPLOAD_COLUMNS = ("datv", "marque", "cd_typ_cons", "cd_genre")
UPLOAD_HEADERS = tuple(name.upper() for name in UPLOAD_COLUMNS)

# Header of the optional upload column that holds the number of vehicles per line.
VOLUME_HEADER = "VENTES"

# Fields returned for a merged registration; the stored table keeps every field.
DISPLAY_FIELDS = (
    "datv",
    "im_ri",
    "cd_typ_cons",
    "marque",
    "march",
    "ville",
    "societe",
    "puissance",
)


def parse_volume(column: str) -> Column:
    """Parse a volume column as a number, defaulting to 0 for missing or non-numeric values."""
    return coalesce(parse_number(column), lit(0.0))


def with_upload_status(headers: DataFrame) -> DataFrame:
    """Add ``n_columns``, ``missing_columns`` and the resulting validation ``status`` to each sheet header."""
    header = coalesce("header", array())
    missing = array_except(lit(list(UPLOAD_HEADERS)), header)
    status = (
        when(col("n_rows") == 0, "empty")
        .when(size(missing) > 0, "rejected")
        .otherwise("accepted")
    )
    return headers.withColumns(
        {
            "n_columns": size(header),
            "missing_columns": array_join(missing, ", "),
            "status": status,
        }
    )


def annual_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each uploaded sheet based on its required headers, which must match exactly."""
    headers = extract_sheet_headers(
        filter_yearly_rows(read_table(spark, data_dir, "workbook_rows"))
    )
    return with_upload_status(headers).drop("header_id", "header")


def read_validated_feed(
    spark: SparkSession,
    data_dir: str,
    output: OutputFolder,
    used_columns: Iterable[str],
) -> DataFrame:
    """Read the delivery feed and report its size. Raise if it is empty or lacks required or ``used_columns``."""
    raw_feed = read_raw_table(spark, data_dir, "registration_feed")
    require_columns(
        raw_feed,
        dict.fromkeys((*VERSION_COLUMNS, "reg_id", *UPLOAD_COLUMNS, *used_columns)),
        "the upload",
    )
    n_rows = raw_feed.count()
    if not n_rows:
        raise InputError("the upload is empty")
    output.report("upload", rows=n_rows, columns=len(raw_feed.columns))
    return read_table(spark, data_dir, "registration_feed")


def feed_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's duplicates, undated rows and invalid codes, and flag whether it is usable."""
    feed = read_table(spark, data_dir, "registration_feed").withColumn(
        "marche", market_of("march")
    )
    candidates = read_table(spark, data_dir, "registrations").filter(
        in_id_range(feed, "reg_id")
    )
    existing_rows = candidates.join(
        feed.select("reg_id").distinct(), "reg_id", "left_semi"
    )
    counts = feed.selectExpr(
        "count(*) AS n_rows",
        "count_if(datv IS NULL) AS n_undated",
        "count(im_ri) AS n_coded",
        f"count_if(im_ri = {NEW_VEHICLE_CODE}) AS n_new",
        f"count_if(im_ri = {USED_VEHICLE_CODE}) AS n_used",
        "count_if(marche = 'VP') AS n_vp",
        "count_if(marche = 'VU') AS n_vu",
    )

    def count_duplicates(column: str) -> Column:
        return col("n_rows") - feed.select(count_distinct(column)).scalar()

    return counts.select(
        "n_rows",
        count_duplicates("delivery_id").alias("repeated_rows"),
        count_duplicates("reg_id").alias("repeated_ids"),
        existing_rows.select(count("*")).scalar().alias("known_ids"),
        "n_undated",
        "n_new",
        "n_used",
        expr("n_rows - n_new - n_used AS n_bad_im_ri"),
        "n_vp",
        "n_vu",
        expr("n_rows - n_vp - n_vu AS n_no_market"),
        expr("n_coded > 0 AND n_vp + n_vu > 0 AS usable"),
    )


def _merge_into_table(
    name: str, rows: DataFrame, deduplicate: Callable, output: OutputFolder
) -> DataFrame:
    """Merge ``rows`` with earlier uploads in the table ``name``; ``deduplicate`` makes the merge idempotent."""
    combined = union_with_volumes(rows, output.read(name)) if output.has(name) else rows
    return output.write(name, deduplicate(combined))


def merge_upload(
    register: DataFrame, feed: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert ``feed`` into the ``registrations`` table of ``output``, which starts as a copy of ``register``.

    The latest delivery of each id across all uploads is kept, so merges are idempotent and order-independent. Only the
    register's ids are scanned to find corrections, and only the year partitions that change are rewritten.
    """
    latest_deliveries, n_undated = run_concurrently(
        output.spark,
        lambda: _merge_into_table(
            "latest_deliveries", filter_dated_deliveries(feed), latest_versions, output
        ),
        lambda: _merge_into_table(
            "undated_deliveries", undated(feed), DataFrame.distinct, output
        ).count(),
    )
    candidate_ids = register.filter(in_id_range(latest_deliveries, "reg_id")).select(
        "reg_id"
    )
    updated_ids = materialize(
        latest_deliveries.select("reg_id").join(candidate_ids, "reg_id", "left_semi")
    )
    upserts = left_join_by_id(
        latest_deliveries,
        updated_ids.withColumn("change_kind", lit("updated")),
        "reg_id",
    )
    upserts = upserts.fillna({"change_kind": "inserted"})
    unchanged = anti_join_ids(register, updated_ids).withColumn(
        "change_kind", lit("kept")
    )
    merged = union_with_volumes(unchanged, upserts).withColumn("annee", year("datv"))
    stored = output.refresh("registrations", merged, "annee")

    counts = dict(upserts.groupBy("change_kind").count().collect())
    output.report(
        "merge",
        inserted=counts.get("inserted", 0),
        updated=counts.get("updated", 0),
        undated=n_undated,
    )
    return stored


def annual_upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new year's deliveries into the register; a correction replaces the entire existing row."""
    output = OutputFolder(spark, output_dir)
    output.claim_table("registrations")
    feed = read_validated_feed(spark, data_dir, output, REGISTRATION_SCHEMA)
    merged = merge_upload(read_checked(spark, data_dir, "registrations"), feed, output)
    return merged.select(
        "reg_id", *DISPLAY_FIELDS, "change_kind", "delivery_id", *volume_column(merged)
    )
