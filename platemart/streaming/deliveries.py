"""Streaming jobs on the delivery feed: upserting the latest registration versions and monitoring data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from platemart.functions.dates import month_start, utc_day
from platemart.functions.markets import market_of
from platemart.operators.checks import require_columns
from platemart.operators.deliveries import filter_dated_deliveries
from platemart.operators.lookups import anti_join_ids
from platemart.operators.picking import last_per_key
from platemart.operators.volumes import volume_column
from platemart.plans.intake.uploads import DISPLAY_FIELDS
from platemart.session import run_concurrently
from platemart.settings import NEW_VEHICLE_CODE, USED_VEHICLE_CODE
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import REGISTRATION_SCHEMA, SCHEMAS
from platemart.streaming.changes import Changes
from platemart.streaming.copies import deduplicate_stream
from platemart.streaming.job import StreamJob

MONTH = "month_start"

# Maps each metric name to the SQL predicate that matches deliveries failing the check.
QUALITY_CHECKS = {
    "n_undated": "datv IS NULL",
    "n_late": "datv < trunc(received_day, 'MM')",
    "n_bad_im_ri": f"im_ri IS NULL OR im_ri NOT IN ({NEW_VEHICLE_CODE}, {USED_VEHICLE_CODE})",
    "n_no_market": "marche IS NULL",
}


def _get_latest_changes(pending: DataFrame, last_batch: int) -> DataFrame:
    """Return the latest change per registration. Inserts in ``last_batch`` are already unique and skip the shuffle."""
    # Parquet has statistics for leaf fields but not for structs, so filtering on a field skips files with no corrections.
    is_new = (col("booked_in") == last_batch) & isnull("before.n_versions")
    inserts, other_changes = (
        pending.filter(condition).drop("before") for condition in (is_new, ~is_new)
    )
    return inserts.unionByName(last_per_key(other_changes, ["reg_id"], ["booked_in"]))


def _upsert(tracker: Changes, output: OutputFolder, table_name: str) -> DataFrame:
    """Upsert pending changes into ``table_name``, reading only the old and new month partitions of changed rows."""
    marker_file = output.claim_table(table_name) / "_APPLIED_BATCH"
    last_applied = int(marker_file.read_text() or -1)
    pending = tracker.after(last_applied)
    latest = _get_latest_changes(pending, tracker.last_batch)
    latest = latest.select("reg_id", "after.newest.*", "after.n_versions").withColumn(
        MONTH, month_start("datv")
    )
    if last_applied < 0:
        stored = output.write(table_name, latest.hint("rebalance", MONTH), [MONTH])
    else:
        affected_days = pending.selectExpr(
            "explode(array(before.newest.datv, after.newest.datv)) AS datv"
        ).dropna()
        affected_months = [
            month
            for (month,) in affected_days.select(month_start("datv"))
            .distinct()
            .collect()
        ]
        existing = output.read_like(table_name, latest).filter(
            col(MONTH).isin(affected_months)
        )
        merged = (
            anti_join_ids(existing, pending.select("reg_id"))
            .unionByName(latest)
            .hint("rebalance", MONTH)
        )
        stored = output.replace_partitions(table_name, merged, MONTH, affected_months)
    marker_file.write_text(str(tracker.last_batch))
    return stored


def stream_register_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each delivered registration into a stored table, and quarantine undated rows."""
    job = StreamJob(
        spark, "current_registrations", data_dir, output_dir, files_per_batch
    )
    feed = require_columns(
        job.source("registration_feed"),
        SCHEMAS["registration_feed"],
        "registration_feed",
    )
    fields = [name for name in REGISTRATION_SCHEMA if name != "reg_id"]
    valid_deliveries = deduplicate_stream(
        filter_dated_deliveries(feed), ["reg_id", "delivery_id"]
    )
    tracker, _ = run_concurrently(
        spark,
        lambda: job.follow_versions(
            valid_deliveries, fields, n_versions=count("version")
        ),
        lambda: job.append(
            "undated_arrivals",
            deduplicate_stream(feed.filter("datv IS NULL"), feed.columns),
        ),
    )
    stored = _upsert(tracker, job.output, job.name)
    return stored.select(
        "reg_id", "delivery_id", *DISPLAY_FIELDS, "n_versions", *volume_column(stored)
    )


def _compute_delivery_metrics(changed: DataFrame) -> DataFrame:
    check_exprs = (
        f"IF({predicate}, sign, 0) AS {name}"
        for name, predicate in QUALITY_CHECKS.items()
    )
    delay_expr = "datediff(received_day, datv) AS max_delay_days"
    return changed.selectExpr(
        "received_day", "sign * copies AS n_rows", "sign", *check_exprs, delay_expr
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each day's deliveries for duplicates, undated rows, late arrivals and invalid codes."""
    job = StreamJob(spark, "delivery_quality", data_dir, output_dir, files_per_batch)
    derived_cols = {
        "received_day": utc_day("received_at"),
        "marche": market_of("march"),
    }
    keys = ["delivery_id", "datv", "im_ri", *derived_cols]
    deliveries = (
        job.source("registration_feed")
        .withColumns(derived_cols)
        .selectExpr(*keys, "true AS arrived")
    )
    tracker = Changes(deliveries, keys, job.checkpoint, copies=count("arrived"))
    daily_metrics = tracker.totals(
        _compute_delivery_metrics, ["received_day"], largest=["max_delay_days"]
    )
    return job.output.write(
        job.name, daily_metrics.withColumnRenamed("sign", "n_deliveries")
    )
