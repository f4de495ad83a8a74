"""Apply uploads that replace an earlier sheet of the same name, such as a year-to-date file re-sent every month.

Appending such a sheet would double-count its existing lines, so only the delta against the stored lines is appended:
new lines with their volume, and removed lines with their volume negated. Every analysis sums volumes, so all of them
reflect the new version without any stored file being rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from platemart.functions.dates import month_start
from platemart.operators.lookups import Lookup
from platemart.operators.series import series_window
from platemart.operators.sheets import SHEET_KEYS
from platemart.operators.volumes import VOLUME
from platemart.plans.intake.appending import (
    ALREADY_APPLIED,
    APPENDED,
    ExtendedRegister,
    load_upload_rows,
)
from platemart.plans.intake.yearly_files import FIELDS
from platemart.sources.growing import BATCH_COLUMN
from platemart.sources.outputs import OutputFolder
from platemart.sources.workspace import stage

RESTATED = "restated"

# Uploaded lines have no id, so they are matched on this composite key.
_LINE_KEYS = (*SHEET_KEYS, "sheet_digest", *FIELDS, "type_marche")

# A delta below this fraction of the summed absolute volumes is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def diff_line_volumes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per line whose total volume changed, with the delta from ``old`` to ``new`` in ``ventes``.

    ``is_gone`` flags lines missing from ``new``. ``reg_id`` is the line's lowest id in ``new``, or in ``old`` for those
    lines. Identical lines are aggregated before the shuffle, so any number of them shuffles as one row per task.
    """
    reversals = old.selectExpr(*_LINE_KEYS, f"-{VOLUME} AS change", "reg_id AS old_id")
    additions = new.selectExpr(*_LINE_KEYS, f"{VOLUME} AS change", "reg_id AS new_id")
    agg_exprs = (
        f"sum(change) AS {VOLUME}",
        "sum(abs(change)) AS turnover",
        "count(new_id) = 0 AS is_gone",
        "coalesce(min(new_id), min(old_id)) AS reg_id",
    )
    deltas = (
        reversals.unionByName(additions, allowMissingColumns=True)
        .groupBy(*_LINE_KEYS)
        .agg(*map(expr, agg_exprs))
    )
    return deltas.filter(F.abs(VOLUME) > _ROUNDING_TOLERANCE * col("turnover")).drop(
        "turnover"
    )


def restate_sheets(register: ExtendedRegister, rows: DataFrame) -> DataFrame:
    """Update the stored volumes of each accepted sheet to match ``rows``, and return every sheet with its ``outcome``.

    A sheet with a new name is appended in full, and a rejected sheet changes nothing. All changes are written as one
    batch and depend on no state other than the register, so an interrupted or repeated run applies nothing twice.
    """
    sheets = register.judge(rows)
    is_known = col("reuses_name") | (col("outcome") == ALREADY_APPLIED)
    known_sheets = sheets.filter(is_known)
    new_sheets = sheets.filter(~is_known & (col("outcome") == APPENDED))
    changes = [] if new_sheets.isEmpty() else [register.lines(rows, new_sheets)]
    if not known_sheets.isEmpty():
        digest_lookup = Lookup(
            known_sheets.select(*SHEET_KEYS, "sheet_digest"), *SHEET_KEYS
        )
        stored_lines = digest_lookup.attach(
            register.uploaded().drop("sheet_digest"), *map(col, SHEET_KEYS)
        )
        deltas = stage(
            diff_line_volumes(
                stored_lines.filter("sheet_digest IS NOT NULL"),
                register.lines(rows, known_sheets),
            )
        )
        changes += [
            deltas.filter(condition).drop("is_gone")
            for condition in ("is_gone", "NOT is_gone")
        ]
        changed_sheets = (
            deltas.select(*SHEET_KEYS).distinct().withColumn("changed", lit(True))
        )
        outcome = (
            when(col("changed"), RESTATED)
            .when(is_known, ALREADY_APPLIED)
            .otherwise(col("outcome"))
        )
        sheets = (
            sheets.join(changed_sheets, [*SHEET_KEYS], "left")
            .withColumn("outcome", outcome)
            .drop("changed")
        )
    register.add(*changes)
    return sheets


def upload_history(register: ExtendedRegister) -> DataFrame:
    """Return the ``added`` and ``withdrawn`` volumes and the running ``ventes`` per sheet, batch, month and market."""
    series_keys = [*SHEET_KEYS, "month_start", "type_marche"]
    by_batch = (
        register.uploaded()
        .withColumn("month_start", month_start("datv"))
        .groupBy(*series_keys, BATCH_COLUMN)
    )
    totals = by_batch.agg(
        expr("sum(greatest(ventes, 0)) AS added"),
        expr("sum(greatest(-ventes, 0)) AS withdrawn"),
    )
    return totals.withColumn(
        VOLUME,
        F.sum(col("added") - col("withdrawn")).over(
            series_window(series_keys, BATCH_COLUMN)
        ),
    )


def upload_file_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upload_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Replace earlier sheets with uploads of the same name by appending the deltas, and return the upload history.

    Uses the same uploads and register as ``upload_file_append``, and the two jobs can share an ``output_dir``.
    Re-sending an older version restores it. A sheet without lines is rejected because it may be truncated; to retract
    an entire sheet, send it with a single line whose ``VENTES`` is 0.
    """
    rows = load_upload_rows(spark, data_dir, upload_dir, separator)
    output = OutputFolder(spark, output_dir)
    register = ExtendedRegister(output, data_dir)
    sheets = output.write("upload_sheets", restate_sheets(register, rows))
    register.publish_volumes()
    output.report(
        "restatement", sheets=dict(sheets.groupBy("outcome").count().collect())
    )
    return output.write("upload_history", upload_history(register))
