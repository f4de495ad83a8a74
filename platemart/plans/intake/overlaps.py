"""Deduplicate uploads that overlap each other or the register, such as an extract re-sent under another name.

A sheet digest cannot detect these overlaps, so individual lines are matched instead. Identical lines within one sheet
are different vehicles and are summed. Across sheets they are the same vehicles, so a line counts with its maximum
volume in any one sheet. Negative corrections are matched separately in the same way.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    every,
    expr,
    first,
    least,
    lit,
    min_by,
    nullif,
    signum,
    some,
    struct,
    when,
    xxhash64,
)

from platemart.functions.numeric import snap
from platemart.operators.bloom import with_bloom_flag
from platemart.operators.checks import missing_columns
from platemart.operators.sheets import SHEET_KEYS, extract_sheet_headers
from platemart.operators.volumes import VOLUME, with_volume
from platemart.plans.enrichment.market_types import build_genre_lookup
from platemart.plans.intake.appending import (
    ALREADY_APPLIED,
    APPENDED,
    ExtendedRegister,
    to_register_rows,
    load_upload_rows,
)
from platemart.plans.intake.uploads import UPLOAD_COLUMNS, with_upload_status
from platemart.plans.intake.yearly_files import FIELDS
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import (
    REGISTRATION_SCHEMA,
    read_checked,
    read_full_register,
)
from platemart.sources.workspace import stage

TOPPED_UP = "topped up"

# A sheet is flagged as re-sent if at least this share of its vehicles first appeared in a single earlier sheet.
RESEND_SHARE_THRESHOLD = 0.5


def _aggregate_net_volumes(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per sheet and distinct line, with its lowest id and net volume. Zero volumes are dropped."""
    totals = rows.groupBy(*FIELDS, *SHEET_KEYS, *extra_keys).agg(
        F.sum(VOLUME).alias(VOLUME), F.min("reg_id").alias("reg_id")
    )
    return totals.filter(snap(VOLUME) != 0)


def _find_stored_lines(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the positive and negative volume, each with its first sheet, of stored lines that may match ``lines``.

    Volumes are netted per sheet first, so lines reversed by a restatement do not count as stored. Only the date range
    of ``lines`` is read, and only the rows that pass a Bloom filter are shuffled.
    """
    n_lines, min_date, max_date = lines.selectExpr(
        "count(*)", "min(datv)", "max(datv)"
    ).first()
    empty_to_null = {
        name: nullif(name, lit(""))
        for name in FIELDS
        if REGISTRATION_SCHEMA[name] == "string"
    }
    null_sheet_keys = dict.fromkeys(
        missing_columns(register, SHEET_KEYS), lit(None).cast("string")
    )
    rows = (
        with_volume(register)
        .filter(col("datv").between(min_date, max_date))
        .withColumns(empty_to_null | null_sheet_keys)
    )
    candidates = with_bloom_flag(
        rows, lines, n_lines, xxhash64(*FIELDS), "_suspected"
    ).filter("_suspected")
    first_sheet_keys = (min_by(name, "reg_id").alias(name) for name in SHEET_KEYS)
    by_sign = _aggregate_net_volumes(candidates).groupBy(
        *FIELDS, signum(VOLUME).alias("sign")
    )
    return by_sign.agg(F.sum(VOLUME).alias(VOLUME), *first_sheet_keys).drop("sign")


def match_lines(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Return each sheet's distinct lines with their total ``ventes`` and the overlapping volume, ``held``.

    A line overlaps if it is in the register or in a sheet where it was read earlier. ``first_sheet`` identifies its
    earliest source, with null fields if that row was not uploaded. Lines that sum to 0 are dropped. Identical lines are
    aggregated before the shuffle, so even the most frequent line is one row per sheet, and sheets are never compared
    pairwise.
    """
    uploaded_lines = _aggregate_net_volumes(lines, "type_marche", "sheet_digest")
    all_lines = uploaded_lines.unionByName(
        _find_stored_lines(register, lines), allowMissingColumns=True
    )
    line_window = Window.partitionBy(*FIELDS, signum(VOLUME)).orderBy(
        asc_nulls_first("reg_id")
    )
    max_prior_volume = F.max(F.abs(VOLUME)).over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_columns = {
        "held": signum(VOLUME)
        * least(F.abs(VOLUME), coalesce(max_prior_volume, lit(0.0))),
        "first_sheet": first(struct(*SHEET_KEYS)).over(line_window),
    }
    return all_lines.withColumns(match_columns).filter("reg_id IS NOT NULL")


def summarize_sheet_overlaps(matched_lines: DataFrame) -> DataFrame:
    """Summarize overlaps per sheet and earliest source sheet: ``n_lines``, volume and share of the sheet's volume.

    Negative corrections count by their absolute value.
    """
    source_keys = (
        when(col("held") != 0, col("first_sheet")[name]).alias(f"first_{name}")
        for name in SHEET_KEYS
    )
    agg_exprs = (
        "count_if(held != 0) AS n_lines",
        "sum(abs(held)) AS held",
        f"sum(abs({VOLUME})) AS stated",
    )
    sheet_pairs = matched_lines.groupBy(*SHEET_KEYS, *source_keys).agg(
        *map(expr, agg_exprs)
    )
    shares = sheet_pairs.withColumn(
        "share", col("held") / F.sum("stated").over(Window.partitionBy(*SHEET_KEYS))
    )
    return (
        shares.filter("n_lines > 0")
        .withColumn("is_resent", F.round("share", 9) >= RESEND_SHARE_THRESHOLD)
        .drop("stated")
    )


def upload_overlaps(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    register_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Report, before an append, how much of each uploaded sheet is already in the register or another sheet.

    Reads the same uploads as ``upload_file_append``, excluding rejected sheets. They are compared with the extended
    register in ``register_dir`` if given, otherwise with the register in the data folder. No data is modified.
    """
    rows = load_upload_rows(spark, data_dir, upload_dir, separator)
    sheets = (
        with_upload_status(extract_sheet_headers(rows))
        .filter("status = 'accepted'")
        .withColumn("sheet_digest", lit(""))
    )
    lines = to_register_rows(
        rows, sheets, build_genre_lookup(read_checked(spark, data_dir, "genre_markets"))
    )
    return summarize_sheet_overlaps(
        match_lines(lines, read_full_register(spark, register_dir or data_dir))
    )


def upload_file_top_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upload_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Append only the uploaded vehicles that are not yet in the register, and return the register's uploaded rows.

    Uses the same uploads and register as ``upload_file_append``. Each line with additional volume becomes one row with
    that volume. All rows are written as one batch, so an interrupted or repeated run creates no duplicates.
    """
    rows = load_upload_rows(spark, data_dir, upload_dir, separator)
    output = OutputFolder(spark, output_dir)
    register = ExtendedRegister(output, data_dir)
    sheets = register.judge(rows)
    matched_lines = stage(
        match_lines(
            register.lines(rows, sheets.filter(col("outcome") == APPENDED)),
            register.rows(),
        )
    )
    new_volume = snap(f"{VOLUME} - held")
    register.add(
        matched_lines.withColumn(VOLUME, new_volume)
        .filter(col(VOLUME) != 0)
        .drop("held", "first_sheet")
    )

    overlap_outcome = when(every(new_volume == 0), ALREADY_APPLIED).when(
        some(col("held") != 0), TOPPED_UP
    )
    sheets = sheets.join(
        matched_lines.groupBy(*SHEET_KEYS).agg(overlap_outcome.alias("overlap")),
        [*SHEET_KEYS],
        "left",
    )
    sheets = sheets.withColumn("outcome", coalesce("overlap", "outcome")).drop(
        "overlap"
    )
    sheets = output.write_all(
        upload_sheets=sheets, upload_overlaps=summarize_sheet_overlaps(matched_lines)
    )["upload_sheets"]
    register.publish_volumes()
    output.report("top_up", sheets=dict(sheets.groupBy("outcome").count().collect()))
    return register.uploaded().select(
        "reg_id", *UPLOAD_COLUMNS, "type_marche", VOLUME, *SHEET_KEYS
    )
