"""Append uploaded yearly files to the register. Their rows have no IDs and may include a volume."""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    when,
)

from platemart.errors import InputError
from platemart.functions.dates import month_start
from platemart.functions.text import label
from platemart.operators.checks import missing_columns
from platemart.operators.lookups import Lookup
from platemart.operators.numbering import with_row_number
from platemart.operators.sales import TYPE_CODE_COLUMN, sum_by
from platemart.operators.sheets import (
    SHEET_KEYS,
    extract_data_rows,
    compute_sheet_digests,
    extract_sheet_headers,
)
from platemart.operators.volumes import VOLUME, with_volume
from platemart.plans.enrichment.market_types import build_genre_lookup, with_market_type
from platemart.plans.intake.uploads import (
    UPLOAD_COLUMNS,
    VOLUME_HEADER,
    parse_volume,
    with_upload_status,
)
from platemart.plans.intake.yearly_files import (
    FIELDS,
    to_register_schema,
    dedup_key_columns,
    parse_rows,
    resolve_yearly_layouts,
    filter_yearly_rows,
)
from platemart.settings import NEW_VEHICLE_CODE
from platemart.sources.csv_files import parse_sheet_rows
from platemart.sources.csv_folder import LINE_BITS, CsvFolder
from platemart.sources.growing import BATCH_COLUMN, GrowingTable
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked, read_full_register
from platemart.sources.workspace import materialize, stage

log = logging.getLogger(__name__)

# Possible outcomes for an uploaded sheet.
APPENDED = "appended"
ALREADY_APPLIED = "already applied"
REFUSED = "refused"

_LINEAGE_COLUMNS = (*SHEET_KEYS, "sheet_digest")


def _is_field_missing(field: str) -> Column:
    return col("positions")[(*FIELDS, VOLUME).index(field)] < 0


def read_uploads(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read the CSV files at ``path``. Unreadable files are returned as empty sheets, which fail validation."""
    csv_folder = CsvFolder(spark, path, separator)
    if csv_folder.manifest.isEmpty():
        raise InputError(f"there is no CSV file at {path}")
    skipped_files = csv_folder.skipped().selectExpr(
        f"shiftleft(file_no, {LINE_BITS}) AS row_id", *SHEET_KEYS
    )
    return filter_yearly_rows(
        parse_sheet_rows(csv_folder).unionByName(
            skipped_files, allowMissingColumns=True
        )
    )


def load_upload_rows(
    spark: SparkSession, data_dir: str, upload_dir: str | None, separator: str
) -> DataFrame:
    """Load rows from the CSV files in ``upload_dir`` if given, otherwise from the yearly files in ``data_dir``."""
    if upload_dir:
        return read_uploads(spark, upload_dir, separator)
    return filter_yearly_rows(read_checked(spark, data_dir, "workbook_rows"))


def to_register_rows(
    rows: DataFrame, sheets: DataFrame, genre_lookup: Lookup
) -> DataFrame:
    """Convert the dated rows of ``sheets`` to the register schema, with a provisional ``reg_id`` in source order."""
    volume_index = (array_position("header", VOLUME_HEADER) - 1).cast("int")
    layouts = resolve_yearly_layouts(sheets.withColumn("volume_at", volume_index))
    layouts = layouts.withColumn(
        "positions", array_append("positions", col("volume_at"))
    )
    data_rows = extract_data_rows(
        rows, layouts, (*FIELDS, VOLUME), keep=["positions", "sheet_digest"]
    ).withColumns(
        {
            VOLUME: when(_is_field_missing(VOLUME), 1.0).otherwise(
                parse_volume(VOLUME)
            ),
            "im_ri": when(_is_field_missing("im_ri"), str(NEW_VEHICLE_CODE)).otherwise(
                col("im_ri")
            ),
            "lacks_market": _is_field_missing("march"),
        }
    )
    parsed = stage(
        parse_rows(
            data_rows.select(
                "row_id",
                *_LINEAGE_COLUMNS,
                *dedup_key_columns(),
                VOLUME,
                "lacks_market",
            )
        )
    )
    parsed = parsed.withColumnRenamed("row_id", "reg_id")
    enriched = with_market_type(
        to_register_schema(parsed, VOLUME, *_LINEAGE_COLUMNS, "lacks_market"),
        genre_lookup,
    )
    labelled = enriched.withColumn(
        "march", expr("IF(lacks_market, type_marche, march)")
    )
    return labelled.drop("lacks_market", "label_source")


class ExtendedRegister:
    """An output folder's ``registrations`` table: a copy of the register plus one partition per append.

    Each appended row stores its source sheet and that sheet's digest, so there is no separate state table that could
    go out of sync after an interrupted run. An append writes only the new rows. From the existing data it reads only
    the lineage columns and the IDs of the last batch.
    """

    def __init__(self, output: OutputFolder, data_dir: str) -> None:
        self._output = output
        self._genres = build_genre_lookup(
            read_checked(output.spark, data_dir, "genre_markets")
        )
        self._table = GrowingTable(output.claim_table("registrations"))
        self._volumes = GrowingTable(output.claim_table("batch_volumes"))
        self._schema = (
            output.read("registrations")
            if self._table.batches()
            else self._copy(data_dir)
        ).schema

    def _copy(self, data_dir: str) -> DataFrame:
        """Initialize batch 0 from the register another job wrote to the output folder, or else from ``data_dir``."""
        exists_in_output = self._output.has(
            "registrations"
        ) and self._table.folder.find("{*/,}*.parquet")
        register = with_volume(
            read_full_register(
                self._output.spark,
                self._output.root.path if exists_in_output else data_dir,
            )
        )
        register = register.withColumns(
            dict.fromkeys(
                missing_columns(register, _LINEAGE_COLUMNS), lit(None).cast("string")
            )
        )
        initial_batch = (
            with_market_type(register, self._genres)
            .drop("label_source", "annee")
            .withColumn(BATCH_COLUMN, lit(0))
        )
        self._output.write(
            "batch_volumes", self._monthly(initial_batch).limit(0), [BATCH_COLUMN]
        )
        return self._output.write("registrations", initial_batch, [BATCH_COLUMN])

    def rows(self) -> DataFrame:
        """Read the current contents of the register."""
        return self._table.read(self._schema)

    def uploaded(self) -> DataFrame:
        """Return the stored rows that came from uploaded sheets."""
        return self.rows().filter("sheet_digest IS NOT NULL")

    def judge(self, rows: DataFrame) -> DataFrame:
        """Validate each uploaded sheet and return its header, digest, ``outcome`` and ``reuses_name`` flag."""
        applied_versions = self.uploaded().select(*_LINEAGE_COLUMNS).distinct()
        applied_digests = applied_versions.groupBy(*SHEET_KEYS).agg(
            collect_list("sheet_digest").alias("seen")
        )
        sheets = with_upload_status(extract_sheet_headers(rows)).join(
            compute_sheet_digests(rows), [*SHEET_KEYS]
        )
        outcome = (
            when(col("status") != "accepted", REFUSED)
            .when(array_contains("seen", col("sheet_digest")), ALREADY_APPLIED)
            .otherwise(APPENDED)
        )
        outcome_cols = {
            "outcome": outcome,
            "reuses_name": (outcome == APPENDED) & isnotnull("seen"),
        }
        sheets = materialize(
            sheets.join(applied_digests, [*SHEET_KEYS], "left")
            .withColumns(outcome_cols)
            .drop("seen")
        )
        if n_refused := sheets.filter(col("outcome") == REFUSED).count():
            log.warning(
                "%d sheets are refused; upload_sheets lists them with their missing columns",
                n_refused,
            )
        return sheets

    def lines(self, rows: DataFrame, sheets: DataFrame) -> DataFrame:
        """Convert the rows of ``sheets`` with :func:`to_register_rows`, ready to pass to :meth:`add`."""
        return to_register_rows(rows, sheets, self._genres)

    def add(self, *dfs: DataFrame) -> None:
        """Write ``dfs`` as the next batch. IDs continue from the last batch, in argument order and then by ``reg_id``."""
        if not dfs:
            return
        last_batch_id = max(self._table.batches(), default=0)
        last_batch = self.rows().filter(col(BATCH_COLUMN) == last_batch_id)
        max_reg_id = last_batch.selectExpr("coalesce(max(reg_id), 0)").first()[0]
        new_batch = last_batch.limit(0)
        for df, offset in zip(
            dfs, accumulate((df.count() for df in dfs[:-1]), initial=max_reg_id)
        ):
            numbered = with_row_number(df, "reg_id", "line_no").withColumn(
                "reg_id", col("line_no") + offset
            )
            new_batch = new_batch.unionByName(
                numbered.drop("line_no"), allowMissingColumns=True
            )
        self._table.add(last_batch_id + 1, new_batch)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the valid sheets in ``rows`` that are not yet applied, and return every sheet with its ``outcome``.

        Sheets are matched to applied ones by name and content digest. Without an ``IM_RI`` column, rows default to
        new vehicles. Without a ``MARCH`` column, the market is looked up from the vehicle genre.
        """
        sheets = self.judge(rows)
        new_sheets = sheets.filter(col("outcome") == APPENDED)
        n_new, n_reused_names = new_sheets.selectExpr(
            "count(*)", "count_if(reuses_name)"
        ).first()
        if n_reused_names:
            log.warning(
                "%d sheets differ from earlier ones of their name and are appended beside them",
                n_reused_names,
            )
        if n_new:
            self.add(self.lines(rows, new_sheets))
        return sheets

    @staticmethod
    def _monthly(rows: DataFrame) -> DataFrame:
        return sum_by(
            rows,
            BATCH_COLUMN,
            month_start("datv").alias("month_start"),
            "type_marche",
            label(TYPE_CODE_COLUMN).alias(TYPE_CODE_COLUMN),
        )

    def publish_volumes(self) -> None:
        """Write monthly volumes per market and per type code, incrementally aggregating only new batches."""
        monthly = self._monthly(self.rows())
        for batch_id in set(self._table.batches()) - set(self._volumes.batches()):
            self._volumes.add(batch_id, monthly.filter(col(BATCH_COLUMN) == batch_id))
        batch_volumes = self._volumes.read(monthly.schema)
        self._output.write_all(
            market_volumes=sum_by(batch_volumes, "month_start", "type_marche"),
            type_code_volumes=sum_by(batch_volumes, "month_start", TYPE_CODE_COLUMN),
        )


def upload_file_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upload_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Append uploaded sheets to the register. Their rows have no IDs and may include a volume.

    Reads the CSV files in ``upload_dir`` if given, otherwise the yearly files in ``data_dir``. Identical rows may be
    different vehicles, so they are not deduplicated. The register in ``output_dir`` starts as a copy of the one in
    ``data_dir``. The job is idempotent: each sheet is applied exactly once across reruns and interruptions.
    """
    rows = load_upload_rows(spark, data_dir, upload_dir, separator)
    output = OutputFolder(spark, output_dir)
    register = ExtendedRegister(output, data_dir)
    n_rows_before = register.rows().count()
    sheets = output.write("upload_sheets", register.append(rows))
    register.publish_volumes()
    registrations = register.rows()
    outcome_counts = dict(sheets.groupBy("outcome").count().collect())
    output.report(
        "append",
        sheets=outcome_counts,
        added_rows=registrations.count() - n_rows_before,
    )
    return registrations.select(
        "reg_id", *UPLOAD_COLUMNS, "type_marche", VOLUME, *SHEET_KEYS
    )
