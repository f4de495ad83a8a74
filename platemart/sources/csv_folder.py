"""Discover the CSV files under a path, build a manifest DataFrame and read their records.

As with any file source, the driver only lists file names and the executors open the files. A text scan detects each
file's line ending and validates its encoding, then the CSV parser reads each valid file once.
"""

import logging
import re
import uuid
from collections import defaultdict
from functools import reduce
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    url_decode,
    when,
)

from platemart.sources.literals import create_literal_df
from platemart.sources.location import Location
from platemart.sources.workspace import materialize

log = logging.getLogger(__name__)

# Quotes are escaped by doubling (RFC 4180), there is no other escape character, and whitespace is preserved.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The parser preallocates space for a record's cells. This cap is 64 times a spreadsheet's column limit.
MAX_CELLS = 1 << 20
LINE_BITS = 33

# Directory layout of sheets partitioned by name, and the partition value Spark writes for an empty name.
_PARTITION_PATH_PATTERN = re.compile(r"(?:file_name=([^/]*)/)?sheet_name=([^/]*)/[^/]*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SYSTEM_FILE_PATTERN = r"(?:^|/)(?:\.|_temporary/)"
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)_[^/=]*(?:/|$)")
_PART_FILE_PATTERN = re.compile(r"(.*\.csv)/part-[^/]*", re.IGNORECASE)


def _list_csv_paths(folder: Location) -> list[str]:
    """Recursively list the ``*.csv`` files under ``folder`` as relative paths."""
    prefix_length, entries = len(folder.qualified) + 1, []
    for depth in count(1):
        if not (matches := folder.find("/".join("*" * depth))):
            break
        entries += [path[prefix_length:] for path in matches]
    parent_dirs = {path.rpartition("/")[0] for path in entries}
    return [
        path
        for path in entries
        if path.lower().endswith(".csv") and path not in parent_dirs
    ]


def _parse_sheet_path(path: str) -> tuple[str, str, str]:
    """Parse a file path into the workbook name, the sheet name and the path shared by the sheet's part files."""
    if partition_match := _PARTITION_PATH_PATTERN.fullmatch(path):
        return (
            *(
                "" if name == _NULL_PARTITION else unquote(name)
                for name in partition_match.groups("")
            ),
            path,
        )
    sheet_path = (
        part_match[1] if (part_match := _PART_FILE_PATTERN.fullmatch(path)) else path
    )
    workbook, _, basename = sheet_path.rpartition("/")
    return workbook or basename, basename.rpartition(".")[0], sheet_path


def _input_file_path() -> Column:
    """Return the URL-decoded, fully qualified path of each row's source file."""
    return url_decode(replace(col("file_path"), lit("+"), lit("%2B"))).alias("address")


def _sniff_dialect(lines: DataFrame, separator: str) -> DataFrame:
    """Detect the parser settings for each ``file_path`` from ``lines``, the file contents split on LF.

    ``line_ending`` is the first CR, LF or CRLF outside quotes. Spark's auto-detection would rewrite line breaks inside
    cells. Only lines with an unbalanced quote or an embedded CR are shuffled individually; the rest are pre-aggregated.
    """

    def count_occurrences(substring: str) -> Column:
        return octet_length(
            replace("value", lit(substring), lit(f"{substring} "))
        ) - octet_length("value")

    lines = lines.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        (count_occurrences('"') % 2).alias("flips"),
        (count_occurrences(separator) + 1).alias("n_cells"),
    )
    has_inner_cr = (
        r"contains(value, '\r') AND instr(value, '\r') BETWEEN 1 AND length(value) - 1"
    )
    lines = lines.withColumn("breaks", expr(f"flips = 1 OR {has_inner_cr}"))
    # For ordinary lines only the ending matters. Use it as a grouping key, because aggregating strings or structs
    # would make Spark sort every line.
    lines = lines.withColumn(
        "text", expr(r"IF(breaks, value, IF(endswith(value, '\r'), '\r', ''))")
    )
    group_keys = (
        "file_path",
        "file_size",
        "block",
        "flips",
        "breaks",
        "text",
        expr("IF(breaks, line, NULL)"),
    )
    line_stats = lines.groupBy(*group_keys).agg(
        struct("block", F.min("line").alias("line")).alias("position"),
        struct("block", F.max("line").alias("line")).alias("last_position"),
        bool_and(is_valid_utf8("value")).alias("is_text"),
        F.sum(octet_length("value") + 1).alias("n_bytes"),
        F.max("n_cells").alias("widest"),
        F.sum("n_cells").alias("n_cells"),
    )
    ends_quoted = (
        F.sum("flips").over(Window.partitionBy("file_path").orderBy("position")) % 2
    )
    requoted_line_sql = """IF(ends_quoted != flips, '"', '') || text || '\n'"""
    first_line_break = regexp_substr(
        regexp_replace(expr(requoted_line_sql), r'"[^"]*+"?', " "), lit(r"\r\n|\r|\n")
    )
    # An LF is appended to the last line even if the file has none; the reader also strips a three-byte BOM.
    ends_early = "min(position) FILTER (WHERE ending IS NOT NULL) = max(last_position)"
    ends_early += " AND file_size - sum(n_bytes) NOT IN (0, 3)"
    file_stats = (
        line_stats.withColumn("ends_quoted", ends_quoted)
        .withColumn("ending", first_line_break)
        .groupBy("file_path", "file_size")
        .agg(
            expr(
                "min_by(ending, position) FILTER (WHERE ending IS NOT NULL) AS ending"
            ),
            expr(
                r"min_by(IF(endswith(text, '\r'), '\r\n', '\n'), position) AS first_ending"
            ),
            expr(f"{ends_early} AS ends_early"),
            expr("bool_and(is_text) AS is_text"),
            expr("bool_or(breaks) AS has_inner_breaks"),
            expr("max(widest) AS widest"),
            expr("sum(n_cells) AS n_cells"),
        )
    )
    return file_stats.selectExpr(
        "file_path",
        "file_size",
        r"IF(ends_early AND ending = '\r\n', '\r', coalesce(ending, first_ending)) AS line_ending",
        "has_inner_breaks",
        f"least(IF(has_inner_breaks, n_cells, widest), {MAX_CELLS}) AS most_cells",
        rf"""CASE WHEN NOT is_text THEN 'it is no UTF-8 text'
                  WHEN widest > {MAX_CELLS} AND line_ending != '\r' THEN 'a row has more than {MAX_CELLS} cells'
             END AS skipped_because""",
    )


class CsvFolder:
    """Reader for the CSV files under ``path``, which may be a directory or a single file.

    ``manifest`` has one row per file: its relative ``path``, the ``file_name`` and ``sheet_name`` derived from it,
    a ``file_no`` ordered by those names, its ``line_ending`` and, for skipped files, the reason in
    ``skipped_because``. Skipped files are also logged.
    """

    def __init__(self, spark: SparkSession, path: str, separator: str = ",") -> None:
        self._spark, self.separator = spark, separator
        root = Location(spark, path)
        qualified_paths = {root.name: root.qualified} if root.is_file() else {}
        qualified_paths = qualified_paths or {
            name: f"{root.qualified}/{name}" for name in _list_csv_paths(root)
        }
        self._roots = [root.pattern] * bool(qualified_paths)
        self._options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": "*" if root.is_file() else "*.[cC][sS][vV]",
        }
        qualified_paths |= self._mount(qualified_paths)

        sheets = sorted((*_parse_sheet_path(name), name) for name in qualified_paths)
        file_rows = (
            (
                file_no,
                name,
                workbook,
                sheet,
                file_no > 0 and sheets[file_no - 1][2] == sheet_path,
                qualified_paths[name],
            )
            for file_no, (workbook, sheet, sheet_path, name) in enumerate(sheets)
        )
        schema = "file_no bigint, path string, file_name string, sheet_name string, continues boolean, address string"
        lines = (
            self._reader()
            .option("ignoreCorruptFiles", "true")
            .text(self._roots, lineSep="\n")
        )
        dialects = _sniff_dialect(lines, separator).select("*", _input_file_path())
        skip_reason = (
            when(
                col("path").rlike(_SYSTEM_FILE_PATTERN),
                "it is a hidden or temporary file",
            )
            .when(isnull("file_path"), "it is empty or cannot be opened")
            .otherwise(col("skipped_because"))
        )
        manifest = create_literal_df(spark, file_rows, schema).join(
            dialects, "address", "left"
        )
        self.manifest = materialize(manifest.withColumn("skipped_because", skip_reason))
        for name, reason in (
            self.skipped()
            .orderBy("path")
            .select("path", "skipped_because")
            .toLocalIterator()
        ):
            log.warning("in %s, %s is skipped: %s", root.path, name, reason)

    def _mount(self, qualified_paths: dict[str, str]) -> dict[str, str]:
        """Mount the files Spark ignores because a path component starts with an underscore, and return their new URIs.

        The mounts are Hadoop ViewFs links, so executors read the files in place.
        """
        hidden_paths = [
            name
            for name in qualified_paths
            if _HIDDEN_PATH_PATTERN.search(name)
            and not re.search(_SYSTEM_FILE_PATTERN, name)
        ]
        mount_table = uuid.uuid4().hex
        links = {name: f"/{i}.csv" for i, name in enumerate(hidden_paths)}
        for name, link in links.items():
            self._options[f"fs.viewfs.mounttable.{mount_table}.link.{link}"] = quote(
                qualified_paths[name], safe="/:@"
            )
            self._roots.append(f"viewfs://{mount_table}{link}")
        return {name: f"viewfs://{mount_table}{link}" for name, link in links.items()}

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(**self._options)

    def skipped(self) -> DataFrame:
        """Return the manifest rows for skipped files."""
        return self.manifest.filter("skipped_because IS NOT NULL")

    def readable(self) -> DataFrame:
        """Return the manifest rows for readable files."""
        return self.manifest.filter("skipped_because IS NULL")

    def records(self, schema: str, in_order: bool, **options: str) -> DataFrame:
        """Read the records of all readable files, along with their ``file_path``.

        With ``in_order``, each file is read by a single task and ``line`` increases in file order. Otherwise large
        files are split across tasks, unless a cell contains a line break.
        """
        dialects = self.readable().groupBy("line_ending")
        dialects = dialects.agg(
            F.count("*").alias("n_files"),
            F.max("most_cells"),
            bool_or("has_inner_breaks"),
        ).collect()
        default_ending = (
            max(dialects, key=lambda dialect: dialect.n_files).line_ending
            if dialects
            else None
        )
        # A scan can only prune files by path, so list the exceptions explicitly and read all other files with the
        # most common line ending.
        exception_paths = defaultdict(list)
        file_kind = (
            when(isnull("skipped_because"), col("line_ending"))
            .otherwise("skipped")
            .alias("kind")
        )
        exceptions_df = (
            self.manifest.select(file_kind, "file_path")
            .filter(~col("kind").eqNullSafe(default_ending))
            .dropna()
        )
        for ending, path in exceptions_df.collect():
            exception_paths[ending].append(path)

        path, dfs = col("_metadata.file_path"), []
        line = (
            monotonically_increasing_id().bitwiseAND((1 << LINE_BITS) - 1).alias("line")
        )
        for ending, _, max_cells, has_inner_breaks in dialects or [("\n", 0, 1, False)]:
            reader = self._reader().options(
                **CSV_OPTIONS, **options, sep=self.separator, maxColumns=max_cells + 1
            )
            path_filter = (
                ~path.isin(sum(exception_paths.values(), []))
                if ending == default_ending
                else path.isin(exception_paths[ending])
            )
            df = reader.csv(
                self._roots,
                schema,
                lineSep=ending,
                multiLine=in_order or has_inner_breaks,
            )
            dfs.append(df.filter(path_filter).select("*", line, path))
        return reduce(DataFrame.union, dfs)
