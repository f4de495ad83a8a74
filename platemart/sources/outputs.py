"""Publish a job's tables and reports to its output directory."""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from platemart.errors import InputError, InsufficientDataError
from platemart.functions.text import quoted
from platemart.operators.checks import require_columns
from platemart.session import run_concurrently
from platemart.sources.location import Location
from platemart.sources.partitions import open_partitions
from platemart.sources.tables import read_raw_table, table_path
from platemart.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _read_back(rows: DataFrame, table: Location) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(table.path)
        .select(*map(quoted, rows.columns))
    )


def _write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    with open_partitions(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(partition_by))


def _compute_partition_checksums(rows: DataFrame, partition: str) -> set[tuple]:
    """Return the row count and an order-independent checksum for each value of ``partition``."""
    columns = list(map(quoted, rows.columns))
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return set(
        map(tuple, rows.groupBy(partition).agg(count("*"), F.sum(row_hash)).collect())
    )


class OutputFolder:
    """A job's output directory. It uses the input table layout, so one job's output can be the next job's input.

    A rerun only overwrites entries that this library published. Data is written to a staging path and then swapped
    in, and the previous version is archived under ``_replaced``. An interrupted swap is rolled back by the next job
    that accesses the table. If no path is given, output goes to a new directory under the shared work directory.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, is_fresh: bool = False
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path or new_scratch_path(spark))
        self._is_fresh = is_fresh or not path

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, (self.root / name).path, self._is_fresh)

    def claim(self, entry: str) -> Location:
        """Reserve ``entry`` for writing and return its location. Raise if it exists but platemart did not publish it."""
        target = self.root / entry
        marker = self.root / f"_published/{entry}"
        if not self._is_fresh and not marker.exists():
            if target.exists():
                raise InputError(
                    f"{target.path} was not published by platemart; choose another output folder"
                )
            marker.write_text("")
        self._settle(entry)
        return target

    def claim_table(self, name: str) -> Location:
        return self.claim(f"{name}.parquet")

    def table(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def table_names(self) -> list[str]:
        return [
            entry.name.removesuffix(".parquet")
            for entry in self.root.children()
            if entry.name.endswith(".parquet")
        ]

    def _settle(self, entry: str) -> None:
        """Recover ``entry`` from an interrupted swap: restore each backup, or archive it if already replaced."""
        for backup in (self.root / f"_switching/{entry}").children():
            path = unquote(backup.name)
            backup.move_to(
                self._archive(path) if (self.root / path).exists() else self.root / path
            )

    def _archive(self, path: str) -> Location:
        return self.root / f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}/{path}"

    def _switch(self, path: str, staging: Location) -> None:
        """Archive the table or partition at ``path`` and swap in ``staging``, if it exists."""
        target = self.root / path
        backup = (
            self.root / f"_switching/{path.partition('/')[0]}/{quote(path, safe='=')}"
        )
        if target_existed := target.exists():
            target.move_to(backup)
        if staging.exists():
            staging.move_to(target)
        if target_existed:
            backup.move_to(self._archive(path))

    def publish(self, entry: str, write_fn: Callable[[str], object]) -> Location:
        """Call ``write_fn`` with a staging path, then rename that path to ``entry`` only if the write succeeds."""
        target = self.claim(entry)
        with (self.root / "_drafts").scratch() as staging:
            write_fn(staging.path)
            self._switch(entry, staging)
        return target

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable | None = None,
    ) -> DataFrame:
        """Publish a table, replacing any previous version, and return it as read back from storage.

        ``verify`` is called on the staged data before the swap. If it or the write fails, the previous version is kept.
        """

        def write_and_verify(path: str) -> None:
            _write_parquet(rows, path, partition_by)
            if verify:
                verify(_read_back(rows, Location(self.spark, path)))

        return _read_back(rows, self.publish(f"{name}.parquet", write_and_verify))

    def replace_partitions(
        self, name: str, rows: DataFrame, partition: str, values: Collection
    ) -> DataFrame:
        """Overwrite the partitions listed in ``values`` with the matching ``rows`` and return the full table."""
        table = self.claim_table(name)
        with (self.root / "_drafts").scratch() as staging:
            partition_filter = col(partition).isin(set(values)) | (
                isnull(partition) & lit(None in values)
            )
            _write_parquet(rows.filter(partition_filter), staging.path, [partition])
            for value in values:
                partition_dir = (
                    f"{partition}={_NULL_PARTITION if value is None else value}"
                )
                self._switch(f"{table.name}/{partition_dir}", staging / partition_dir)
        return _read_back(rows, table)

    def refresh(self, name: str, rows: DataFrame, partition: str) -> DataFrame:
        """Like :meth:`write`, but overwrite only the partitions whose contents differ from the stored table.

        ``partition`` is a year or month column. Checksums are recomputed for both sides on every run, so the next run
        repairs an interrupted one. If the columns have changed, the whole table is rewritten.
        """
        has_rows = self.has(name) and any(
            "=" in child.name for child in self.table(name).children()
        )
        if not has_rows or set(self.read(name).columns) != set(rows.columns):
            return self.write(name, rows, [partition])
        checksum_tasks = (
            partial(_compute_partition_checksums, df, partition)
            for df in (rows, self.read_like(name, rows))
        )
        stale_partitions = {
            value
            for value, *_ in set.symmetric_difference(
                *run_concurrently(self.spark, *checksum_tasks)
            )
        }
        return self.replace_partitions(name, rows, partition, stale_partitions)

    def write_all(
        self, partition_by: Sequence[str] = (), /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        write_tasks = (
            partial(self.write, name, df, partition_by) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def has(self, name: str) -> bool:
        """Return True if the table was fully written, i.e. it has a ``_SUCCESS`` marker."""
        self._settle(f"{name}.parquet")
        return (self.table(name) / "_SUCCESS").exists()

    def read(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Read a published table. Raise if it is missing, incomplete or lacks any ``required`` column."""
        if not self.has(name):
            raise InputError(
                f"table {name} is absent or unfinished in {self.root.path}"
            )
        return require_columns(
            read_raw_table(self.spark, self.root.path, name), required, name
        )

    def read_like(self, name: str, rows: DataFrame) -> DataFrame:
        """Read a published table using the schema of ``rows``, even if it is empty and has no data files."""
        return _read_back(rows, self.table(name))

    def report(self, name: str, **metrics: object) -> None:
        """Log a job's metrics and write them to ``<name>.json`` alongside its tables."""
        metrics_json = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s: %s", name, metrics_json)
        self.claim(f"{name}.json").write_text(metrics_json + "\n")


class StageTracker:
    """Track completed stages so that a multi-stage job can resume after a restart.

    A completion marker is written once all of a stage's tables are published. It fingerprints the inputs and
    parameters, so a restart skips the stage while a run on new input recomputes it.
    """

    def __init__(
        self,
        output: OutputFolder,
        data_dir: str,
        inputs: Sequence[str],
        parameters: object = None,
    ) -> None:
        self.output = output
        self.finished: dict[str, OutputFolder] = {}
        self.skipped: dict[str, str] = {}
        paths = [table_path(data_dir, name) for name in inputs]
        input_signatures = [
            f"{path}: {Location(output.spark, path).signature()}" for path in paths
        ]
        self._signature = "\n".join([*input_signatures, repr(parameters)])

    def run(
        self, name: str, stage_fn: Callable[[OutputFolder], object]
    ) -> OutputFolder:
        """Run ``stage_fn`` unless the stage is already complete, and return the stage's output directory."""
        folder = self.output.subfolder(name)
        marker = folder.root / "_FINISHED"
        if marker.read_text() == self._signature:
            log.info("stage %s is already finished", name)
        else:
            marker.write_text("")
            stage_fn(folder)
            marker.write_text(self._signature)
        self.finished[name] = folder
        return folder

    def run_all(self, **stages: Callable[[OutputFolder], object]) -> None:
        """Run independent stages concurrently. If one fails, the others still finish and are marked complete.

        A stage with insufficient data is recorded in ``skipped`` and not marked complete, so a later run retries it.
        """

        def run_or_skip(name: str) -> None:
            try:
                self.run(name, stages[name])
            except InsufficientDataError as error:
                log.warning("stage %s is skipped: %s", name, error)
                self.skipped[name] = str(error)

        run_concurrently(
            self.output.spark, *(partial(run_or_skip, name) for name in stages)
        )
