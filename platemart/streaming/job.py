"""Shared scaffolding for streaming jobs. All stream state is kept in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from platemart.operators.deliveries import VERSION_COLUMNS
from platemart.operators.volumes import volume_column
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_stream, read_table, table_path
from platemart.streaming.changes import Changes, InitialState
from platemart.streaming.state import run_available_now


class StreamJob:
    """A stream over one input table that maintains the output table ``name``, with its checkpoint stored alongside."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.output = OutputFolder(spark, output_dir)
        self.checkpoint = self.output.root / f"_checkpoints/{name}"
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch

    def source(self, table_name: str) -> DataFrame:
        return read_stream(
            self.spark, self._data_dir, table_name, self._files_per_batch
        )

    def follow_versions(
        self, deliveries: DataFrame, fields: Sequence[str], **aggregates: Column
    ) -> Changes:
        """Track the ``fields`` of each registration's ``newest`` version, and ``aggregates`` over all its versions."""
        version = struct(*VERSION_COLUMNS, *fields, *volume_column(deliveries)).alias(
            "version"
        )
        versions = deliveries.select("reg_id", version)
        return Changes(
            versions, ["reg_id"], self.checkpoint, newest=F.max("version"), **aggregates
        )

    def stored_versions(self, fields: Sequence[str]) -> InitialState:
        """Return the stored registrations as the initial state, in the format used by :meth:`follow_versions`."""
        registrations = read_table(
            self.spark, self._data_dir, "registrations", ("reg_id", *fields)
        )
        versions = registrations.select(
            "reg_id", struct(*fields, *volume_column(registrations)).alias("newest")
        )
        return InitialState(
            versions,
            Location(
                self.spark, table_path(self._data_dir, "registrations")
            ).signature(),
        )

    def append(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the available rows of ``df`` to ``table_name`` exactly once, and return the full table.

        The checkpoint is stored inside the table, so if the table is lost the next run rebuilds it from scratch.
        """
        table = self.output.claim_table(table_name)
        writer = (
            df.writeStream.format("parquet")
            .option("path", table.path)
            .partitionBy(*partition_by)
        )
        run_available_now(writer, table / "_checkpoint")
        return self.spark.read.schema(df.schema).parquet(table.path)

    def land(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage the available rows of ``df`` by appending them to ``table_name``, and return that table as a stream.

        All steps of a run then see the same rows, even if more data arrives during the run.
        """
        self.append(table_name, df, partition_by)
        return self.spark.readStream.schema(df.schema).parquet(
            self.output.claim_table(table_name).path
        )
