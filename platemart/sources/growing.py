"""Append-only output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from platemart.sources.literals import create_literal_df
from platemart.sources.location import Location

BATCH_COLUMN = "batch_no"


class GrowingTable:
    """An append-only Parquet table partitioned by ``batch_no``, with one partition per batch.

    Spark's dynamic partition overwrite stages a partition and then moves it into place as a unit, so each batch is
    committed atomically and existing files are never modified. An empty batch creates no partition.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def batches(self) -> list[int]:
        """Return the stored batch numbers in ascending order."""
        return sorted(
            int(path.rpartition("=")[2])
            for path in self.folder.find(f"{BATCH_COLUMN}=*")
        )

    def add(self, batch_no: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_no``. Raise ``FileExistsError`` if that batch already exists."""
        if (self.folder / f"{BATCH_COLUMN}={batch_no}").exists():
            raise FileExistsError(
                f"{self.folder.path} already has a batch {batch_no}; is another job adding to it?"
            )
        writer = df.withColumn(BATCH_COLUMN, lit(batch_no)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.path, mode="overwrite", partitionBy=BATCH_COLUMN)

    def read(self, schema: StructType, batch_nos: list[int] | None = None) -> DataFrame:
        """Read the ``schema`` columns plus ``batch_no`` from the given batches, or from all batches by default."""
        read_schema = StructType(
            [field for field in schema if field.name != BATCH_COLUMN]
        ).add(BATCH_COLUMN, "integer")
        locations = (
            [self.folder]
            if batch_nos is None
            else [self.folder / f"{BATCH_COLUMN}={batch_no}" for batch_no in batch_nos]
        )
        if not (
            paths := [location.path for location in locations if location.exists()]
        ):
            return create_literal_df(self.folder.spark, [], read_schema.toDDL())
        return (
            self.folder.spark.read.schema(read_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
