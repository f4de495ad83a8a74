"""Helpers for running a stream with the available-now trigger and reading its state from Spark's state store."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamWriter

from platemart.sources.literals import create_literal_df
from platemart.sources.location import Location

# Unless the session overrides these, state is kept on disk and a micro-batch checkpoints only the rows it changed.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RETAINED_BATCHES_SETTING = "spark.sql.streaming.minBatchesToRetain"

_start_lock = threading.Lock()


def run_available_now(writer: DataStreamWriter, checkpoint: Location) -> None:
    """Process all data that has arrived since the last run, in as many micro-batches as needed."""
    conf = checkpoint.spark.conf
    # A query copies the session config when it starts, so the config can be restored immediately afterwards.
    with _start_lock:
        defaults = {
            name: value
            for name, value in STATE_STORE_DEFAULTS.items()
            if conf.get(name, None) is None
        }
        for name, value in defaults.items():
            conf.set(name, value)
        try:
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for name in defaults:
                conf.unset(name)
    query.awaitTermination()


class State:
    """Runs a streaming aggregation over all available input and exposes the resulting state.

    Each aggregate's buffer must equal its result, as for ``count`` and ``max``. ``last_batch`` is -1 before any input.
    """

    def __init__(self, aggregated: DataFrame, checkpoint: Location) -> None:
        run_available_now(
            aggregated.writeStream.outputMode("update").format("noop"), checkpoint
        )
        self._schema = aggregated.schema
        self._checkpoint = checkpoint
        self._spark = checkpoint.spark
        commit_files = (
            path.rpartition("/")[2] for path in checkpoint.find("commits/*")
        )
        self.last_batch = max(map(int, filter(str.isdigit, commit_files)), default=-1)

    def _unpacked(self, state_df: DataFrame) -> DataFrame:
        """Flatten state rows. Values are named after their function and can collide, so a cast renames by position."""
        n_keys = len(state_df.schema["key"].dataType)
        values = col("value").cast(self._schema[n_keys:].toNullable())
        return (
            state_df.withColumn("value", values)
            .select("key.*", "value.*")
            .toDF(*self._schema.names)
        )

    def rows(self) -> DataFrame:
        """Return all rows of the aggregation."""
        if self.last_batch < 0:
            return create_literal_df(self._spark, [], self._schema.toDDL())
        return self._unpacked(
            self._spark.read.format("statestore").load(self._checkpoint.path)
        )

    def touched_since(self, first_batch: int) -> DataFrame:
        """Return the rows updated in ``first_batch`` or later, read from the state store's change feed.

        Falls back to all rows if Spark no longer retains those batches.
        """
        if (
            not first_batch
            or self.last_batch - first_batch
            >= int(self._spark.conf.get(RETAINED_BATCHES_SETTING)) - 1
        ):
            return self.rows()
        batch_range = {
            "changeStartBatchId": first_batch,
            "changeEndBatchId": self.last_batch,
        }
        feed = (
            self._spark.read.format("statestore")
            .options(readChangeFeed=True, **batch_range)
            .load(self._checkpoint.path)
        )
        return self._unpacked(
            feed.groupBy("key").agg(max_by("value", "batch_id").alias("value"))
        )
