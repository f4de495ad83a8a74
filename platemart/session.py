"""Spark session helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_ACTIONS = 16

# These settings only reduce run time and storage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for wide transformations: the number of shuffle partitions, and at least one per core.

    Spark's default shuffle partition count is intended for clusters and is ignored in local mode.
    """
    shuffle_partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, "1")
        if is_local_mode(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("platemart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and not spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
    return spark


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a step that explodes rows or fits models.

    Adaptive query execution sizes partitions by input bytes and would coalesce such a step into a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
