"""Shared work directory for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from platemart.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="platemart-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared work directory configured by ``spark.checkpoint.dir``.

    In local mode the setting is optional and defaults to a temporary directory that lasts until the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
                )
            shared_dir = _get_process_temp_dir().name
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared work directory."""
    return f"{get_shared_dir(spark)}/platemart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that downstream steps do not rescan its source."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for wide DataFrames: write Parquet so downstream steps can prune columns."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
