"""Write partitioned tables without first sorting by the partition columns."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file has its own buffers. A task with more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

_switch = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so each task keeps one open file per partition.

    By default Spark sorts each task's rows by partition, causing an extra disk spill for large tables. There is no
    per-write option, so the session config stays set until the last concurrent write finishes. A value already
    configured on the session is left unchanged.
    """
    with _switch:
        if (
            owns_setting := spark in _active_writes
            or spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _switch:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_OPEN_FILES_SETTING)
