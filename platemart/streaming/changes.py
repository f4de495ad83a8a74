"""Change data capture for a stream's state: the old and new value of every key changed since the last run.

A correction must retract the registration's previous contribution. The state store's change feed provides the changed
keys and their new values, but not the old ones. Each run therefore appends its changes to a change log (the ledger),
which the stream reads back as a second source. Every state row then holds both its current and its last logged value,
so a run only needs the rows updated since the previous run.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from platemart.operators.lookups import left_join_by_id, in_id_range, anti_join_ids
from platemart.sources.growing import BATCH_COLUMN, GrowingTable
from platemart.sources.location import Location
from platemart.streaming.state import State


class InitialState(NamedTuple):
    """Stored ``rows`` with a stream's single key and its aggregates. A row counts until its key appears in the stream.

    ``version`` is any string that changes whenever the rows change.
    """

    rows: DataFrame
    version: str

    def postings(self, new_keys: DataFrame, is_counted: bool) -> DataFrame:
        """Return rows with a ``sign``: -1 for those matching ``new_keys`` if ``is_counted``, else 1 for the rest."""
        if not is_counted:
            return anti_join_ids(self.rows, new_keys).selectExpr("*", "1L AS sign")
        (key,) = new_keys.columns
        candidates = self.rows.filter(in_id_range(new_keys, key))
        return left_join_by_id(
            candidates, new_keys.selectExpr(key, "-1L AS sign"), key
        ).filter("sign IS NOT NULL")


class Changes:
    """Computes ``aggregates`` per key over the available ``rows`` and logs every key whose aggregates changed.

    The key columns must be nullable, and the aggregates must ignore an all-null row. The change log and the totals are
    stored under ``checkpoint``. Each is appended to atomically and records its own progress, so the next run completes
    a run that was interrupted at any point.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        checkpoint: Location,
        **aggregates: Column,
    ) -> None:
        self._keys, self._checkpoint = keys, checkpoint
        self._ledger = GrowingTable(checkpoint / "ledger")
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        agg_schema = (
            rows.groupBy(*keys)
            .agg(struct(*agg_exprs).alias("after"))
            .schema.toNullable()
        )
        self._schema = (
            StructType([*agg_schema])
            .add("before", agg_schema["after"].dataType)
            .add("booked_in", "integer")
        )

        reader = rows.sparkSession.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        change_log = reader.parquet(f"{self._ledger.folder.pattern}/{BATCH_COLUMN}=*")
        logged_values = change_log.select(
            *keys, struct("booked_in", "after").alias("receipt")
        )
        grouped = rows.unionByName(logged_values, allowMissingColumns=True).groupBy(
            *keys
        )
        state = State(
            grouped.agg(*agg_exprs, F.max("receipt").alias("receipt")), checkpoint
        )
        self._book(state, list(aggregates))
        self._batches = self._ledger.batches()
        self.last_batch = max(self._batches, default=-1)

    def _book(self, state: State, agg_names: Sequence[str]) -> None:
        first_batch = max(self._ledger.batches(), default=-1) + 1
        if first_batch <= state.last_batch:
            change_cols = struct(*agg_names).alias("after"), col("receipt.after").alias(
                "before"
            )
            changed = (
                state.touched_since(first_batch)
                .select(*self._keys, *change_cols)
                .filter("NOT after <=> before")
            )
            self._ledger.add(
                state.last_batch, changed.withColumn("booked_in", lit(state.last_batch))
            )

    def after(self, batch_id: int) -> DataFrame:
        """Return the changes logged after ``batch_id``: keys, ``before`` (or null), ``after`` and ``booked_in``."""
        return self._ledger.read(
            self._schema, [batch for batch in self._batches if batch > batch_id]
        ).drop(BATCH_COLUMN)

    def totals(
        self,
        compute_deltas: Callable[[DataFrame], DataFrame],
        group_cols: Sequence[str],
        largest: Sequence[str] = (),
        opening: InitialState | None = None,
    ) -> DataFrame:
        """Return totals per group, updated incrementally from the last stored totals and the changes since.

        ``compute_deltas`` receives the keys and aggregates with a ``sign``: -1 for a replaced value and 1 for a new
        one. It returns ``group_cols``, ``sign`` and the signed metrics. The sum of ``sign`` is a group's key count, and
        groups with no keys are dropped. Metrics named in ``largest`` keep their maximum and cannot be retracted.

        ``opening`` is the initial state. Each version of it has separate totals, first built from the full change log.
        """
        suffix = (
            f"-{hashlib.sha256(opening.version.encode()).hexdigest()}"
            if opening
            else ""
        )
        totals_table = GrowingTable(self._checkpoint / f"totals{suffix}")
        last_applied = max(totals_table.batches(), default=-1)
        pending = self.after(last_applied)
        unpivoted = pending.selectExpr(
            *self._keys, "stack(2, -1L, before, 1L, after) AS (sign, value)"
        )
        deltas = compute_deltas(
            unpivoted.filter("value IS NOT NULL").select(*self._keys, "sign", "value.*")
        )
        if opening:
            new_keys = pending.filter("before IS NULL").select(*self._keys)
            deltas = deltas.unionByName(
                compute_deltas(opening.postings(new_keys, is_counted=last_applied >= 0))
            )

        metric_cols = (name for name in deltas.columns if name not in group_cols)
        merged = deltas.unionByName(
            totals_table.read(deltas.schema, [last_applied]).drop(BATCH_COLUMN)
        ).groupBy(*group_cols)
        merged = merged.agg(
            *(
                (F.max if name in largest else F.sum)(name).alias(name)
                for name in metric_cols
            )
        )
        merged = merged.filter("sign > 0").select(deltas.columns)
        if self.last_batch < 0:
            return merged
        if last_applied < self.last_batch:
            totals_table.add(self.last_batch, merged)
        return totals_table.read(deltas.schema, [self.last_batch]).drop(BATCH_COLUMN)
