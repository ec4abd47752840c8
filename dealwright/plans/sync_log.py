"""The ``sync_log`` table: one row per entity load, also used to track a run's progress."""

import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import COMPLETED, FAILED, RUNNING
from dealwright.operators.merge import literal_rows
from dealwright.schemas import LOADABLE_TABLES, TABLES
from dealwright.sources.warehouse import Warehouse


def get_last_completed_starts(
    sync_log: DataFrame, entities: Sequence[str]
) -> DataFrame:
    """Return ``(entity, cutoff)`` with the start time of each entity's last completed load, if any.

    The cutoff is the start time rather than the end time so that changes made during that load are not missed.
    """
    completed = sync_log.filter(f"status = '{COMPLETED}'").filter(
        F.col("entity_type").isin(*entities)
    )
    return completed.groupBy(F.col("entity_type").alias("entity")).agg(
        F.max("started_at").alias("cutoff")
    )


class SyncLog:
    """Logs the entity loads of one run attempt; ``entries`` holds their log rows by entity.

    Executions that share a ``run_key`` are attempts of the same run: ``completed_before`` lists the entities
    completed by earlier attempts, and any loads they left running are marked as failed. ``last_deliveries`` holds
    each entity's checkpoint: the last raw zone delivery read by a completed load. Incremental loads skip old records,
    so full loads ignore their checkpoints.
    """

    def __init__(
        self, warehouse: Warehouse, sync_type: str, run_key: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self._opened_at = warehouse.now()
        self._opened_tick = time.monotonic()
        log = warehouse.read("sync_log").withColumn(
            "same_run", F.col("run_key") == F.lit(run_key)
        )
        type_filter = f"sync_type IN ('full', '{sync_type}')"
        state = log.selectExpr(
            "coalesce(max(id), 0) + 1 AS next_id",
            "coalesce(max(attempt) FILTER (WHERE same_run), 0) + 1 AS attempt",
            f"collect_set(entity_type) FILTER (WHERE same_run AND status = '{COMPLETED}') AS completed",
            f"count_if(same_run AND status = '{RUNNING}') AS unfinished",
            *[
                f"coalesce(max(last_delivery) FILTER (WHERE entity_type = '{entity}' AND {type_filter}), 0) AS {entity}"
                for entity in LOADABLE_TABLES
            ],
        ).first()
        self.entries: dict[str, dict] = {}
        self.completed_before = frozenset(state.completed)
        self.last_deliveries = {entity: state[entity] for entity in LOADABLE_TABLES}
        self._next_id = state.next_id
        self._run = {
            "sync_type": sync_type,
            "run_key": run_key,
            "attempt": state.attempt,
        }
        if state.unfinished:
            interrupted_loads = log.filter(f"same_run AND status = '{RUNNING}'").drop(
                "same_run"
            )
            failure_columns = {
                "status": F.lit(FAILED),
                "error_message": F.lit("stopped before it finished"),
            }
            warehouse.put("sync_log", interrupted_loads.withColumns(failure_columns))

    def start(self, entities: Sequence[str]) -> None:
        """Log the entities' loads as running."""
        base_entry = {
            **self._run,
            "status": RUNNING,
            "started_at": self._clock(),
            "records_processed": 0,
        }
        for entity in entities:
            self.entries[entity] = {
                **base_entry,
                "id": self._next_id,
                "entity_type": entity,
            }
            self._next_id += 1
        self._write(entities)

    def complete(self, entity: str, counts: dict[str, int]) -> None:
        """Log a load as completed, so that later attempts of the run skip the entity."""
        self.entries[entity].update(counts, status=COMPLETED, finished_at=self._clock())
        self._write([entity])

    def fail(self, entity: str, error: Exception) -> None:
        """Log a load as failed."""
        message = f"{type(error).__name__}: {error}"
        self.entries[entity].update(
            status=FAILED, finished_at=self._clock(), error_message=message
        )
        self._write([entity])

    def _clock(self) -> str:
        """Return the initial warehouse time plus elapsed time, so that replays are logged under the replayed date."""
        return (
            self._opened_at + timedelta(seconds=time.monotonic() - self._opened_tick)
        ).isoformat()

    def _write(self, entities: Sequence[str]) -> None:
        df = literal_rows(
            self.warehouse.spark,
            TABLES["sync_log"],
            [self.entries[entity] for entity in entities],
        )
        self.warehouse.put("sync_log", df)
