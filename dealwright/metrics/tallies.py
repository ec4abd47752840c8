"""Incremental per-deal aggregates whose refresh cost scales with the changes, not with a deal's activity count.

A catch-all deal appears in nearly every load and has activities in every ID range of a large table, so recomputing it
would require a full scan. A *tally* is a partial aggregate for one deal within one activity ID range. A change
invalidates only the partial aggregates of its old and new owner in its own range. These are recomputed rather than
adjusted by deltas, so maxima and distinct days stay correct after deletes and retries are idempotent. A deal's
metrics are then merged from its partial aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.metrics.owner_ranges import (
    OWNER_COLUMNS,
    get_changed_owners,
    range_start,
    read_ranges,
)
from dealwright.metrics.patterns import filter_activities_by_deals, deal_activities
from dealwright.sources.files import materialize
from dealwright.sources.layout import Layout
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.sources.warehouse import Warehouse

_PARTIAL_AGGREGATE_KEY = ["deal_id", "first_id"]


@dataclass(frozen=True)
class IncrementalAggregate:
    """A per-deal aggregate over activity ``columns``, with partial aggregates stored in ``table``.

    ``partials`` are the SQL aggregates stored alongside ``total_activities``. ``from_tallies`` and
    ``from_activities`` must return the same row for each ``deal_id``.
    """

    table: str
    columns: Sequence[str]
    partials: Sequence[str]
    from_tallies: Callable[[DataFrame], DataFrame]
    from_activities: Callable[[DataFrame], DataFrame]

    @property
    def followed(self) -> tuple[str, ...]:
        """The activity columns that the aggregate depends on."""
        return *OWNER_COLUMNS, *self.columns

    def read(
        self, warehouse: Warehouse, deal_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the current aggregate for each deal with activities, optionally limited to ``deal_ids``.

        ``deal_ids`` must contain distinct ``deal_id`` values. Activities that are not range-partitioned are aggregated
        directly. Otherwise the partial aggregates are refreshed first, which requires one full scan of the tracked
        columns on first use and after the range width changes.
        """
        layout = warehouse.layout("activities")
        if not layout.is_ranged:
            activities = warehouse.require("activities").select("id", *self.followed)
            return self.from_activities(
                activities
                if deal_ids is None
                else filter_activities_by_deals(activities, deal_ids)
            )
        self._catch_up(warehouse, layout)
        if deal_ids is None:
            return self.from_tallies(warehouse.read(self.table))
        return self.from_tallies(
            warehouse.lookup(self.table, deal_ids.select("deal_id"))
        )

    def _catch_up(self, warehouse: Warehouse, layout: Layout) -> None:
        derivation = Derivation(self.table, self.table, {"activities": self.followed})
        with catching_up(
            warehouse, derivation, f"{layout.range_bits}: {', '.join(self.partials)}"
        ) as changes:
            if changes is None:
                warehouse.replace(
                    self.table, self._tallies(warehouse.require("activities"), layout)
                )
            elif changes:
                changed_keys = get_changed_owners(changes["activities"]).select(
                    "deal_id", range_start(layout.range_bits)
                )
                stale_keys = materialize(changed_keys.distinct())
                recomputed = stale_keys.join(
                    self._tallies(read_ranges(warehouse, stale_keys, layout), layout),
                    _PARTIAL_AGGREGATE_KEY,
                    "left",
                )
                warehouse.put(
                    self.table, recomputed, delete_if="total_activities IS NULL"
                )

    def _tallies(self, activities: DataFrame, layout: Layout) -> DataFrame:
        deal_owned_activities = deal_activities(activities.select("id", *self.followed))
        by_deal_and_range = deal_owned_activities.groupBy(
            "deal_id", range_start(layout.range_bits)
        )
        return by_deal_and_range.agg(
            F.expr("count(*) AS total_activities"), *map(F.expr, self.partials)
        )
