"""Incremental refresh of ``deal_patterns``, recomputing only the deals affected by changes from any job."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import CALL
from dealwright.metrics.owner_ranges import get_changed_owners, read_deal_activities
from dealwright.metrics.patterns import (
    ACTIVITY_METRICS,
    STORED_METRICS,
    activity_metrics,
    with_counted_at,
    with_precomputed_metrics,
)
from dealwright.metrics.tallies import IncrementalAggregate
from dealwright.operators.merge import union_all
from dealwright.schemas import ADDITIVE_COUNTERS
from dealwright.sources.files import materialize
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.sources.warehouse import Warehouse

# Metrics stored directly in the partial aggregates, mapped to the aggregate function that merges each.
_MERGE_FUNCTIONS = {
    **dict.fromkeys((*ADDITIVE_COUNTERS, "total_call_duration"), "sum"),
    **dict.fromkeys(("max_call_duration", "last_activity_date"), "max"),
}


def _merge_partial_counters(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates per deal. Days are exploded and deduplicated because ID ranges may share a day."""
    activity_days = tallies.selectExpr("deal_id", "explode(days) AS day")
    return (
        union_all([tallies.drop("days"), activity_days])
        .groupBy("deal_id")
        .agg(
            *[
                F.expr(f"{agg_function}({name}) AS {name}")
                for name, agg_function in _MERGE_FUNCTIONS.items()
            ],
            F.expr(
                "int(round(try_divide(sum(total_call_duration), sum(timed_calls)))) AS avg_call_duration"
            ),
            F.expr("count(DISTINCT day) AS touches_count"),
        )
    )


DEAL_COUNTS = IncrementalAggregate(
    "counter_tallies",
    ["type_id", "direction", "created", "call_duration"],
    [
        *[
            f"{ACTIVITY_METRICS[name]} AS {name}"
            for name in _MERGE_FUNCTIONS
            if name != "total_activities"
        ],
        f"count(call_duration) FILTER (WHERE type_id = {CALL}) AS timed_calls",
        "sort_array(collect_set(cast(created AS date))) AS days",
    ],
    from_tallies=_merge_partial_counters,
    from_activities=activity_metrics,
)

# Deletes are logged in deleted_deals before any row is removed, so interrupted deletes are tracked too.
COUNTERS = Derivation(
    "deal_counters",
    "deal_patterns",
    {
        "deals": ("date_create", "closedate"),
        "deleted_deals": (),
        "activities": DEAL_COUNTS.followed,
    },
)


def refresh_counters(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh deal counters and durations and return the rows written."""

    def compute_counters(deals: DataFrame, affected_ids: DataFrame | None) -> DataFrame:
        patterns = with_precomputed_metrics(
            deals, DEAL_COUNTS.read(warehouse, affected_ids)
        ).select("deal_id", *STORED_METRICS)
        return with_counted_at(patterns, warehouse.now())

    return refresh_deals(warehouse, COUNTERS, compute_counters)


def refresh_affected_deals(
    warehouse: Warehouse,
    derivation: Derivation,
    compute: Callable[[DataFrame, DataFrame], DataFrame],
    settings: str = "",
) -> DataFrame:
    """Like :func:`refresh_deals`, for a ``compute(deals, activities)`` that needs all of each deal's activities."""

    def compute_from_activities(
        deals: DataFrame, affected_ids: DataFrame | None
    ) -> DataFrame:
        activities = derivation.read(warehouse, "activities")
        if affected_ids is not None:
            activities = materialize(
                read_deal_activities(warehouse, affected_ids).select(
                    *activities.columns
                )
            )
        return compute(deals, activities)

    return refresh_deals(warehouse, derivation, compute_from_activities, settings)


def refresh_deals(
    warehouse: Warehouse,
    derivation: Derivation,
    compute: Callable[[DataFrame, DataFrame | None], DataFrame],
    settings: str = "",
) -> DataFrame:
    """Upsert ``compute(deals, affected_ids)`` for deals affected since the last refresh and return the rows written.

    ``affected_ids`` holds their ``deal_id`` values, or is None for a full refresh. ``compute`` must return one row per
    deal, derived only from that deal and its activities. Rows for deleted deals are removed.
    """
    with catching_up(warehouse, derivation, settings) as changes:
        deals = derivation.read(warehouse, "deals")
        if changes == {}:
            return warehouse.read(derivation.table).limit(0)
        if changes is None:
            affected_ids, existing_rows = None, warehouse.read(derivation.table)
        else:
            affected_ids = materialize(get_affected_deal_ids(changes))
            existing_rows = warehouse.lookup(derivation.table, affected_ids)
            deals = materialize(
                warehouse.lookup("deals", affected_ids.toDF("id")).select(
                    *deals.columns
                )
            )
        updates = compute(deals, affected_ids)
        deleted_ids = existing_rows.select("deal_id").join(
            deals.selectExpr("id AS deal_id"), "deal_id", "left_anti"
        )
        if not deleted_ids.isEmpty():
            warehouse.delete(derivation.table, deleted_ids)
        # Merging into an existing table reads the source more than once, so materialize it first.
        return warehouse.upsert(
            derivation.table,
            materialize(updates) if warehouse.exists(derivation.table) else updates,
        )


def get_affected_deal_ids(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct ``deal_id`` values of changed deals and of the old and new owners of changed activities."""
    deal_id_dfs = (
        (
            get_changed_owners(changed_rows).select("deal_id")
            if table == "activities"
            else changed_rows.selectExpr("id AS deal_id")
        )
        for table, changed_rows in changes.items()
    )
    return union_all(deal_id_dfs).dropna().distinct()
