"""SCD Type 2 deal history: the versions that upserts overwrite, each with its validity interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators.merge import DELETED, latest_per_key, union_all
from dealwright.operators.ordered import with_previous
from dealwright.sources.files import materialize
from dealwright.sources.pages import FETCH_SLICES
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.sources.warehouse import Warehouse

TRACKED_COLUMNS = (
    "stage_id",
    "stage_semantic_id",
    "opportunity",
    "currency_id",
    "assigned_by_id",
    "closedate",
)

_STATES = Derivation("deal_states", "deal_states", {"deals": TRACKED_COLUMNS})
_VERSIONS = Derivation("deal_history", "deal_history", {"deal_states": TRACKED_COLUMNS})


def extend_history(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Update ``deal_history`` from the stored deals and ``records_df``, which holds typed deal records with ids.

    Every observed state is stored in ``deal_states``. When a deal gets a new state, its versions are rebuilt from all
    of its states. The result is therefore independent of page arrival order and of whether a load ran first, reruns
    write no versions, and pages can safely expire once processed here.
    """
    _record_states(warehouse, records_df)
    with catching_up(warehouse, _VERSIONS) as changes:
        if changes is None:
            warehouse.replace(
                "deal_history", build_history_versions(warehouse.read("deal_states"))
            )
        elif changes:
            affected_ids_df = materialize(
                changes["deal_states"].select("deal_id").distinct()
            )
            # Adding a state never merges two versions, so no deletes are needed.
            warehouse.put(
                "deal_history",
                build_history_versions(
                    warehouse.lookup("deal_states", affected_ids_df)
                ),
            )


def build_history_versions(states_df: DataFrame) -> DataFrame:
    """Build ``deal_history`` rows. ``states_df`` must contain every state of each deal it includes."""
    state_sql = f"struct({', '.join(TRACKED_COLUMNS)}) AS state"
    states_df = states_df.selectExpr(
        "deal_id",
        state_sql,
        "fetch_order",
        "fetch_order.fetched_at",
        "fetch_order.page_id",
    )
    transitions_df = with_previous(
        states_df, "deal_id", ["fetch_order"], "state", FETCH_SLICES
    ).filter("NOT previous_1 <=> state")
    columns = (
        "deal_id",
        "version_no",
        "state.*",
        "fetched_at AS valid_from",
        "valid_to",
        "is_current",
        "fetch_order",
    )
    return _with_version_columns(
        materialize(transitions_df.drop("previous_1"))
    ).selectExpr(*columns)


def _record_states(warehouse: Warehouse, records_df: DataFrame) -> None:
    with catching_up(warehouse, _STATES) as changes:
        if changes is None:
            stored_dfs = [warehouse.read("deals"), warehouse.exported("deals")]
        else:
            stored_dfs = [
                df.filter(f"change_action != '{DELETED}'") for df in changes.values()
            ]
        # Among a deal's rows that were not written by a load, the exported row is the earliest.
        observed_states_df = union_all(
            df.selectExpr(
                "id AS deal_id",
                "fetch_order",
                *TRACKED_COLUMNS,
                f"{priority} AS preference",
            )
            for priority, df in enumerate([*stored_dfs, records_df])
        )
        order_sql = f"struct(preference, {', '.join(TRACKED_COLUMNS)})"
        states_df = latest_per_key(
            observed_states_df.withColumn("order", F.expr(order_sql)),
            ["deal_id", "fetch_order"],
            "order",
        )
        warehouse.insert(
            "deal_states", materialize(states_df.drop("preference", "order"))
        )


def _with_version_columns(transitions_df: DataFrame) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and ``is_current``. To limit skew, the per-deal window gets one row per hour."""
    transitions_df = transitions_df.withColumn("hour", F.expr(FETCH_SLICES[0]))
    deal_window = "OVER (PARTITION BY deal_id ORDER BY hour)"
    hour_window = "OVER (PARTITION BY deal_id, hour ORDER BY fetch_order)"
    hourly_df = (
        transitions_df.groupBy("deal_id", "hour")
        .agg(F.count("*").alias("count"), F.min("fetched_at").alias("fetched_at"))
        .selectExpr(
            "deal_id",
            "hour",
            f"sum(count) {deal_window} - count AS before",
            f"lead(struct(fetched_at)) {deal_window} AS next_hour",
        )
    )
    return (
        transitions_df.join(hourly_df, ["deal_id", "hour"])
        .selectExpr(
            "*",
            f"before + row_number() {hour_window} AS version_no",
            f"coalesce(lead(struct(fetched_at)) {hour_window}, next_hour) AS next",
        )
        .selectExpr("*", "next.fetched_at AS valid_to", "next IS NULL AS is_current")
    )
