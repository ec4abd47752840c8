"""Incremental refresh of transcripts, activity scores and deal sentiment as communications arrive."""

from pyspark.sql import DataFrame

from dealwright.codes import OWNER_DEAL
from dealwright.metrics.patterns import filter_to_stored_deals
from dealwright.operators.enrichment import ModelLoader
from dealwright.operators.skew import skew_safe_join
from dealwright.plans.sync import FULL, SyncSettings, run_sync
from dealwright.sources.files import materialize
from dealwright.sources.warehouse import Warehouse
from dealwright.text.sentiment import (
    Scorer,
    store_deal_sentiment,
    store_scores,
    text_changes,
)
from dealwright.text.transcripts import transcribe_backlog


def load_new_activities(warehouse: Warehouse) -> None:
    """Load all activities, regardless of age, from raw zone pages that have not been ingested yet."""
    settings = SyncSettings(
        FULL, entities=["activities"], dictionaries=False, only_new_pages=True
    )
    run_sync(warehouse, settings).raise_failed_loads()


def load_and_rescore(
    warehouse: Warehouse,
    scorer: Scorer,
    speech_model: ModelLoader | None = None,
    speech_name: str = "",
) -> DataFrame:
    """Load activities from new pages, transcribe their calls, and score only new or changed texts.

    Each run first backfills missing scores and rollups, which also recovers from an interrupted run.
    Returns each activity that has or previously had text, with its ``state``, its score, and its deal's score.
    """
    store_scores(warehouse, scorer, only_unscored=True)
    store_deal_sentiment(warehouse)
    previous_activities = warehouse.require("activities")

    load_new_activities(warehouse)
    transcribe_backlog(warehouse, speech_model, speech_name)
    store_scores(warehouse, scorer, only_unscored=True)
    store_deal_sentiment(warehouse)

    text_diff = text_changes(previous_activities, warehouse.read("activities"))
    changes = materialize(
        text_diff.select("id", "state", "sentiment", "owner_type_id", "owner_id")
    )
    deal_scores = filter_to_stored_deals(
        warehouse.read("deal_patterns"), warehouse.read("deals")
    ).selectExpr(
        f"{OWNER_DEAL} AS owner_type_id",
        "deal_id AS owner_id",
        "deal_id",
        "sentiment_score AS deal_sentiment_score",
    )
    joined = skew_safe_join(
        changes, deal_scores, ["owner_type_id", "owner_id"], "left", spread_by=["id"]
    )
    return joined.drop("owner_type_id", "owner_id")
