"""Full computation and incremental refresh of the complete ``deal_patterns`` table."""

from pyspark.sql import DataFrame

from dealwright.metrics.patterns import (
    STORED_METRICS,
    deal_activities,
    with_counted_at,
    fill_null_arrays,
    with_metrics,
)
from dealwright.metrics.timing import find_first_calls, compute_reply_times_and_pauses
from dealwright.metrics.upkeep import COUNTERS, refresh_affected_deals
from dealwright.models.forecast import FORECAST_INPUTS, forecast_open_deals
from dealwright.operators.phrases import rules_digest
from dealwright.operators.skew import repartition_small_input
from dealwright.schemas import TABLES
from dealwright.sources.files import materialize
from dealwright.sources.upkeep import Derivation
from dealwright.sources.warehouse import Warehouse
from dealwright.text.keywords import keyword_lists, rank_tokens
from dealwright.text.sentiment import phrase_scorer, sentiment_aggregates, with_text
from dealwright.text.tagging import tag_aggregates, with_tags

FORECAST_COLUMNS = ("win_probability", "predicted_close_date", "risk_score")

ANALYSIS = Derivation(
    "deal_analysis",
    "deal_patterns",
    {
        **COUNTERS.inputs,
        "activities": (
            *COUNTERS.inputs["activities"],
            "subject",
            "description",
            "call_transcript",
        ),
    },
)


def compute_complete_patterns(
    deals: DataFrame, activities: DataFrame, phrase_rules: DataFrame
) -> DataFrame:
    """Compute counters, timing, sentiment, keywords, objections and forecasts for all deals.

    Each analysis scans only the columns it needs and is aggregated to one row per deal before the join. Besides the
    pass that measures their length, long text columns are scanned twice: once for all phrases and once for keywords.
    """
    # Materialize the counters because the forecast reads them three more times.
    counters = materialize(
        with_metrics(deals, activities).selectExpr(
            "deal_id", "stage_semantic_id", "date_create", *STORED_METRICS
        )
    )
    patterns = _with_per_deal_analyses(counters, deals, activities, phrase_rules)
    with_forecast = patterns.join(forecast_open_deals(counters), "deal_id", "left")
    return with_forecast.selectExpr(*TABLES["deal_patterns"].base_columns)


def refresh_complete_patterns(warehouse: Warehouse) -> DataFrame:
    """Refresh ``deal_patterns`` to match :func:`compute_complete_patterns` and return the recomputed rows.

    Recomputes the deals affected since the last refresh, or all deals if the phrase rules changed. Forecasts depend on
    all closed deals, so they are recomputed from the stored counters and written only where they changed.
    """
    rules = warehouse.require("phrase_rules")

    def compute(deals: DataFrame, activities: DataFrame) -> DataFrame:
        patterns = _with_per_deal_analyses(
            with_metrics(deals, activities), deals, activities, rules
        )
        return with_counted_at(patterns, warehouse.now())

    recomputed = refresh_affected_deals(
        warehouse, ANALYSIS, compute, rules_digest(rules)
    )
    _refresh_forecasts(warehouse)
    return recomputed


def _refresh_forecasts(warehouse: Warehouse) -> None:
    forecast_struct = f"struct({', '.join(FORECAST_COLUMNS)})"
    deals = warehouse.require("deals").selectExpr(
        "id AS deal_id", "stage_semantic_id", "date_create"
    )
    stored = deals.join(warehouse.read("deal_patterns"), "deal_id")
    inputs = materialize(
        stored.selectExpr(*FORECAST_INPUTS, f"{forecast_struct} AS before")
    )
    comparison = inputs.select("deal_id", "before").join(
        forecast_open_deals(inputs), "deal_id", "left"
    )
    updates = materialize(
        comparison.filter(f"NOT before <=> {forecast_struct}").select(
            "deal_id", *FORECAST_COLUMNS
        )
    )
    if not updates.isEmpty():
        warehouse.update("deal_patterns", updates)


def _with_per_deal_analyses(
    counters: DataFrame,
    deals: DataFrame,
    activities: DataFrame,
    phrase_rules: DataFrame,
) -> DataFrame:
    """Extend ``counters`` with all columns that depend only on a single deal and its activities."""
    texts = repartition_small_input(deal_activities(activities), "id")
    patterns = counters
    for analysis in (
        find_first_calls(deals, activities),
        compute_reply_times_and_pauses(activities),
        _compute_sentiment_and_tags(texts, phrase_rules),
        keyword_lists(rank_tokens(deal_activities(activities), phrase_rules)),
    ):
        patterns = patterns.join(analysis, "deal_id", "left")
    patterns = fill_null_arrays(
        patterns.selectExpr(
            "*", "extract(DAY FROM longest_pause) AS longest_silence_days"
        )
    )
    return patterns.selectExpr(
        *[
            name
            for name in TABLES["deal_patterns"].base_columns
            if name not in FORECAST_COLUMNS
        ]
    )


def _compute_sentiment_and_tags(texts: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Aggregate sentiment and tags per deal.

    Activities are exploded to one row per tag. Only the first row keeps the sentiment score, to avoid double counting.
    """
    return (
        with_tags(phrase_scorer(phrase_rules)(with_text(texts)), phrase_rules)
        .selectExpr("deal_id", "sentiment", "posexplode_outer(matches) AS (place, tag)")
        .selectExpr(
            "deal_id",
            "if(place > 0, NULL, sentiment) AS sentiment",
            "tag.kind",
            "tag.label",
        )
        .groupBy("deal_id")
        .agg(*sentiment_aggregates(), *tag_aggregates())
    )
