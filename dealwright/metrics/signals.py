"""Heuristic communication signals that sales practice associates with deal success or failure."""

from pyspark.sql import DataFrame

from dealwright.metrics.patterns import with_metrics
from dealwright.metrics.timing import find_first_calls, compute_longest_pauses

MIN_TOUCHES = 5
FAST_CONTACT_SECONDS = 2 * 3600
LONG_CALL_SECONDS = 300
REGULAR_PAUSE = "INTERVAL 72 HOURS"
LONG_PAUSE = "INTERVAL 168 HOURS"

SIGNALS = {
    "fast_first_contact": f"first_contact_seconds < {FAST_CONTACT_SECONDS}",
    "regular_touches": f"longest_pause <= {REGULAR_PAUSE}",
    "had_meeting": "meetings_count > 0",
    "long_calls": f"mean_call_seconds > {LONG_CALL_SECONDS}",
    "long_pause": f"longest_pause > {LONG_PAUSE}",
    "few_touches": f"touches_count < {MIN_TOUCHES}",
    "email_only": "emails_count > 0 AND calls_count = 0",
    "no_meeting": "meetings_count = 0",
}


def with_timing(df: DataFrame, deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Add each deal's first call and longest pause to ``df``, joining on ``deal_id``."""
    with_first_calls = df.join(find_first_calls(deals, activities), "deal_id", "left")
    return with_first_calls.join(compute_longest_pauses(activities), "deal_id", "left")


def compute_signal_flags(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute four success flags and four failure flags per deal. Null conditions are treated as false."""
    deal_metrics = with_timing(with_metrics(deals, activities), deals, activities)
    return deal_metrics.selectExpr(
        "deal_id",
        *[f"({condition}) IS TRUE AS {name}" for name, condition in SIGNALS.items()],
    )
