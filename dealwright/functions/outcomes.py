"""Deal outcome predicates, aggregates and ratios used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.codes import LOST, OPEN, WON

# Deals with a null or unrecognized stage_semantic_id are neither open nor closed.
IS_OPEN = f"stage_semantic_id = '{OPEN}'"
IS_WON = f"stage_semantic_id = '{WON}'"
IS_LOST = f"stage_semantic_id = '{LOST}'"
IS_CLOSED = f"stage_semantic_id IN ('{WON}', '{LOST}')"


def outcome_counts() -> list[Column]:
    """Return the ``won_deals`` and ``lost_deals`` aggregate expressions."""
    return [
        F.expr(f"count_if({IS_WON}) AS won_deals"),
        F.expr(f"count_if({IS_LOST}) AS lost_deals"),
    ]


def won_amount() -> Column:
    """Sum the amounts of won deals regardless of currency; null if there are none."""
    return F.expr(f"sum(opportunity) FILTER (WHERE {IS_WON})")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` rounded half away from zero to two decimals; null if the denominator is 0.

    Integer division keeps the rounding exact. A floating-point or decimal quotient would be rounded twice.
    """
    hundredths = f"({numerator} * 200 + if({numerator} < 0, -{denominator}, {denominator})) div (2 * {denominator})"
    return F.expr(
        f"CASE WHEN {denominator} > 0 THEN cast(({hundredths}) * 0.01 AS decimal(20,2)) END"
    )


def closed_win_rate() -> Column:
    """Return the percentage of closed deals that were won, using the :func:`outcome_counts` columns."""
    return rounded_ratio("(100 * won_deals)", "(won_deals + lost_deals)").cast(
        "decimal(5,2)"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded; null if the denominator is 0."""
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")
