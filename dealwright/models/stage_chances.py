"""Eventual win probability per deal stage, modelling the observed stage transitions as a Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import LOST, WON
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize

_TOLERANCE = 1e-8


def compute_win_probabilities(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Return each stage's ``moves_out`` count and its probability of reaching a won stage before a lost one.

    ``transitions`` has one row per pair of stages, regardless of the number of deals. The transition matrix is
    squared with a self-join until convergence, so ``n`` iterations cover more than ``2**n`` transitions.
    """
    transitions = materialize(transitions.select("from_stage", "to_stage", "moves"))
    terminal_stages = stages.filter(f"semantics IN ('{WON}', '{LOST}')").selectExpr(
        "id", f"semantics = '{WON}' AS wins"
    )
    # A step either leads to a non-terminal ``to_stage``, or has a null ``to_stage`` and its outcome in ``wins``.
    steps = _normalise_transitions(
        transitions.join(
            terminal_stages.selectExpr("id AS from_stage"), "from_stage", "left_anti"
        )
        .join(terminal_stages.withColumnRenamed("id", "to_stage"), "to_stage", "left")
        .selectExpr(
            "from_stage",
            "if(wins IS NULL, to_stage, NULL) AS to_stage",
            "wins",
            "double(moves) AS share",
        )
    )
    while not _has_converged(steps):
        steps = _normalise_transitions(_squared(steps))

    win_probabilities = steps.filter("wins").selectExpr(
        "from_stage AS stage_id", "share AS chance"
    )
    outgoing_counts = transitions.groupBy(F.col("from_stage").alias("stage_id")).agg(
        F.sum("moves").alias("moves")
    )
    return (
        stages.selectExpr("id AS stage_id", "semantics")
        .join(outgoing_counts, "stage_id", "left")
        .join(win_probabilities, "stage_id", "left")
        .selectExpr(
            "stage_id",
            "coalesce(moves, 0) AS moves_out",
            f"if(semantics = '{WON}', 1, coalesce(chance, 0)) AS win_chance",
        )
    )


def _normalise_transitions(steps: DataFrame) -> DataFrame:
    """Sum duplicate transitions, drop self-loops and scale each stage's outgoing probabilities to sum to 1.

    Self-loops are safe to drop because they only delay the outcome.
    """
    aggregated = (
        steps.filter("NOT from_stage <=> to_stage")
        .groupBy("from_stage", "to_stage", "wins")
        .sum("share")
    )
    probability_sql = "try_divide(`sum(share)`, sum(`sum(share)`) OVER (PARTITION BY from_stage)) AS share"
    return materialize(
        aggregated.selectExpr("from_stage", "to_stage", "wins", probability_sql)
    )


def _squared(steps: DataFrame) -> DataFrame:
    """Square the transition matrix with a self-join. A stage with no outgoing transitions never leads to a win."""
    next_steps = steps.toDF("to_stage", "next_stage", "next_wins", "next_share")
    non_terminal_steps = steps.filter("to_stage IS NOT NULL")
    joined = skew_safe_join(
        non_terminal_steps, next_steps, ["to_stage"], "left", spread_by=["from_stage"]
    )
    composed_steps = joined.selectExpr(
        "from_stage", "next_stage", "next_wins", "share * coalesce(next_share, 1)"
    )
    return steps.filter("to_stage IS NULL").union(composed_steps)


def _has_converged(steps: DataFrame) -> bool:
    """Check that the probability of moving to a stage with a winning transition is negligible.

    It must be within ``_TOLERANCE`` for stages that have a winning transition themselves, and zero for all others.
    """
    winnable_stages = steps.filter("wins").selectExpr(
        "from_stage AS to_stage", "true AS is_hopeful"
    )
    tolerance_sql = f"if(bool_or(wins), {_TOLERANCE}, 0)"
    return (
        skew_safe_join(
            steps, winnable_stages, ["to_stage"], "left", spread_by=["from_stage"]
        )
        .groupBy("from_stage")
        .agg(
            F.expr(f"sum(share) FILTER (WHERE is_hopeful) > {tolerance_sql} AS is_open")
        )
        .filter("is_open")
        .isEmpty()
    )
