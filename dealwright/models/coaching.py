"""Generate coaching findings and advice for each manager by comparing their won and lost deals.

Spark aggregates each manager's deals to a few means, so the prompt has a fixed size and covers every deal
rather than a sample. The caller supplies the language model. If there is none or it fails, the findings fall
back to text templated from the statistics. ``written_by`` records which source was used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import values
from dealwright.metrics.patterns import with_metrics
from dealwright.metrics.signals import with_timing
from dealwright.operators.enrichment import ModelLoader, invoke_model
from dealwright.reports.deals import MANAGER_NAME
from dealwright.reports.outcomes import compare_metrics_by_outcome

# Habit name -> (SQL expression, expected sign of its correlation with winning, advice if the observed sign matches).
_HABITS = {
    "calls": ("calls_count", 1, "Call more often"),
    "meetings": ("meetings_count", 1, "Arrange more meetings"),
    "days_in_contact": ("touches_count", 1, "Get in touch on more days"),
    "minutes_per_call": ("mean_call_seconds / 60", 1, "Take more time on each call"),
    "emails": ("emails_count", -1, "Rely less on e-mail"),
    "hours_to_first_call": (
        "first_contact_seconds / 3600",
        -1,
        "Make the first call sooner",
    ),
    "longest_pause_in_days": (
        "extract(DAY FROM longest_pause)",
        -1,
        "Avoid long pauses",
    ),
}
_MAX_FINDINGS = 3

_COACHING_PROMPT = (
    "You coach a sales manager. Below are the mean habits on their won and their lost deals, and each habit's "
    "correlation with winning. Name the differences that matter, say where there are too few deals to tell, "
    'and advise what to change. Reply with one JSON object that has the strings "findings" and "advice".\n'
)


def generate_coaching_insights(
    managers: DataFrame,
    deals: DataFrame,
    activities: DataFrame,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Return one row of insights per manager with closed deals. The optional model maps a prompt to a reply."""
    habit_metrics = with_timing(
        with_metrics(deals, activities), deals, activities
    ).selectExpr(
        "assigned_by_id AS manager_id",
        "stage_semantic_id",
        *[f"{sql} AS {name}" for name, (sql, _, _) in _HABITS.items()],
    )
    habit_stats_sql = """struct(
        strength_rank AS rank, replace(metric, '_', ' ') AS habit, round(won_mean, 2) AS won,
        round(lost_mean, 2) AS lost, round(correlation, 2) AS correlation
    )"""
    advice_cases = " ".join(
        f"WHEN metric = '{name}' AND correlation * {expected_sign} > 0 THEN '{advice}'"
        for name, (_, expected_sign, advice) in _HABITS.items()
    )
    manager_stats = (
        compare_metrics_by_outcome(habit_metrics, list(_HABITS), by=["manager_id"])
        .selectExpr("*", f"CASE {advice_cases} END AS tip")
        .groupBy("manager_id")
        .agg(
            F.expr("max(won_deals) AS won_deals"),
            F.expr("max(lost_deals) AS lost_deals"),
            F.expr(f"sort_array(collect_list({habit_stats_sql})) AS habits"),
            F.expr("min_by(tip, strength_rank) FILTER (WHERE tip IS NOT NULL) AS tip"),
        )
        .join(
            managers.selectExpr("id AS manager_id", f"{MANAGER_NAME} AS manager_name"),
            "manager_id",
        )
        .withColumn(
            "prompt",
            F.concat(
                F.lit(_COACHING_PROMPT),
                F.to_json(F.struct("won_deals", "lost_deals", "habits")),
            ),
        )
    )
    null_reply = F.expr("cast(NULL AS struct<result:string,error:string>)")
    reply = invoke_model("prompt", load_model, "string") if load_model else null_reply
    return _with_findings_and_advice(manager_stats.withColumn("reply", reply))


def _with_findings_and_advice(replies: DataFrame) -> DataFrame:
    """Use the model's findings and advice if its reply contains both; otherwise generate them from the statistics."""
    # Models often wrap their JSON in prose or a code fence.
    parsed_reply_sql = values.json_object(
        r"regexp_extract(reply.result, r'(?s)\{.*\}', 0)",
        "struct<findings:string,advice:string>",
    )
    top_habits_sql = (
        f"slice(filter(habits, h -> h.correlation IS NOT NULL), 1, {_MAX_FINDINGS})"
    )
    sentences_sql = f"transform({top_habits_sql}, h -> concat(h.habit, ': ', h.won, ' on won deals, ', h.lost, ' on lost ones'))"
    fallback_findings_sql = f"coalesce(nullif(array_join({sentences_sql}, '; '), ''), 'There are no won and lost deals that differ')"
    error_sql = "coalesce(reply.error, 'the reply has no findings and advice')"
    return (
        replies.selectExpr("*", f"{parsed_reply_sql} AS answer")
        .selectExpr(
            "*", "answer.findings IS NOT NULL AND answer.advice IS NOT NULL AS usable"
        )
        .selectExpr(
            "manager_id",
            "manager_name",
            "won_deals",
            "lost_deals",
            f"if(usable, answer.findings, {fallback_findings_sql}) AS findings",
            "if(usable, answer.advice, coalesce(tip, 'No change of habit stands out yet')) AS advice",
            "if(usable, 'model', 'statistics') AS written_by",
            f"if(usable OR reply IS NULL, NULL, {error_sql}) AS model_error",
            "prompt",
        )
    )
