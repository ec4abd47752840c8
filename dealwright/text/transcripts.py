"""Transcribe recorded calls and store the transcripts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import CALL, HTTP_OK
from dealwright.operators.enrichment import ModelLoader, invoke_model
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize
from dealwright.sources.warehouse import Warehouse
from dealwright.text.replies import CachedModel

_OUTCOME = """CASE
    WHEN call_transcript IS NOT NULL THEN 'transcribed' WHEN replies > 0 THEN 'failed' ELSE 'pending'
END AS outcome"""


def get_untranscribed_calls(activities: DataFrame) -> DataFrame:
    """Return calls that have a recording but no transcript. An empty transcript counts as transcribed."""
    is_untranscribed = f"type_id = {CALL} AND call_recording_url IS NOT NULL AND call_transcript IS NULL"
    return activities.filter(is_untranscribed).select("id", "call_recording_url")


def landed_transcripts(responses: DataFrame) -> DataFrame:
    """Return the speech service's response count and latest successful transcript for each recording."""
    success_filter = (
        f"FILTER (WHERE http_status = {HTTP_OK} AND transcript IS NOT NULL)"
    )
    return responses.groupBy(F.col("recording_url").alias("call_recording_url")).agg(
        F.expr("count(DISTINCT response_id) AS replies"),
        F.expr(
            f"max_by(transcript, struct(responded_at, response_id)) {success_filter} AS call_transcript"
        ),
    )


def transcribe_with_model(calls: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Send each distinct recording URL to the model once. The output schema matches :func:`landed_transcripts`."""
    reply = invoke_model("call_recording_url", load_model, "string").alias("reply")
    responses = calls.select("call_recording_url").distinct().select("*", reply)
    return materialize(
        responses.selectExpr(
            "call_recording_url", "1L AS replies", "reply.result AS call_transcript"
        )
    )


def transcribe_with_cache(
    warehouse: Warehouse, calls: DataFrame, model_name: str, load_model: ModelLoader
) -> DataFrame:
    """Like :func:`transcribe_with_model`, but use the named :class:`CachedModel` so an interrupted run loses little work."""

    def transcribe_urls(urls: DataFrame) -> DataFrame:
        error_expr = "if(reply.result IS NULL, coalesce(reply.error, 'no transcript'), NULL) AS error"
        responses = urls.withColumn("reply", invoke_model("text", load_model, "string"))
        return responses.selectExpr("id", "reply.result AS transcript", error_expr)

    url_col = "call_recording_url"
    transcripts = CachedModel(warehouse, model_name, transcribe_urls).with_replies(
        calls.select(url_col).distinct(), url_col, "transcript", url_col
    )
    return materialize(
        transcripts.selectExpr(
            url_col, "1L AS replies", "transcript AS call_transcript"
        )
    )


def transcribe_backlog(
    warehouse: Warehouse, speech_model: ModelLoader | None = None, model_name: str = ""
) -> DataFrame:
    """Run :func:`store_transcripts` using ``speech_model`` if given, otherwise the landed ``speech_responses``.

    If ``model_name`` is set, model responses are cached as they arrive.
    """
    if not speech_model:
        return store_transcripts(
            warehouse, landed_transcripts(warehouse.require("speech_responses"))
        )
    calls = get_untranscribed_calls(warehouse.require("activities"))
    transcripts = (
        transcribe_with_cache(warehouse, calls, model_name, speech_model)
        if model_name
        else transcribe_with_model(calls, speech_model)
    )
    return store_transcripts(warehouse, transcripts)


def store_transcripts(warehouse: Warehouse, transcripts: DataFrame) -> DataFrame:
    """Update backlog calls with their transcripts and return every backlog call with its ``outcome``.

    Failed and pending calls are not updated, so they stay in the backlog for the next run.
    """
    calls = get_untranscribed_calls(warehouse.require("activities"))
    outcomes = materialize(
        skew_safe_join(
            calls, transcripts, ["call_recording_url"], "left", spread_by=["id"]
        )
        .fillna(0, ["replies"])
        .selectExpr("id", "call_recording_url", "replies", "call_transcript", _OUTCOME)
    )
    warehouse.update(
        "activities",
        outcomes.filter("call_transcript IS NOT NULL").select("id", "call_transcript"),
    )
    return outcomes
