"""Tests for the model response cache. Models, model failures and crashes are simulated."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from dealwright import Warehouse
from dealwright.text import queries, replies
from dealwright.text.sentiment import model_scorer, read_cached_scores
from tests.support import make_activity, collect_tuples


def make_logging_model(
    log_path: Path, predict=float, calls_before_stop: int | None = None
):
    """Return a loader for a fake model that logs each call and aborts the job on exceeding ``calls_before_stop``."""

    def model(text: str):
        if (
            calls_before_stop is not None
            and len(log_path.read_text().splitlines()) >= calls_before_stop
        ):
            raise KeyboardInterrupt
        with log_path.open("a") as log_file:
            log_file.write(f"{text}\n")
        return predict(text)

    log_path.touch()
    return lambda: model


def count_logged_calls(log_path: Path) -> Counter:
    return Counter(log_path.read_text().splitlines())


def score(spark, folder: str, load_model, model_name: str = "first", **options) -> dict:
    scored_df = queries.score_activity_sentiment(
        spark,
        folder,
        folder,
        scorer=model_scorer(load_model),
        model=model_name,
        **options,
    )
    return dict(collect_tuples(scored_df, "id", "sentiment"))


@pytest.mark.usefixtures("no_broadcast")
def test_restart_reprocesses_at_most_one_batch(
    spark, make_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(replies, "MIN_PORTION_TEXTS", 1)
    texts = {n: "0.5" if n % 3 == 0 else str(n / 1000) for n in range(450)}
    folder = make_folder(
        activities=[make_activity(n, 1, description=text) for n, text in texts.items()]
    )
    with pytest.raises(PythonException, match="KeyboardInterrupt"):
        score(
            spark,
            folder,
            make_logging_model(tmp_path / "first", calls_before_stop=190),
            portions=4,
        )
    scores = score(spark, folder, make_logging_model(tmp_path / "second"), portions=4)
    assert scores == {n: float(text) for n, text in texts.items()}

    first_calls = count_logged_calls(tmp_path / "first")
    second_calls = count_logged_calls(tmp_path / "second")
    assert {*first_calls.values(), *second_calls.values()} == {1} and {
        *first_calls,
        *second_calls,
    } == set(texts.values())
    assert (
        len(
            {
                hashlib.sha256(text.encode()).digest()[0] // 64
                for text in first_calls & second_calls
            }
        )
        == 1
    )
    rows_per_attempt = Counter(
        row.attempt for row in read_cached_scores(Warehouse(spark, folder)).collect()
    )
    assert rows_per_attempt == {
        1: len(first_calls - second_calls),
        2: len(second_calls),
    }


def test_distinct_texts_are_scored_once_per_model_and_only_errors_are_retried(
    spark, make_folder, tmp_path
):
    texts = ["0.5", "0.5", " 0.5", "", "7", None]
    folder = make_folder(
        activities=[
            make_activity(n, 1, description=text) for n, text in enumerate(texts)
        ]
    )
    warehouse = Warehouse(spark, folder)
    log_path = tmp_path / "calls"
    assert score(spark, folder, make_logging_model(log_path)) == {
        0: 0.5,
        1: 0.5,
        2: 0.5,
        3: None,
        4: None,
    }
    assert count_logged_calls(log_path) == {"0.5": 1, " 0.5": 1, "": 1, "7": 1}
    assert collect_tuples(
        warehouse.read("activities").filter("sentiment_error IS NOT NULL"), "id"
    ) == [(3,), (4,)]

    warehouse.insert("activities", spark.sql("SELECT 9 AS id, '0.5' AS description"))
    scores_after_retry = score(
        spark, folder, make_logging_model(log_path, lambda text: 0), only_unscored=True
    )
    assert scores_after_retry == {0: 0.5, 1: 0.5, 2: 0.5, 3: 0, 4: 0, 9: 0.5}
    assert count_logged_calls(log_path) == {"0.5": 1, " 0.5": 1, "": 2, "7": 2}

    assert set(
        score(spark, folder, lambda: lambda text: -1, "it's another").values()
    ) == {-1}
    assert (
        score(spark, folder, make_logging_model(log_path, calls_before_stop=0))
        == scores_after_retry
    )
    shared_scores_df = read_cached_scores(warehouse).filter("activities_count = 3")
    assert collect_tuples(shared_scores_df, "model", "text_digest", "sentiment") == [
        ("first", hashlib.sha256(b"0.5").hexdigest(), 0.5),
        ("it's another", hashlib.sha256(b"0.5").hexdigest(), -1),
    ]


def test_transcripts_are_cached_per_recording_across_runs(spark, make_folder, tmp_path):
    folder = make_folder(
        activities=[
            make_activity(n, 1, call_recording_url=url) for n, url in enumerate("aab")
        ]
    )
    warehouse = Warehouse(spark, folder)
    log_path = tmp_path / "calls"
    options = {
        "speech_model": make_logging_model(log_path, {"a": "heard"}.get),
        "speech_name": "ears",
    }
    queries.transcribe_calls(spark, folder, folder, **options)
    warehouse.insert(
        "activities",
        spark.sql("SELECT 3 AS id, 2 AS type_id, 'a' AS call_recording_url"),
    )
    outcomes_df = queries.transcribe_calls(spark, folder, folder, **options)
    assert collect_tuples(outcomes_df, "id", "call_transcript", "outcome") == [
        (2, None, "failed"),
        (3, "heard", "transcribed"),
    ]
    assert count_logged_calls(log_path) == {"a": 1, "b": 2}


def test_model_is_not_loaded_for_empty_input(spark, make_folder):
    assert score(spark, make_folder(), lambda: 1 / 0) == {}
