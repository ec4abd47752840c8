"""Tests for model holdout accuracy, data leakage, and fallbacks when training data is limited."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import chain, count
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from dealwright import Warehouse
from dealwright.codes import ACTIVITY_NAMES
from dealwright.models import queries, stage_chances
from dealwright.models.stage_chances import compute_win_probabilities
from dealwright.operators.evaluation import observe_metrics
from dealwright.reports.queries import stage_transitions
from tests.support import make_activity, at, collect_by_key, read_rows, collect_tuples

CUTOFF = at("2025-01-01")


def to_pandas(df) -> pd.DataFrame:
    return (
        pd.DataFrame(df.collect(), columns=df.columns)
        .set_index(df.columns[0])
        .sort_index()
    )


@pytest.fixture(scope="module")
def closed(sample_folder) -> pd.DataFrame:
    deals = (
        pd.read_parquet(f"{sample_folder}/deals.parquet").set_index("id").sort_index()
    )
    deals["won"] = deals.stage_semantic_id == "S"
    deals["length"] = (
        deals.closedate.dt.normalize() - deals.date_create.dt.normalize()
    ).dt.days
    return deals[deals.stage_semantic_id.isin(["S", "F"])]


def test_win_model_beats_baseline_without_target_leakage(
    spark, sample_folder, closed, make_folder, tmp_path
):
    scores = to_pandas(
        queries.predict_win_probability(spark, sample_folder, str(tmp_path))
    )
    probabilities = scores[scores.cohort == "test"].win_probability
    won = closed[closed.date_create >= CUTOFF].won
    auc = (
        probabilities[won].to_numpy()[:, None] > probabilities[~won].to_numpy()
    ).mean()
    assert auc > 0.62
    assert ((probabilities - won) ** 2).mean() < (
        (closed[closed.date_create < CUTOFF].won.mean() - won) ** 2
    ).mean()

    (metrics,) = spark.read.json(
        f"{tmp_path}/exports/win_probability_metrics/*"
    ).collect()
    assert (metrics.test_deals, metrics.area_under_roc) == (
        len(won),
        pytest.approx(auc, abs=1e-3),
    )
    stored = to_pandas(
        Warehouse(spark, sample_folder, str(tmp_path)).read("deal_patterns")
    )
    assert stored.win_probability.equals(
        scores[scores.cohort == "open"].win_probability
    )

    tables = {
        name: read_rows(sample_folder, name)
        for name in ("deals", "activities", "companies")
    }
    for deal in tables["deals"]:
        deal.update(
            closedate=None, date_modify=None, closed=None, stage_id=None, raw_data=None
        )
        if deal["id"] in won.index:
            deal["stage_semantic_id"] = "F"
    masked_scores = to_pandas(
        queries.predict_win_probability(spark, make_folder(**tables))
    )
    assert np.allclose(masked_scores.win_probability, scores.win_probability, atol=1e-3)


def test_win_model_scores_in_session_with_observed_metrics(spark, make_folder):
    observed_df, observation = observe_metrics(spark.range(3), total="count(*)")
    assert len(observed_df.collect()) == observation.get["total"]
    stage_source_pairs = [("S", "WEB"), ("F", "CALL")] * 5 + [
        ("P", "WEB"),
        ("P", "CALL"),
    ]
    deals = [
        {
            "id": deal_id,
            "stage_semantic_id": stage,
            "source_id": source,
            "date_create": at("2024-01-01"),
        }
        for deal_id, (stage, source) in enumerate(stage_source_pairs)
    ]
    scores = collect_by_key(
        queries.predict_win_probability(spark, make_folder(deals=deals)), "deal_id"
    )
    assert set(scores) == {10, 11}
    assert scores[10].win_probability > 0.5 > scores[11].win_probability


def test_close_date_model_beats_median_baseline(spark, sample_folder, closed):
    predictions = to_pandas(queries.predict_close_date(spark, sample_folder)).query(
        "cohort == 'test'"
    )
    valid_deals = closed[closed.length >= 0]
    test_deals = valid_deals[valid_deals.date_create >= CUTOFF]
    train_median = valid_deals[valid_deals.date_create < CUTOFF].length.median()
    assert predictions.index.tolist() == test_deals.index.tolist()
    assert (predictions.predicted_days - test_deals.length).abs().mean() < 0.8 * (
        train_median - test_deals.length
    ).abs().mean()
    days_to_close = (
        pd.to_datetime(predictions.predicted_close_date)
        - test_deals.date_create.dt.normalize()
    ).dt.days
    assert days_to_close.tolist() == predictions.predicted_days.tolist()


def test_deal_models_handle_single_training_example(spark, make_folder):
    won_deal = {
        "id": 1,
        "stage_semantic_id": "S",
        "date_create": at("2024-01-01"),
        "closedate": at("2024-01-11"),
    }
    folder = make_folder(
        deals=[
            won_deal,
            {"id": 2, "stage_semantic_id": "P", "date_create": at("2025-05-01 23:00")},
        ]
    )
    assert collect_tuples(
        queries.predict_win_probability(spark, folder), "deal_id", "win_probability"
    ) == [(2, 2 / 3)]
    assert collect_tuples(queries.predict_close_date(spark, folder)) == [
        (2, "open", 10, date(2025, 5, 11))
    ]
    assert collect_tuples(queries.deal_forecast(spark, folder)) == [
        (2, 1, 2 / 3, pytest.approx(1 / 3), date(2025, 5, 11))
    ]


def test_sentiment_model_is_accurate_on_holdout_set(spark, sample_folder):
    scores = to_pandas(queries.learn_sentiment(spark, sample_folder))
    holdout = scores[scores.cohort == "test"]
    assert (
        len(holdout) >= 300 and (holdout.predicted_label == holdout.label).mean() > 0.66
    )
    assert holdout.groupby("label").sentiment.mean().is_monotonic_increasing
    assert scores.sentiment.between(-1, 1).all()


def test_email_classifier_is_accurate_without_label_leakage(
    spark, sample_folder, make_folder
):
    predictions = to_pandas(queries.learn_email_classes(spark, sample_folder))
    holdout = predictions[predictions.cohort == "test"]
    assert (
        len(holdout) >= 100 and (holdout.predicted_class == holdout.label).mean() > 0.7
    )
    assert predictions.confidence.between(0, 1).all()

    labels = [
        row
        for row in read_rows(sample_folder, "activity_labels")
        if row["activity_id"] not in holdout.index
    ]
    folder = make_folder(
        activities=read_rows(sample_folder, "activities"), activity_labels=labels
    )
    assert np.allclose(
        to_pandas(queries.learn_email_classes(spark, folder)).confidence,
        predictions.confidence,
        atol=1e-3,
    )


def test_conflicting_labels_are_excluded_from_training(spark, make_folder):
    emails = [
        make_activity(n, 1, "2024-01-01", type_id=4, description="") for n in (1, 2)
    ]
    conflicting_labels = [
        {"activity_id": 1, "sentiment": value, "email_class": str(value)}
        for value in (1, -1)
    ]
    folder = make_folder(activities=emails, activity_labels=conflicting_labels)
    assert collect_tuples(queries.learn_sentiment(spark, folder)) == [
        (n, "other", None, 0.0, 0) for n in (1, 2)
    ]
    assert collect_tuples(queries.learn_email_classes(spark, folder)) == [
        (n, "other", None, None, None) for n in (1, 2)
    ]
    consistent_labels = [{"activity_id": 2, "email_class": "quote"}, {"activity_id": 2}]
    predictions_df = queries.learn_email_classes(
        spark,
        make_folder(
            activities=emails, activity_labels=conflicting_labels + consistent_labels
        ),
    )
    assert collect_tuples(predictions_df) == [
        (1, "other", None, "quote", 1.0),
        (2, "train", "quote", "quote", 1.0),
    ]


def test_email_classifier_handles_many_classes_and_large_vocabulary(spark, make_folder):
    # Synthetic emails: each of the 101 classes has 500 exclusive tokens, and each holdout email contains only one.
    def make_class_vocabulary(label: int) -> list[str]:
        return [f"w{label}x{n}" for n in range(500)]

    train_emails = [
        make_activity(
            n,
            1,
            "2024-01-01",
            type_id=4,
            description=" ".join(make_class_vocabulary(n % 101)),
        )
        for n in range(101 * 18)
    ]
    holdout_emails = [
        make_activity(
            -1 - n, 1, "2025-06-01", type_id=4, description=make_class_vocabulary(n)[-1]
        )
        for n in range(101)
    ]
    labels = [
        {"activity_id": row["id"], "email_class": str(row["id"] % 101)}
        for row in train_emails
    ]
    predictions_df = queries.learn_email_classes(
        spark,
        make_folder(activities=train_emails + holdout_emails, activity_labels=labels),
    )
    actual = dict(
        collect_tuples(
            predictions_df.where("activity_id < 0"), "activity_id", "predicted_class"
        )
    )
    assert actual == {-1 - n: str(n) for n in range(101)}


def test_segments_have_low_within_cluster_variance(spark, sample_folder, tmp_path):
    companies = to_pandas(
        queries.segment_companies(spark, sample_folder, str(tmp_path))
    )
    deals = pd.read_parquet(f"{sample_folder}/deals.parquet")
    company_ids = [row["id"] for row in read_rows(sample_folder, "companies")]
    assert (
        companies.total_deals.to_dict()
        == deals[deals.company_id.isin(company_ids)].company_id.value_counts().to_dict()
    )

    features = np.log1p(
        companies.drop(columns="segment").astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[companies.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[companies.segment]) ** 2).sum() < 0.25 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == companies.segment
    ).mean() >= 0.95
    report_df = spark.read.json(f"{tmp_path}/exports/company_segments/*")
    assert (
        dict(collect_tuples(report_df, "segment", "companies"))
        == companies.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize("sizes", [[1, 1], [1, 1, 2], [1, 2, 3, 4, 40, 40]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, make_folder, sizes
):
    deals = [
        {"id": 100 * company_id + n, "company_id": company_id}
        for company_id, size in enumerate(sizes)
        for n in range(size)
    ]
    folder = make_folder(
        deals=deals, companies=[{"id": company_id} for company_id in range(len(sizes))]
    )
    expected = [(size, sorted(set(sizes)).index(size)) for size in sizes]
    assert (
        collect_tuples(
            queries.segment_companies(spark, folder), "total_deals", "segment"
        )
        == expected
    )


def test_win_probabilities_handle_cycles_closed_loops_and_unknown_stages(spark):
    transition_counts = [
        ("A", "WON", 79),
        ("A", "UNLISTED", 1),
        ("A", "TRAP", 20),
        ("UNLISTED", "A", 1),
        ("UNLISTED", "LOST", 9),
        ("TRAP", "LOOP", 1),
        ("LOOP", "TRAP", 1),
        ("LOST", "WON", 5),
    ]
    transitions_df = spark.createDataFrame(
        transition_counts, "from_stage string, to_stage string, moves long"
    )
    stages_df = spark.sql(
        "VALUES ('A', 'P'), ('TRAP', NULL), ('IDLE', ''), ('WON', 'S'), ('LOST', 'F') t(id, semantics)"
    )
    assert collect_tuples(compute_win_probabilities(transitions_df, stages_df)) == [
        ("A", 100, pytest.approx(0.79 / (1 - 0.01 * 0.1), abs=1e-6)),
        ("IDLE", 0, 0.0),
        ("LOST", 5, 0.0),
        ("TRAP", 1, 0.0),
        ("WON", 0, 1.0),
    ]


def test_cycle_with_low_exit_probability_converges_in_few_iterations(
    spark, monkeypatch
):
    transition_counts = [
        ("A", "B", 99),
        ("A", "WON", 1),
        ("B", "C", 1),
        ("C", "A", 99),
        ("C", "LOST", 1),
    ]
    transitions_df = spark.createDataFrame(
        transition_counts, "from_stage string, to_stage string, moves long"
    )
    stages_df = spark.sql(
        "VALUES ('A', 'P'), ('WON', 'S'), ('LOST', 'F') t(id, semantics)"
    )
    monkeypatch.setattr(
        stage_chances, "_squared", squared_spy := Mock(wraps=stage_chances._squared)
    )
    assert collect_tuples(compute_win_probabilities(transitions_df, stages_df))[0] == (
        "A",
        100,
        pytest.approx(0.01 / (1 - 0.99**2), abs=1e-6),
    )
    assert squared_spy.call_count <= 13


def test_win_probabilities_match_fixed_point_iteration(spark, sample_folder):
    semantics = {
        row["id"]: row["semantics"] for row in read_rows(sample_folder, "deal_stages")
    }
    transitions = [
        row
        for row in stage_transitions(spark, sample_folder).collect()
        if semantics.get(row[0]) not in ("S", "F")
    ]
    probs = initial_probs = {
        stage: 1.0 for stage in semantics if semantics[stage] == "S"
    }
    for _ in range(2000):
        prev_probs, probs = probs, dict(initial_probs)
        for edge in transitions:
            probs[edge.from_stage] = probs.get(
                edge.from_stage, 0
            ) + edge.move_share * prev_probs.get(edge.to_stage, 0)
    actual = dict(
        collect_tuples(
            queries.stage_win_chances(spark, sample_folder), "stage_id", "win_chance"
        )
    )
    assert actual == pytest.approx(
        {stage: probs.get(stage, 0) for stage in semantics}, abs=1e-6
    )


@pytest.fixture
def meetings_win(make_folder) -> str:
    """Create a dataset where a call is followed two days later by a meeting on won deals and an email on lost deals."""
    start = at("2025-01-01")
    deals = [
        {"id": n, "stage_semantic_id": "SF"[n % 2], "assigned_by_id": 1}
        for n in range(30)
    ]
    deals += [
        {"id": 100, "stage_semantic_id": "P"},
        {"id": 101, "stage_semantic_id": "P"},
    ]
    deals += [{"id": 102, "stage_semantic_id": "F", "assigned_by_id": 2}]
    activities = [make_activity(n, n, start) for n in range(30)]
    activities += [
        make_activity(50 + n, n, start + timedelta(days=2), type_id=(1, 4)[n % 2])
        for n in range(30)
    ]
    activities += [
        make_activity(100, 100, "2025-10-31"),
        make_activity(101, 101, "2025-01-01", type_id=6),
    ]
    return make_folder(
        deals=deals, activities=activities, managers=[{"id": n} for n in (1, 2, 3)]
    )


def test_recommends_action_that_preceded_wins(spark, meetings_win, make_folder):
    columns = ("deal_id", "situation", "next_action", "due_at", "basis")
    assert collect_tuples(
        queries.recommend_deal_actions(spark, meetings_win), *columns
    ) == [
        (100, "call", "meeting", at("2025-11-03"), "situation"),
        (101, "sms", "meeting", at("2025-11-01"), "overall"),
    ]
    no_history_df = queries.recommend_deal_actions(
        spark, make_folder(deals=[{"id": 1, "stage_semantic_id": "P"}])
    )
    assert collect_tuples(no_history_df, *columns) == [
        (1, "no contact", "call", at("2025-11-01"), "default")
    ]


@pytest.mark.parametrize(("winning_day", "deadline"), [(20, 30), (45, 60), (300, 480)])
def test_learns_first_contact_timing_for_long_delays(
    spark, make_folder, winning_day, deadline
):
    start = at("2025-10-30")
    deals = [
        {
            "id": n,
            "stage_semantic_id": "P" if n == 40 else "SF"[n % 2],
            "date_create": start,
        }
        for n in range(41)
    ]
    calls = [
        make_activity(n, n, start + timedelta(days=(winning_day, 1)[n % 2]))
        for n in range(40)
    ]
    (recommendation,) = queries.recommend_deal_actions(
        spark, make_folder(deals=deals, activities=calls)
    ).collect()
    assert (recommendation.within_days, recommendation.due_at) == (
        deadline,
        start + timedelta(days=deadline),
    )
    assert (recommendation.win_rate, recommendation.evidence_deals) == (1.0, 20)


def test_holdout_deals_matching_recommendation_have_higher_win_rate(
    spark, large_sample_folder, make_folder
):
    deals, activities = (
        read_rows(large_sample_folder, name) for name in ("deals", "activities")
    )
    deals = [
        row
        for row in deals
        if row["stage_semantic_id"] in ("S", "F") and row["date_create"]
    ]
    holdout_labels = {
        row["id"]: row["stage_semantic_id"] == "S"
        for row in deals
        if row["date_create"] >= CUTOFF
    }
    activities_by_deal = defaultdict(list)
    for row in sorted(
        (row for row in activities if row["created"]),
        key=lambda row: (row["created"], row["id"]),
    ):
        if row["owner_type_id"] == 2 and row["type_id"] is not None:
            activities_by_deal[row["owner_id"]].append(row)

    # Snapshot each holdout deal as of its first activity: still open, with no later activities.
    folder = make_folder(
        deals=[
            row | {"stage_semantic_id": "P"} if row["id"] in holdout_labels else row
            for row in deals
        ],
        activities=[
            row
            for deal_id, rows in activities_by_deal.items()
            for row in (rows[:1] if deal_id in holdout_labels else rows)
        ],
    )
    outcomes = defaultdict(list)
    for recommendation in queries.recommend_deal_actions(spark, folder).collect():
        for next_activity in activities_by_deal[recommendation.deal_id][1:2]:
            outcomes[
                ACTIVITY_NAMES.get(next_activity["type_id"])
                == recommendation.next_action
            ].append(holdout_labels[recommendation.deal_id])
    assert (
        len(outcomes[True]) >= 50
        and np.mean(outcomes[True]) > np.mean(outcomes[False]) + 0.05
    )


def test_recommendations_match_reference_implementation(spark, sample_folder, closed):
    activities = [
        row
        for row in read_rows(sample_folder, "activities")
        if row["owner_type_id"] == 2 and row["created"] and row["type_id"] is not None
    ]
    deal_created_at = {
        row["id"]: row["date_create"] for row in read_rows(sample_folder, "deals")
    }
    latest_state = {}
    deals_by_candidate = defaultdict(lambda: defaultdict(set))
    for row in sorted(activities, key=lambda row: (row["created"], row["id"])):
        deal_id = row["owner_id"]
        action = ACTIVITY_NAMES.get(row["type_id"])
        is_incoming = row["direction"] == 2
        situation, prev_ts = latest_state.get(
            deal_id, ("no contact", deal_created_at.get(deal_id))
        )
        bucket_bounds = chain((1, 3, 7), (30 * 2**exponent for exponent in count()))
        within_days = prev_ts and next(
            days
            for days in bucket_bounds
            if row["created"] - prev_ts <= timedelta(days)
        )
        if deal_id in closed.index and action and not is_incoming:
            for context in (situation, "overall"):
                deals_by_candidate[context][action, within_days].add(deal_id)
        latest_state[deal_id] = (
            "incoming " * is_incoming + (action or "other"),
            row["created"],
        )

    def compute_wilson_lower_bound(deal_ids: set) -> float:
        n = len(deal_ids)
        p = closed.won[list(deal_ids)].mean()
        z = 1.96
        return (
            p + z**2 / (2 * n) - z * math.sqrt(p * (1 - p) / n + z**2 / (4 * n**2))
        ) / (1 + z**2 / n)

    best_by_context = {}
    for context, candidates in deals_by_candidate.items():
        if eligible := [
            (compute_wilson_lower_bound(ids), len(ids), *candidate)
            for candidate, ids in candidates.items()
            if len(ids) >= 10
        ]:
            best_by_context[context] = max(eligible)[1:]

    recommendations = collect_by_key(
        queries.recommend_deal_actions(spark, sample_folder), "deal_id"
    )
    assert set(recommendations) == {
        row["id"]
        for row in read_rows(sample_folder, "deals")
        if row["stage_semantic_id"] == "P"
    }
    for deal_id, row in recommendations.items():
        assert (row.situation, row.last_activity_date) == latest_state.get(
            deal_id, ("no contact", None)
        )
        assert (
            row.evidence_deals,
            row.next_action,
            row.within_days,
        ) == best_by_context.get(row.situation, best_by_context["overall"])


def test_coaching_prompts_contain_correct_mean_call_counts(
    spark, sample_folder, closed
):
    activities = pd.read_parquet(f"{sample_folder}/activities.parquet").query(
        "owner_type_id == 2 and type_id == 2"
    )
    call_counts = activities.owner_id.value_counts().reindex(closed.index, fill_value=0)
    expected_means = call_counts.groupby([closed.assigned_by_id, closed.won]).mean()
    insights = queries.manager_coaching_insights(spark, sample_folder).collect()
    assert insights
    for row in insights:
        (habit,) = [
            habit
            for habit in json.loads(row.prompt.splitlines()[-1])["habits"]
            if habit["habit"] == "calls"
        ]
        for outcome, won in {"won": True, "lost": False}.items():
            assert habit.get(outcome) == pytest.approx(
                expected_means.get((row.manager_id, won)), abs=0.0051
            )


def test_coaching_stores_llm_response_and_falls_back_on_error(spark, meetings_win):
    def load_model():
        # Stub LLM that builds its response from the statistics in the prompt.
        def generate_response(prompt: str) -> str:
            stats = json.loads(prompt.splitlines()[-1])
            if not stats["won_deals"]:
                raise TimeoutError("no answer")
            payload = {
                "findings": f"{stats['won_deals']} wins",
                "advice": "Keep meeting",
            }
            return f"Here you are:\n```json\n{json.dumps(payload)}\n```"

        return generate_response

    queries.manager_coaching_insights(
        spark, meetings_win, meetings_win, load_model=load_model
    )
    stored = collect_by_key(
        Warehouse(spark, meetings_win).read("manager_insights"), "manager_id"
    )
    assert set(stored) == {1, 2}
    assert (stored[1].findings, stored[1].advice, stored[1].written_by) == (
        "15 wins",
        "Keep meeting",
        "model",
    )
    assert (stored[2].written_by, stored[2].model_error) == (
        "statistics",
        "TimeoutError: no answer",
    )


def test_coaching_without_llm_reports_statistics(spark, meetings_win):
    insight = collect_by_key(
        queries.manager_coaching_insights(spark, meetings_win), "manager_id"
    )[1]
    assert "meetings: 1.0 on won deals, 0.0 on lost ones" in insight.findings
    assert (insight.advice, insight.written_by, insight.model_error) == (
        "Rely less on e-mail",
        "statistics",
        None,
    )


def test_findings_are_parsed_from_latest_complete_response(spark, make_folder):
    # Synthetic LLM responses.
    complete_response = (
        "Итог:\r\n **7.** Паттерн: звонки \r\nВыигранные: 5\nВыигранные: 6\nПроигранные:\n\tРекомендация: звонить\n"
        "7.Паттерн:\nсм. 3. Паттерн: нет"
    )
    response_rows = [
        (1, 1, 200, "end", "1. Паттерн: старый"),
        (2, 1, 200, "end", complete_response),
        (2, 1, 200, "end", complete_response),
        (3, 1, 200, "length", "1. Паттерн: обрыв"),
        (4, 1, 500, "end", "1. Паттерн: ошибка"),
        (5, 1, 200, "end", "Не могу помочь"),
        (6, 1, 200, "end", None),
        (7, 9, 200, "end", complete_response),
    ]
    columns = ("response_id", "manager_id", "http_status", "stop_reason", "reply")
    responses = [dict(zip(columns, row), responded_at=CUTOFF) for row in response_rows]
    findings_df = queries.load_coaching_findings(
        spark, make_folder(managers=[{"id": 1}], coaching_responses=responses)
    )
    assert collect_tuples(findings_df.drop("responded_at")) == [
        (1, 1, "звонки", "5", None, "звонить", 2),
        (1, 2, *[None] * 4, 2),
    ]
