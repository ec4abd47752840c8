"""Tests for search, sentiment, tagging and transcripts. All texts, recordings and models are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from dealwright import Warehouse
from dealwright.functions.stemming import ENDINGS, russian_stem
from dealwright.text import queries, transcripts
from dealwright.text.search import Search
from dealwright.text.sentiment import model_scorer, store_scores
from tests.support import (
    make_activity,
    at,
    collect_by_key,
    make_page,
    read_rows,
    make_phrase_rule,
    tokenize_texts,
    collect_tuples,
)

# Words and their Snowball stems, chosen to cover every step of the algorithm.
EXPECTED_STEMS = {
    "договоры": "договор",
    "поставке": "поставк",
    "поставок": "поставок",
    "поставщиком": "поставщик",
    "вагонами": "вагон",
    "валявшейся": "валя",
    "важнейшими": "важн",
    "важности": "важност",
    "возможность": "возможн",
    "прочитавши": "прочита",
    "умывшись": "ум",
    "читающий": "чита",
    "требуют": "треб",
    "отказался": "отказа",
    "сделанный": "сдела",
    "длинный": "длин",
    "ценнейший": "цен",
    "условиями": "услов",
    "претензию": "претенз",
    "статьям": "стат",
    "вся": "вся",
    "я": "я",
    "шт": "шт",
    "offices": "offices",
    "2025": "2025",
}


def collect_stems(spark, words) -> dict[str, str]:
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    return dict(words_df.select("word", russian_stem(F.col("word"))).collect())


def reference_stem(word: str) -> str:
    """Stem a word in pure Python, applying the Snowball rules in their specified order."""
    vowel, non_vowel = "[аеиоуыэюя]", "[^аеиоуыэюя]"

    def find_region_start(pattern: str) -> int:
        match = re.search(pattern, word)
        return match.end() if match else len(word)

    rv_start, r2_start = find_region_start(vowel), find_region_start(
        f"{vowel}{non_vowel}.*?{vowel}{non_vowel}"
    )

    def remove_ending(kind: str, region_start: int = rv_start) -> bool:
        nonlocal word
        unconditional, after_a = (endings.split() for endings in ENDINGS[kind])
        ending = max(
            (
                ending
                for ending in unconditional + after_a
                if word[region_start:].endswith(ending)
            ),
            key=len,
            default="",
        )
        stem = word.removesuffix(ending)
        if not ending or (
            ending in after_a and not stem[region_start:].endswith(("а", "я"))
        ):
            return False
        word = stem
        return True

    if not remove_ending("gerund"):
        remove_ending("reflexive")
        if remove_ending("adjective"):
            remove_ending("participle")
        elif not remove_ending("verb"):
            remove_ending("noun")
    word = word[:rv_start] + word[rv_start:].removesuffix("и")
    remove_ending("derivational", r2_start)
    last_letters = ("нн",) if remove_ending("superlative") else ("нн", "ь")
    return word[:-1] if word[rv_start:].endswith(last_letters) else word


def test_russian_stems(spark):
    assert collect_stems(spark, EXPECTED_STEMS) == EXPECTED_STEMS


def test_stemmer_matches_reference_for_all_ending_pairs(spark):
    endings = {"", *" ".join(" ".join(groups) for groups in ENDINGS.values()).split()}
    words = {
        "".join(parts)
        for parts in product(("д", "да", "перерабат"), endings, endings, ("", "сь"))
    }
    assert collect_stems(spark, words) == {word: reference_stem(word) for word in words}


def test_stemmed_search_matches_brute_force_reference(spark, sample_folder):
    tokens_by_id = {
        row["id"]: [
            token.replace("ё", "е")
            for token in tokenize_texts(row["subject"], row["description"])
        ]
        for row in read_rows(sample_folder, "activities")
    }
    stem_by_token = {
        token: reference_stem(token) for token in set().union(*tokens_by_id.values())
    }
    counts_by_id = {
        key: Counter(stem_by_token[token] for token in tokens)
        for key, tokens in tokens_by_id.items()
    }
    for query, stems in {
        "договоры поставки": ["договор", "поставк"],
        "СЧЁТА, счету": ["счет"],
    }.items():
        expected = [
            (key, sum(counts[s] for s in stems))
            for key, counts in counts_by_id.items()
            if all(counts[s] for s in stems)
        ]
        assert expected and collect_tuples(
            queries.search_activities_stemmed(spark, sample_folder, query)
        ) == sorted(expected)
    assert queries.search_activities_stemmed(spark, sample_folder, "?!").isEmpty()


def test_word_and_prefix_search_ignores_stop_words(spark, make_folder):
    folder = make_folder(
        phrase_rules=[
            make_phrase_rule("stop_word", None, "НА"),
            make_phrase_rule("stop_word", None, "после"),
            make_phrase_rule("stop_word", None, None),
        ],
        activities=[
            make_activity(1, 1, subject="Счёт", description="<b>оплату</b> счёт"),
            make_activity(2, 1, description="счет на оплату после"),
            make_activity(3, 1, description="x" * 70_000 + " после посылки"),
        ],
    )
    searches = [
        Search(1, "оплату на СЧЁТ"),
        Search(2, "пос", prefix=True),
        Search(3, "на"),
        Search(4, "пос"),
    ]
    assert collect_tuples(queries.search_activities(spark, folder, searches)) == [
        (1, 1, 3),
        (2, 3, 1),
    ]


def test_storing_phrase_sentiment_preserves_other_columns(spark, make_folder):
    rules = [
        make_phrase_rule("sentiment", "positive", phrase)
        for phrase in ("рад", "РАД", "хвалит", "")
    ]
    rules += [
        make_phrase_rule("sentiment", "negative", "не рад"),
        make_phrase_rule("sentiment", "neutral", "не"),
    ]
    activities = [
        make_activity(
            1, 7, description="Не рад, но хвалит, хвалит", call_transcript=""
        ),
        make_activity(2, 7, description="", call_transcript="рад", owner_type_id=3),
        make_activity(3, 7, description=""),
        make_activity(4, 7, call_transcript="рад"),
    ]
    folder = make_folder(activities=activities, phrase_rules=rules)
    before_df = Warehouse(spark, folder).read("activities")
    scores = collect_tuples(queries.score_activity_sentiment(spark, folder, folder))
    assert scores == [
        (1, 7, "description", 1 / 3),
        (2, None, "transcript", 1.0),
        (3, 7, "description", 0.0),
    ]
    after_df = Warehouse(spark, folder).read("activities")
    updated_columns = ("sentiment", "scored_text_hash", "updated_at")
    assert collect_tuples(after_df.drop(*updated_columns)) == collect_tuples(
        before_df.drop(*updated_columns)
    )


def test_scorer_failures_are_recorded_per_row_and_retried(spark, make_folder):
    texts = {1: "0.5", 2: "no number", 3: "7", 4: None}
    warehouse = Warehouse(
        spark,
        make_folder(
            activities=[make_activity(n, 1, description=t) for n, t in texts.items()]
        ),
    )
    store_scores(warehouse, model_scorer(lambda: float))
    stored = collect_by_key(warehouse.read("activities"))
    assert [stored[n].sentiment for n in texts] == [0.5, None, None, None]
    assert (
        stored[2].sentiment_error.startswith("ValueError")
        and "-1 to 1" in stored[3].sentiment_error
    )
    assert stored[1].sentiment_error is stored[4].sentiment_error is None

    store_scores(warehouse, model_scorer(lambda: lambda text: -1), only_unscored=True)
    expected = [(1, 0.5, None), (2, -1.0, None), (3, -1.0, None), (4, None, None)]
    assert (
        collect_tuples(
            warehouse.read("activities"), "id", "sentiment", "sentiment_error"
        )
        == expected
    )


def test_changed_text_is_rescored(spark, make_folder):
    warehouse = Warehouse(
        spark,
        make_folder(
            activities=[make_activity(n, 1, description="0.5") for n in (1, 2)]
        ),
    )
    store_scores(warehouse, model_scorer(lambda: float))
    warehouse.update(
        "activities", spark.sql("SELECT 2 AS id, 'new' AS call_transcript")
    )
    store_scores(warehouse, model_scorer(lambda: lambda text: -1), only_unscored=True)
    assert collect_tuples(warehouse.read("activities"), "id", "sentiment") == [
        (1, 0.5),
        (2, -1.0),
    ]


def test_failed_and_pending_calls_stay_in_the_backlog(spark, make_folder):
    responses = [
        (1, "a", 200, "first"),
        (2, "a", 200, ""),
        (2, "a", 200, ""),
        (3, "a", 500, "busy"),
        (4, "b", 200, None),
    ]
    columns = ("response_id", "recording_url", "http_status", "transcript")
    folder = make_folder(
        activities=[
            *[
                make_activity(n, 1, call_recording_url=url)
                for n, url in enumerate("aabc")
            ],
            make_activity(9, 1, call_recording_url="a", call_transcript="kept"),
        ],
        speech_responses=[
            {**dict(zip(columns, response)), "responded_at": at("2025-01-01")}
            for response in responses
        ],
    )
    assert collect_tuples(queries.transcribe_calls(spark, folder, folder)) == [
        (0, "a", 3, "", "transcribed"),
        (1, "a", 3, "", "transcribed"),
        (2, "b", 1, None, "failed"),
        (3, "c", 0, None, "pending"),
    ]
    backlog_df = queries.transcription_backlog(spark, folder)
    assert collect_tuples(backlog_df) == [(2, "b"), (3, "c")]

    warehouse = Warehouse(spark, folder)
    transcripts.store_transcripts(
        warehouse,
        transcripts.transcribe_with_model(
            backlog_df, lambda: {"b": "heard"}.__getitem__
        ),
    )
    stored = dict(collect_tuples(warehouse.read("activities"), "id", "call_transcript"))
    assert stored == {0: "", 1: "", 2: "heard", 3: None, 9: "kept"}


def test_text_jobs_populate_their_deal_patterns_columns(spark, make_folder):
    folder = make_folder(
        deals=[{"id": 1}, {"id": 2}],
        activities=[
            make_activity(
                1,
                1,
                subject="Я",
                description="Дорого и дорого 100 a1",
                call_transcript="ё рад",
            )
        ],
        phrase_rules=[
            make_phrase_rule("objection", "price", "дорого"),
            make_phrase_rule("objection", None, "рад"),
            make_phrase_rule("sentiment", "positive", "рад"),
            make_phrase_rule("stop_word", None, "И"),
        ],
    )
    for job in (
        queries.top_keywords,
        queries.tag_deal_phrases,
        queries.deal_sentiment_rollup,
    ):
        job(spark, folder, folder)
    columns = (
        "deal_id",
        "top_keywords",
        "detected_objections",
        "detected_pain_points",
        "sentiment_score",
    )
    assert collect_tuples(Warehouse(spark, folder).read("deal_patterns"), *columns) == [
        (1, ["дорого", "a1", "рад", "я", "ё"], ["price"], [], 1.0),
        (2, [], [], [], None),
    ]


def test_email_classification_breaks_ties_alphabetically(spark, make_folder):
    rules = [
        make_phrase_rule("email_class", label, phrase)
        for label, phrase in [("b", "x"), ("b", "y"), ("a", "z"), ("a", "Z")]
    ]
    emails = [
        make_activity(n, 1, type_id=4, subject=text)
        for n, text in enumerate(["x z", "x y z", None])
    ]
    classified_df = queries.classify_emails_by_phrase(
        spark, make_folder(activities=emails, phrase_rules=rules)
    )
    assert collect_tuples(classified_df) == [(0, "a", 1), (1, "b", 2), (2, "other", 0)]


def test_frequent_terms_stay_within_error_bound_on_sketch_overflow(
    spark, make_folder, sample_folder
):
    deals = read_rows(sample_folder, "deals")
    rules = read_rows(sample_folder, "phrase_rules")
    outcome_by_deal = {
        row["id"]: row["stage_semantic_id"]
        for row in deals
        if row["stage_semantic_id"] in ("S", "F")
    }
    rare_words_activity = make_activity(
        0, min(outcome_by_deal), description=" ".join(f"w{n}" for n in range(40_000))
    )
    activities = [
        *read_rows(sample_folder, "activities"),
        {**rare_words_activity, "call_transcript": None},
    ]
    stop_words = {
        row["phrase"].lower()
        for row in rules
        if row["kind"] == "stop_word" and row["phrase"]
    }
    counts = defaultdict(Counter)
    for row in activities:
        if row["owner_type_id"] == 2 and row["owner_id"] in outcome_by_deal:
            tokens = tokenize_texts(row["description"], row["call_transcript"])
            counts[outcome_by_deal[row["owner_id"]]].update(
                t for t in tokens if t not in stop_words and not t.isnumeric()
            )

    folder = make_folder(deals=deals, activities=activities, phrase_rules=rules)
    estimates = queries.approx_frequent_terms(spark, folder).collect()

    totals = {outcome: terms.total() for outcome, terms in counts.items()}
    expected = {
        (outcome, term)
        for outcome, terms in counts.items()
        for term in terms
        if terms[term] >= totals[outcome] / 200
    }
    assert expected and expected <= {(row.outcome, row.term) for row in estimates}
    for row in estimates:
        terms = counts[row.outcome]
        assert (
            row.total_tokens == terms.total()
            and terms[row.term] >= 0.004 * row.total_tokens
        )
        assert row.occurrences_estimate == pytest.approx(
            terms[row.term], abs=0.001 * row.total_tokens
        )


def test_discovery_finds_injected_complaint_and_skips_known_and_neutral_phrases(
    spark, make_folder
):
    deals = [{"id": n, "stage_semantic_id": "F" if n < 60 else "S"} for n in range(160)]
    activities = [
        make_activity(
            n, n, description="Обсудили сроки и доставка завтра. Уточнили адрес"
        )
        for n in range(160)
    ]
    activities += [
        make_activity(1000 + n, n, description="<p>Слишком дорого!</p>")
        for n in range(30)
    ]
    activities += [
        make_activity(
            2000 + n, 30 + n, call_transcript="Доставка опять и снова сорвана."
        )
        for n in range(30)
    ]
    rules = [
        make_phrase_rule("objection", "price", "слишком дорого"),
        make_phrase_rule("stop_word", None, "и"),
    ]
    folder = make_folder(deals=deals, activities=activities, phrase_rules=rules)
    (topic,) = queries.discover_objection_topics(spark, folder).collect()
    assert (topic.topic, topic.example) == (
        "опять снова сорвана",
        "Доставка опять и снова сорвана",
    )
    assert (topic.won_deals, topic.lost_deals) == (0, 30) and topic.loss_lift > 2


def test_topics_from_older_deals_correlate_with_losses_in_holdout(
    spark, large_sample_folder, make_folder
):
    tables = {
        name: read_rows(large_sample_folder, name)
        for name in ("deals", "activities", "phrase_rules")
    }
    closed_deals = [
        row
        for row in tables["deals"]
        if row["stage_semantic_id"] in ("S", "F") and row["date_create"]
    ]
    holdout_labels = {
        row["id"]: row["stage_semantic_id"] == "F"
        for row in closed_deals
        if row["date_create"].year >= 2025
    }
    tables["deals"] = [row for row in closed_deals if row["id"] not in holdout_labels]
    topics = (
        queries.discover_objection_topics(spark, make_folder(**tables), min_z=3.0)
        .filter("significant")
        .collect()
    )

    holdout_texts = [
        (
            set(tokenize_texts(row["description"], row["call_transcript"])),
            holdout_labels[row["owner_id"]],
        )
        for row in tables["activities"]
        if row["owner_type_id"] == 2
        and row["owner_id"] in holdout_labels
        and row["description"]
    ]
    assert len(topics) >= 5
    for topic in topics:
        matched_labels = [
            is_lost
            for tokens, is_lost in holdout_texts
            if tokens.issuperset(topic.words)
        ]
        assert fmean(matched_labels) > fmean(is_lost for _, is_lost in holdout_texts)


def test_discovery_finds_rare_long_complaint_and_counts_mentions_across_owners(
    spark, make_folder
):
    complaint = "паллеты приехали мокрые рваные грязные битые чужие поздно"
    deals = [
        {"id": n, "stage_semantic_id": "F" if n < 1000 else "S"} for n in range(3000)
    ]
    activities = [
        make_activity(n, n, description=complaint if n < 30 else "Уточнили адрес")
        for n in range(3000)
    ]
    activities += [
        make_activity(-1, 5, description=complaint, owner_type_id=3),
        make_activity(-2, 9999, description=complaint),
    ]
    (topic,) = queries.discover_objection_topics(
        spark, make_folder(deals=deals, activities=activities)
    ).collect()
    assert (topic.words, topic.topic) == (
        complaint.split(),
        " ".join(complaint.split()[:6]),
    )
    assert (topic.mentions, topic.deals_count, topic.lost_deals) == (32, 30, 30)


def test_refresh_scores_incrementally_and_updates_old_and_new_owners(
    spark, make_folder
):
    def make_api_record(activity_id: int, deal_id: int, description: str) -> dict:
        return {
            "ID": activity_id,
            "OWNER_TYPE_ID": 2,
            "OWNER_ID": deal_id,
            "TYPE_ID": 2,
            "DESCRIPTION": description,
        }

    stored_activities = [make_activity(n, 1, description="0.5") for n in (1, 2)]
    stored_activities.append(
        make_activity(3, 3, description="0", call_recording_url="-1")
    )
    folder = make_folder(
        deals=[{"id": n} for n in (1, 2, 3)],
        activities=stored_activities,
        api_pages=[
            make_page(
                1,
                "activities",
                [
                    make_api_record(1, 2, "0.5"),
                    make_api_record(2, 1, ""),
                    make_api_record(4, 2, "1"),
                    make_api_record(5, 9, "1"),
                ],
            )
        ],
    )
    refreshed_df = queries.refresh_changed_sentiment(
        spark,
        folder,
        folder,
        scorer=model_scorer(lambda: float),
        speech_model=lambda: str,
    )
    assert collect_tuples(refreshed_df) == [
        (1, "kept", 0.5, 2, 0.75),
        (2, "cleared", None, 1, None),
        (3, "changed", -1.0, 3, -1.0),
        (4, "new", 1.0, 2, 0.75),
        (5, "new", 1.0, None, None),
    ]
    rerun_df = queries.refresh_changed_sentiment(
        spark, folder, folder, scorer=model_scorer(lambda: lambda text: 0)
    )
    assert collect_tuples(rerun_df, "state", "sentiment") == [
        ("kept", score) for score in (-1.0, 0.5, 1.0, 1.0)
    ]
    patterns_df = Warehouse(spark, folder).read("deal_patterns")
    assert collect_tuples(patterns_df, "deal_id", "positive_ratio") == [
        (1, None),
        (2, 1.0),
        (3, 0.0),
    ]


def test_significant_and_weak_topics_do_not_affect_each_other(spark, make_folder):
    deals = [{"id": n, "stage_semantic_id": "FS"[n % 2]} for n in range(400)]
    neutral_text = " ".join(f"слово{n}" for n in range(100))
    weak_signal = [make_activity(n, n, description=neutral_text) for n in range(400)]
    weak_signal += [
        make_activity(1000 + n, n, description="упаковка")
        for n in [*range(0, 48, 2), *range(1, 13, 2)]
    ]
    strong_signal = [
        make_activity(2000 + n, n, description="доставка сорвана")
        for n in range(200, 300, 2)
    ]

    def collect_topics_by_name(activities: list[dict], **options) -> dict:
        folder = make_folder(deals=deals, activities=activities)
        return collect_by_key(
            queries.discover_objection_topics(spark, folder, **options), "topic"
        )

    all_topics = collect_topics_by_name(weak_signal + strong_signal)
    assert {name: topic.significant for name, topic in all_topics.items()} == {
        "упаковка": False,
        "доставка сорвана": True,
    }
    assert collect_topics_by_name(weak_signal + strong_signal, min_z=5.0) == {
        "доставка сорвана": all_topics["доставка сорвана"]
    }


def test_topics_from_small_sample_are_not_significant(spark, sample_folder):
    assert {
        topic.significant
        for topic in queries.discover_objection_topics(spark, sample_folder).collect()
    } == {False}
