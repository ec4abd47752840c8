"""Tests comparing the search index with tokenizing and scanning every text. Edits and crashes are simulated."""

import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest

from dealwright import Warehouse
from dealwright.sources import layout
from dealwright.text import queries
from dealwright.text.search_index import PREFIX, STEM, WORD, query_index, refresh_index
from tests.support import (
    CrashingWarehouse,
    make_activity,
    read_rows,
    make_phrase_rule,
    spoiled,
    tokenize_texts,
    collect_tuples,
    write_rows,
)
from tests.test_text import reference_stem

SEARCHES_SCHEMA = "search_id int, text string, mode string"


@cache
def stem(token: str) -> str:
    return reference_stem(token.replace("ё", "е"))


def read_stop_words(warehouse: Warehouse) -> set[str]:
    rules = warehouse.read("phrase_rules").collect()
    return {
        row.phrase.lower() for row in rules if row.kind == "stop_word" and row.phrase
    }


def token_counts(warehouse: Warehouse) -> dict[int, Counter]:
    stop_words = read_stop_words(warehouse)
    texts = collect_tuples(warehouse.read("activities"), "id", "subject", "description")
    return {
        activity_id: Counter(
            token for token in tokenize_texts(*fields) if token not in stop_words
        )
        for activity_id, *fields in texts
    }


def assert_equals_fresh_index(warehouse: Warehouse) -> None:
    counts = token_counts(warehouse)
    expected = [
        (token, activity_id, stem(token), hits)
        for activity_id in counts
        for token, hits in counts[activity_id].items()
    ]
    assert collect_tuples(warehouse.read("search_index")) == sorted(expected)


def collect_search_results(warehouse: Warehouse, searches: list[tuple]) -> list[tuple]:
    searches_df = warehouse.spark.createDataFrame(searches, SEARCHES_SCHEMA)
    return collect_tuples(
        query_index(
            warehouse.read("search_index"), searches_df, warehouse.read("phrase_rules")
        )
    )


@pytest.fixture
def warehouse(spark, make_folder) -> Warehouse:
    texts = {
        1: "Счёт на оплату, счёт",
        2: "договор поставки",
        3: "на",
        4: None,
        5: "остаётся",
    }
    activities = [
        make_activity(activity_id, 1, description=text)
        for activity_id, text in texts.items()
    ]
    return Warehouse(
        spark,
        make_folder(
            activities=activities,
            phrase_rules=[make_phrase_rule("stop_word", None, "НА")],
        ),
    )


def test_index_maintained_during_sample_load_matches_full_scan_search(
    spark, sample_folder, make_folder
):
    tables = {
        name: read_rows(sample_folder, name)
        for name in ("activities", "api_pages", "phrase_rules")
    }
    folder = make_folder(**tables)
    warehouse = Warehouse(spark, folder)
    assert queries.maintain_search_index(spark, folder, folder).columns == [
        "token",
        "activity_id",
        "stem",
        "hits",
    ]
    assert_equals_fresh_index(warehouse)
    searches = [
        (search.search_id, search.text, PREFIX if search.prefix else WORD)
        for search in queries.SAVED_SEARCHES
    ]
    stemmed_results = [
        (4, *row)
        for row in collect_tuples(queries.search_activities_stemmed(spark, folder))
    ]
    expected = (
        collect_tuples(queries.search_activities(spark, folder)) + stemmed_results
    )
    assert (
        collect_search_results(warehouse, [*searches, (4, "договоры поставки", STEM)])
        == expected
        != []
    )


def test_10k_searches_match_brute_force_without_reading_activities(
    spark, sample_folder, make_folder
):
    activities = read_rows(sample_folder, "activities")[:600]
    folder = make_folder(
        activities=activities, phrase_rules=read_rows(sample_folder, "phrase_rules")
    )
    warehouse = Warehouse(spark, folder)
    rng = random.Random(1)
    refresh_index(warehouse)
    counts = token_counts(warehouse)
    stop_words = read_stop_words(warehouse)
    reference_index = defaultdict(lambda: defaultdict(set))
    for activity_id, frequencies in counts.items():
        for token in frequencies:
            for index_key in [
                (WORD, token),
                (STEM, stem(token)),
                *((PREFIX, token[:n]) for n in range(1, 7)),
            ]:
                reference_index[index_key][activity_id].add(token)

    searches = []
    expected = []
    token_lists = [list(frequencies) for frequencies in counts.values() if frequencies]
    for search_id in range(10_000):
        mode, tokens = (WORD, PREFIX, STEM)[search_id % 3], rng.choices(
            rng.choice(token_lists), k=3
        )
        tokens += rng.choice(token_lists)[: search_id % 2]
        tokens = (
            [token[: rng.randint(1, 6)] for token in tokens]
            if mode == PREFIX
            else tokens
        )
        searches.append((search_id, ", ".join(tokens), mode))
        term_postings = [
            reference_index[mode, stem(token) if mode == STEM else token]
            for token in tokens
            if token not in stop_words
        ]
        for activity_id in (
            sorted(set.intersection(*map(set, term_postings))) if term_postings else ()
        ):
            matched_tokens = set().union(
                *(postings[activity_id] for postings in term_postings)
            )
            expected.append(
                (
                    search_id,
                    activity_id,
                    sum(counts[activity_id][token] for token in matched_tokens),
                )
            )
    with spoiled([Path(folder) / "activities.parquet"]):
        assert (
            collect_search_results(warehouse, searches) == expected
            and len(expected) > 10_000
        )


@pytest.mark.usefixtures("no_broadcast")
def test_query_index_handles_edge_case_searches(warehouse, written_plans):
    refresh_index(warehouse)
    searches = [
        (1, "сч СЧЁ на о", PREFIX),
        (2, "счета", STEM),
        (3, "договор", WORD),
        (3, "поставка", STEM),
    ]
    searches += [
        (4, "на", WORD),
        (5, None, WORD),
        (6, "счёт", "fuzzy"),
        (7, "счёт договор", WORD),
        (8, "счёт", None),
    ]
    assert collect_search_results(warehouse, searches * 2) == [
        (1, 1, 3),
        (2, 1, 2),
        (3, 2, 2),
    ]
    assert any(
        "PushedFilters: [Or(" in plan and "StartsWith(token" in plan
        for plan in written_plans
    )
    assert collect_search_results(warehouse, []) == []


def test_range_partitioned_index_refreshes_only_inserted_deleted_and_updated_texts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_RANGED_BYTES", 1)
    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 300)
    assert refresh_index(warehouse).count() == 5
    updates_sql = "VALUES (1, 'счёт оплачен'), (3, 'теперь слова'), (5, 'остаётся'), (6, 'новый') AS t(id, description)"
    warehouse.upsert("activities", spark.sql(updates_sql))
    warehouse.delete("activities", spark.sql("SELECT 2 AS id"))
    warehouse.update(
        "activities", spark.sql("SELECT 4 AS id, 'не в индексе' AS call_transcript")
    )
    assert collect_tuples(refresh_index(warehouse)) == [(1,), (2,), (3,), (6,)]
    assert_equals_fresh_index(warehouse)
    assert refresh_index(warehouse).isEmpty()
    assert all(
        "id_range=" in file for file in warehouse.read("search_index").inputFiles()
    )


def test_no_stale_rows_when_text_is_reverted_after_crash_or_stop_words_change(
    spark, warehouse
):
    refresh_index(warehouse)
    warehouse.update("activities", spark.sql("SELECT 2 AS id, 'другое' AS description"))
    crashing_warehouse = CrashingWarehouse(spark, warehouse.folder)
    crashing_warehouse.table = "search_index"
    with pytest.raises(KeyboardInterrupt):
        refresh_index(crashing_warehouse)
    warehouse.update(
        "activities", spark.sql("SELECT 2 AS id, 'договор поставки' AS description")
    )
    refresh_index(warehouse)
    assert_equals_fresh_index(warehouse)

    rules_path = Path(warehouse.folder.removeprefix("file:")) / "phrase_rules.parquet"
    write_rows(
        rules_path, "phrase_rules", [make_phrase_rule("stop_word", None, "счёт")]
    )
    refresh_index(warehouse)
    assert_equals_fresh_index(warehouse)
