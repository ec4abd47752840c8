"""Tests for tagging with a phrase list too large for a single regex. All words are synthetic."""

import random
import re

import pytest

from dealwright.operators import phrase_join
from dealwright.operators.phrases import MAX_INLINE_RULES, with_matches
from dealwright.sources.warehouse import read_tables
from dealwright.sql_checks import get_reference_sql
from dealwright.text import queries
from dealwright.text.tagging import deal_tags
from tests.support import (
    make_activity,
    assert_matches_sql,
    get_executed_plan,
    read_rows,
    make_phrase_rule,
    collect_tuples,
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("абвгдеиклмнопрстуabc", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def test_100k_rules_match_brute_force_in_single_scan(
    spark, make_folder, written_plans, monkeypatch
):
    rng = random.Random(1)
    vocabulary = random_words(rng, 20_000)
    phrases = [
        " ".join(rng.choices(vocabulary, k=rng.randint(2, 3))) for _ in range(70_000)
    ]
    phrases += [f"слишком дорого {word}" for word in random_words(rng, 30_000)]
    term_lists = (
        rng.choices(vocabulary, k=30) + rng.choices(phrases, k=n % 3)
        for n in range(300)
    )
    texts = [
        " ".join(rng.sample(terms, len(terms)) + ["слишком дорого"])
        for terms in term_lists
    ]
    folder = make_folder(
        activities=[
            make_activity(n, n, description=text.upper())
            for n, text in enumerate(texts)
        ],
        phrase_rules=[
            make_phrase_rule("objection", phrase, phrase) for phrase in phrases
        ],
    )
    materialized_dfs = []
    collected_rows = []
    dataframe_cls = type(spark.range(1))
    original_materialize = phrase_join.materialize
    original_collect = dataframe_cls.collect
    with monkeypatch.context() as patches:
        patches.setattr(
            phrase_join,
            "materialize",
            lambda df: materialized_dfs.append(original_materialize(df))
            or materialized_dfs[-1],
        )
        patches.setattr(
            dataframe_cls,
            "collect",
            lambda df: collected_rows.append(original_collect(df))
            or collected_rows[-1],
        )
        tags_df = deal_tags(*read_tables(spark, folder, "activities", "phrase_rules"))

    phrase_set = set(phrases)
    phrase_lengths = set(map(len, phrases))
    matches_per_text = (
        {text[start : start + n] for start in range(len(text)) for n in phrase_lengths}
        & phrase_set
        for text in texts
    )
    expected = [
        (n, sorted(matches)) for n, matches in enumerate(matches_per_text) if matches
    ]
    assert collect_tuples(tags_df, "deal_id", "detected_objections") == expected
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*description#",
                "".join([*written_plans, get_executed_plan(tags_df)]),
            )
        )
        == 1
    )
    assert len(repr(collected_rows)) < 1000
    assert materialized_dfs[-1].count() < sum(map(len, texts)) / 25


@pytest.mark.usefixtures("no_broadcast")
def test_finds_all_matches_with_skewed_phrases_long_texts_and_null_keys(spark):
    texts = [(n, f"{n} Дорого") for n in range(200)] + [
        (None, "я" * 300_000 + "!"),
        (-1, "дорог"),
        (-2, None),
    ]
    rules_df = spark.sql(
        "SELECT 'k' AS kind, 'l' AS label, explode(array('дорого', 'яяяяяяяяяяя!', '7 д')) AS phrase"
    )
    matched_rows = with_matches(
        spark.createDataFrame(texts, "id int, text string"), ["text"], rules_df, 0
    ).collect()
    assert len(matched_rows) == len(texts)
    for row in matched_rows:
        expected = [
            phrase
            for phrase in ("7 д", "дорого", "яяяяяяяяяяя!")
            if phrase in (row.text or "").lower()
        ]
        assert sorted(match.phrase for match in row.matches) == expected


@pytest.mark.parametrize(
    "query", [queries.deal_sentiment_rollup, queries.classify_emails_by_phrase]
)
def test_queries_match_reference_sql_above_inline_rule_limit(
    spark, make_folder, sample_folder, query
):
    tables = {
        name: read_rows(sample_folder, name)
        for name in ("deals", "activities", "phrase_rules")
    }
    for kind in ("sentiment", "email_class"):
        tables["phrase_rules"] += [
            make_phrase_rule(kind, "positive", f"unused {n}")
            for n in range(MAX_INLINE_RULES)
        ]
    assert_matches_sql(
        query(spark, make_folder(**tables)), get_reference_sql(query), sample_folder
    )
