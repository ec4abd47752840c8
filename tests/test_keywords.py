"""Tests that keyword counting bounds task size and stays exact regardless of how deals are partitioned."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dealwright.metrics.patterns import deal_activities
from dealwright.sources.warehouse import read_tables
from dealwright.text import keywords
from tests.support import (
    make_activity,
    get_executed_plan,
    make_phrase_rule,
    tokenize_texts,
    collect_tuples,
)


def in_one_scan(activities, rules):
    return keywords.rank_tokens(deal_activities(activities), rules)


@pytest.mark.parametrize("rank", [keywords.ranked_keywords, in_one_scan])
def test_partition_count_scales_with_text_size(spark, make_folder, monkeypatch, rank):
    monkeypatch.setattr(keywords, "TEXT_BYTES_PER_TASK", 1000)
    for size in (10, 30):
        folder = make_folder(
            activities=[
                make_activity(n, n, description="word " * 200) for n in range(size)
            ]
        )
        plan = get_executed_plan(
            rank(*read_tables(spark, folder, "activities", "phrase_rules"))
        )
        assert re.findall(
            r"hashpartitioning\(deal_id.*, (\d+)\), REPARTITION_BY_NUM", plan
        ) == [str(size)]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("rank", [keywords.ranked_keywords, in_one_scan])
def test_keywords_match_reference_counts_on_skewed_data(spark, make_folder, rank):
    # Synthetic tokens. Deal 1 is the hot key: each of its splits has far more distinct tokens than the top-N limit.
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(150)]
    rows = [
        make_activity(
            n, max(n % 20 - 10, 1), description=" ".join(rng.choices(vocabulary, k=9))
        )
        for n in range(300)
    ]
    counts_by_deal = defaultdict(Counter)
    for row in rows:
        counts_by_deal[row["owner_id"]].update(
            token for token in tokenize_texts(row["description"]) if token != "w7"
        )
    expected = [
        (deal_id, token, occurrences, position)
        for deal_id, token_counts in counts_by_deal.items()
        for position, (token, occurrences) in enumerate(
            sorted(token_counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10], 1
        )
    ]
    folder = make_folder(
        activities=rows, phrase_rules=[make_phrase_rule("stop_word", None, "W7")]
    )
    assert collect_tuples(
        rank(*read_tables(spark, folder, "activities", "phrase_rules"))
    ) == sorted(expected)
