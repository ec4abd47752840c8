"""Match text columns against the phrases in a rule table."""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dealwright.operators.evaluation import with_computed
from dealwright.operators.phrase_join import find_phrase_matches
from dealwright.operators.skew import skew_safe_join

# Maximum number of rules to inline as literals in a query plan.
MAX_INLINE_RULES = 2000

_TRIE_DEPTH = 4
_RULES_TYPE = "array<struct<kind:string,label:string,phrase:string>>"


def filter_rules_by_kind(rules_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the rules of the given kinds that have a non-null label."""
    return rules_df.filter(F.col("kind").isin(*kinds)).filter("label IS NOT NULL")


def rules_digest(rules_df: DataFrame) -> str:
    """Return a short fingerprint of the rules, ignoring row order and duplicates."""
    hashes_df = rules_df.select(
        F.xxhash64(F.to_json(F.struct("*"))).alias("hash")
    ).distinct()
    return str(hashes_df.agg(F.bit_xor("hash")).first()[0])


def get_stop_words(rules_df: DataFrame) -> DataFrame:
    """Return the lowercased stop words in a ``token`` column."""
    return rules_df.filter("kind = 'stop_word'").selectExpr("lower(phrase) AS token")


def remove_stop_words(
    df: DataFrame,
    rules_df: DataFrame,
    spread_by: Sequence[str],
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Drop rows whose ``token`` is a stop word, using a filter for short lists and a salted anti join for long ones."""
    stop_words_df = get_stop_words(rules_df).dropna()
    stop_words = [row.token for row in stop_words_df.take(max_inline_rules + 1)]
    if len(stop_words) <= max_inline_rules:
        return df.filter(~F.col("token").isin(stop_words))
    return skew_safe_join(
        df, stop_words_df.distinct(), ["token"], "left_anti", spread_by=spread_by
    )


def with_matches(
    df: DataFrame,
    text_columns: Sequence[str],
    rules_df: DataFrame,
    max_inline_rules: int = MAX_INLINE_RULES,
    key: Sequence[str] = ("id",),
) -> DataFrame:
    """Add ``matches``: the distinct rules ``(kind, label, phrase)`` whose phrase occurs in any of ``text_columns``.

    Phrases match as case-insensitive literal substrings; incomplete rules are ignored. Up to ``max_inline_rules``
    phrases are compiled into one trie-based regex, which needs no shuffle. Longer lists use
    :func:`find_phrase_matches` and join the results back on ``key``, so rows with different texts must not share a
    key. Both strategies scan each text once.
    """
    valid_rules_df = (
        rules_df.filter("phrase != ''")
        .selectExpr("kind", "label", "lower(phrase) AS phrase")
        .dropna()
    )
    collect_if_small_sql = (
        f"if(count(*) <= {max_inline_rules}, collect_list(struct(*)), NULL)"
    )
    if (
        inline_rules := valid_rules_df.limit(max_inline_rules + 1)
        .selectExpr(collect_if_small_sql)
        .first()[0]
    ) is not None:
        return _with_inline_matches(df, text_columns, inline_rules)
    matches_by_key = find_phrase_matches(df, key, text_columns, valid_rules_df).groupBy(
        F.struct(*key).alias("_key")
    )
    joined_df = df.join(
        matches_by_key.agg(F.collect_set("rule").alias("_rules")),
        F.struct(*key) == F.col("_key"),
        "left",
    )
    return joined_df.withColumn(
        "matches", F.coalesce("_rules", F.array().cast(_RULES_TYPE))
    ).drop("_key", "_rules")


def _with_inline_matches(
    df: DataFrame, text_columns: Sequence[str], rules: Sequence[Row]
) -> DataFrame:
    """Add ``matches`` using a single regex.

    The regex captures the longest phrase at each position. Any other phrase starting there is a prefix of that
    match and is resolved through a lookup map.
    """
    if not rules:
        return df.withColumn("matches", F.array().cast(_RULES_TYPE))
    rules_by_phrase = defaultdict(list)
    for rule in dict.fromkeys(rules):
        rules_by_phrase[rule.phrase].append(rule.asDict())
    prefix_rules = {
        phrase: [
            rule
            for end in range(1, len(phrase) + 1)
            for rule in rules_by_phrase.get(phrase[:end], ())
        ]
        for phrase in rules_by_phrase
    }
    rule_lookup = F.from_json(
        F.lit(json.dumps(prefix_rules, ensure_ascii=False)),
        f"map<string,{_RULES_TYPE}>",
    )
    first_characters = _escape_regex(
        "".join(sorted({phrase[0] for phrase in prefix_rules}))
    )
    pattern = F.lit(
        f"(?=[{first_characters}])(?=({_build_trie_pattern(sorted(prefix_rules), _TRIE_DEPTH)}))"
    )
    matched_phrases = F.concat(
        *[
            F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), pattern)
            for text in text_columns
        ]
    )
    matched_rules = F.flatten(
        F.transform(F.array_distinct("_found"), lambda phrase: rule_lookup[phrase])
    )
    return (
        with_computed(df, "_found", matched_phrases)
        .withColumn("matches", F.array_distinct(matched_rules))
        .drop("_found")
    )


def _build_trie_pattern(phrases: list[str], depth: int) -> str:
    """Build a longest-match regex from sorted ``phrases``, branching on their first ``depth`` characters."""
    if not depth or len(phrases) == 1:
        branches = map(_escape_regex, reversed(phrases))
    else:
        prefix_groups = groupby(phrases, key=lambda phrase: phrase[:1])
        branches = [
            _escape_regex(prefix)
            + _build_trie_pattern([phrase[1:] for phrase in group], depth - 1)
            for prefix, group in prefix_groups
        ][::-1]
    return f"(?:{'|'.join(branches)})"


def _escape_regex(text: str) -> str:
    return "".join(
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in text
    )
