"""Full-text search over activity subjects and descriptions in a single scan without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.stemming import fold_yo, russian_stem
from dealwright.functions.tokens import tokenize
from dealwright.operators.evaluation import with_computed
from dealwright.operators.phrases import get_stop_words
from dealwright.operators.skew import repartition_small_input


@dataclass(frozen=True)
class Search:
    """A search query whose terms must all match, in any order. ``prefix`` enables prefix matching."""

    search_id: int
    text: str
    prefix: bool = False


def search_by_words(
    activities: DataFrame, phrase_rules: DataFrame, searches: Sequence[Search]
) -> DataFrame:
    """Return ``(search_id, activity_id, hits)`` per match, where ``hits`` counts the tokens that match a term.

    Stop words are removed from both texts and searches. A search with only stop words returns no matches.
    """
    term_matches = "if(search.prefix, startswith(token, term), token = term)"
    # Prefilter by substring so that only texts containing every term are tokenized.
    candidate_searches = "filter(searches, search -> forall(search.terms, term -> contains(lowered, term)))"
    hits_expr = f"""filter(tokens, token ->
        exists(search.terms, term -> {term_matches}) AND NOT array_contains(search.ignored, token))"""
    return (
        _searchable_texts(activities)
        .transform(with_computed, "lowered", F.lower("text"))
        .withColumn("searches", _build_searches_array(phrase_rules, searches))
        .selectExpr("activity_id", "text", f"explode({candidate_searches}) AS search")
        .withColumn("tokens", tokenize("text"))
        .transform(with_computed, "hits", F.expr(hits_expr))
        .filter(f"forall(search.terms, term -> exists(hits, token -> {term_matches}))")
        .selectExpr("search.search_id", "activity_id", "bigint(size(hits)) AS hits")
    )


def search_by_stems(activities: DataFrame, query: str) -> DataFrame:
    """Return ``(activity_id, hits)`` for texts that contain every term of a Russian query in any inflected form."""
    query_stems = F.array_distinct(
        F.transform(tokenize(F.lit(query)), lambda token: russian_stem(fold_yo(token)))
    )
    stems_subquery = (
        activities.sparkSession.range(1, numPartitions=1).select(query_stems).scalar()
    )
    # A stem is a prefix of its token, so texts and tokens can be prefiltered before stemming.
    candidate_tokens = F.expr(
        "filter(tokens, token -> exists(stems, stem -> startswith(token, stem)))"
    )
    return (
        _searchable_texts(activities)
        .transform(with_computed, "lowered", fold_yo(F.lower("text")))
        .withColumn("stems", stems_subquery)
        .filter("size(stems) > 0 AND forall(stems, stem -> contains(lowered, stem))")
        .withColumn("tokens", F.transform(tokenize("text"), fold_yo))
        .transform(with_computed, "found", F.transform(candidate_tokens, russian_stem))
        .filter("size(array_except(stems, found)) = 0")
        .selectExpr(
            "activity_id",
            "bigint(size(filter(found, stem -> array_contains(stems, stem)))) AS hits",
        )
    )


def _searchable_texts(activities: DataFrame) -> DataFrame:
    text_expr = "concat_ws(' ', subject, description) AS text"
    return repartition_small_input(activities, "id").selectExpr(
        "id AS activity_id", text_expr
    )


def _build_searches_array(
    phrase_rules: DataFrame, searches: Sequence[Search]
) -> Column:
    """Build an array column of searches, each with its ``terms`` and the stop words those terms could match."""
    searches_array = F.array(
        *[
            F.struct(
                F.lit(search.search_id).alias("search_id"),
                F.lit(search.prefix).alias("prefix"),
                tokenize(F.lit(search.text)).alias("words"),
            )
            for search in searches
        ]
    )
    # The stop word list can be long, but only entries that start with a search term can affect the result.
    relevant_stop_words = (
        get_stop_words(phrase_rules)
        .withColumn("searches", searches_array)
        .filter("exists(flatten(searches.words), word -> startswith(token, word))")
        .agg(F.expr("collect_set(token) AS ignored"))
    )
    searches_expr = """filter(transform(searches, search -> named_struct(
        'search_id', search.search_id, 'prefix', search.prefix,
        'terms', array_except(search.words, ignored), 'ignored', ignored
    )), search -> size(search.terms) > 0)"""
    return (
        relevant_stop_words.withColumn("searches", searches_array)
        .selectExpr(searches_expr)
        .scalar()
    )
