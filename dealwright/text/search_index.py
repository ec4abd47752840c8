"""An incrementally maintained inverted index for batch full-text search over activities.

``search_index`` has a *posting* ``(token, activity_id, stem, hits)`` for each distinct token in an activity's subject
and description, excluding stop words. Files are sorted by token, so a small batch of searches reads only a few pages.
A large index is range-partitioned by activity id, so an update reads only the changed partitions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.stemming import fold_yo, russian_stem
from dealwright.functions.tokens import words
from dealwright.operators.evaluation import with_computed
from dealwright.operators.phrases import rules_digest, get_stop_words, remove_stop_words
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.sources.warehouse import Warehouse

# Match modes: a search term equals the token, is a prefix of it, or shares its stem.
WORD, PREFIX, STEM = "word", "prefix", "stem"

# Maximum number of distinct terms to push down as a filter on the index scan.
MAX_PUSHED_TERMS = 64

_INDEX_DERIVATION = Derivation(
    "search_index", "search_index", {"activities": ("subject", "description")}
)


def refresh_index(warehouse: Warehouse) -> DataFrame:
    """Update the index with changes written by any job, and return each reindexed ``activity_id``.

    An activity is reindexed if it is new, deleted, or its text hash differs from the one in ``indexed_texts``. The
    index is fully rebuilt on the first run and whenever the stop words change.
    """
    rules = warehouse.require("phrase_rules")
    with catching_up(
        warehouse, _INDEX_DERIVATION, rules_digest(get_stop_words(rules))
    ) as changes:
        if changes is None:
            texts = _texts_with_hash(_INDEX_DERIVATION.read(warehouse, "activities"))
            warehouse.replace(
                "search_index",
                build_postings(texts, rules).sortWithinPartitions(
                    "token", "activity_id"
                ),
            )
            warehouse.replace("indexed_texts", texts.drop("text"))
            return texts.select("activity_id")
        if not changes:
            return warehouse.read("indexed_texts").select("activity_id").limit(0)
        changed_texts = materialize(
            _find_changed_texts(
                warehouse, materialize(changes["activities"].select("id").distinct())
            )
        )
        if not changed_texts.isEmpty():
            _reindex(warehouse, changed_texts, rules)
        return changed_texts.select("activity_id")


def build_postings(texts: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Build postings from ``(activity_id, text)`` rows, stemming each distinct token once."""
    tokens = _tokenize(
        repartition_small_input(texts, "activity_id"), "activity_id", phrase_rules
    )
    token_counts = materialize(
        tokens.groupBy("activity_id", "token").agg(F.count("*").alias("hits"))
    )
    stems = materialize(
        token_counts.select("token").distinct().withColumn("stem", _stem("token"))
    )
    return skew_safe_join(
        token_counts, stems, ["token"], "inner", spread_by=["activity_id"]
    )


def query_index(
    index: DataFrame, searches: DataFrame, phrase_rules: DataFrame
) -> DataFrame:
    """Return ``(search_id, activity_id, hits)`` for each activity that matches all terms of a search.

    ``searches`` has columns ``(search_id, text, mode)``, and rows with the same id form one search. ``hits`` counts
    the activity's tokens that match any term. Stop words are removed in every mode. A search with only stop words or
    an unknown mode returns no matches. Candidates come from each search's rarest term, which avoids join fan-out when
    many searches share a common word.
    """
    terms = materialize(_extract_search_terms(searches, phrase_rules))
    index = index.filter(_candidate_token_filter(terms))
    term_matches = materialize(
        _match_terms_to_tokens(terms, index.groupBy("token", "stem").count())
    )
    tokens = materialize(term_matches.select("token").distinct())
    postings = materialize(
        skew_safe_join(
            index.drop("stem"), tokens, ["token"], "inner", spread_by=["activity_id"]
        )
    )

    rarest_term_tokens = term_matches.filter("is_rarest").select("search_id", "token")
    candidates = skew_safe_join(
        postings, rarest_term_tokens, ["token"], "inner", spread_by=["activity_id"]
    )
    candidate_postings = (
        candidates.select("search_id", "activity_id")
        .distinct()
        .join(postings, "activity_id")
    )
    return (
        skew_safe_join(
            candidate_postings,
            term_matches,
            ["search_id", "token"],
            "inner",
            spread_by=["activity_id"],
        )
        .groupBy("search_id", "activity_id", "needed")
        .agg(
            F.expr("count(DISTINCT term_no) AS found"),
            F.expr("sum(if(is_first_use, hits, 0)) AS hits"),
        )
        .filter("found = needed")
        .select("search_id", "activity_id", "hits")
    )


def _texts_with_hash(activities: DataFrame) -> DataFrame:
    texts = activities.selectExpr(
        "id AS activity_id", "concat_ws(' ', subject, description) AS text"
    )
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _tokenize(df: DataFrame, key: str, phrase_rules: DataFrame) -> DataFrame:
    exploded = df.withColumn("word", F.explode(words("text")))
    return remove_stop_words(
        with_computed(exploded, "token", F.lower("word")), phrase_rules, [key]
    )


def _stem(token_col: str) -> Column:
    return russian_stem(fold_yo(token_col))


def _find_changed_texts(warehouse: Warehouse, changed_ids: DataFrame) -> DataFrame:
    """Return the texts for ``changed_ids`` that differ from the indexed version. Deleted activities have null text."""
    indexed = warehouse.lookup("indexed_texts", changed_ids.toDF("activity_id")).toDF(
        "activity_id", "indexed_hash"
    )
    joined = _texts_with_hash(warehouse.lookup("activities", changed_ids)).join(
        indexed, "activity_id", "full"
    )
    return joined.filter("(text_hash = indexed_hash) IS NOT TRUE").drop("indexed_hash")


def _reindex(
    warehouse: Warehouse, changed_texts: DataFrame, phrase_rules: DataFrame
) -> None:
    """Write only the changed postings. Hashes are invalidated first so an interrupted run leaves no stale hashes."""
    ids = changed_texts.select("activity_id")
    old_postings = warehouse.lookup("search_index", ids).selectExpr(
        "token", "activity_id", "hits AS old_hits"
    )
    joined = build_postings(changed_texts, phrase_rules).join(
        old_postings, ["token", "activity_id"], "full"
    )
    warehouse.put("indexed_texts", ids)
    warehouse.put(
        "search_index",
        joined.filter("NOT hits <=> old_hits").drop("old_hits"),
        delete_if="hits IS NULL",
    )
    warehouse.put(
        "indexed_texts", changed_texts.drop("text"), delete_if="text_hash IS NULL"
    )


def _extract_search_terms(searches: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Extract and number the distinct terms of each search, with the search's term count in ``needed``."""
    term = (
        F.when(F.col("mode") == STEM, _stem("token"))
        .otherwise(F.col("token"))
        .alias("term")
    )
    tokens = _tokenize(
        searches.select("search_id", "text", "mode"), "search_id", phrase_rules
    )
    return (
        tokens.select("search_id", "mode", term)
        .distinct()
        .withColumn(
            "term_no",
            F.expr("row_number() OVER (PARTITION BY search_id ORDER BY mode, term)"),
        )
        .withColumn("needed", F.expr("count(*) OVER (PARTITION BY search_id)"))
    )


def _candidate_token_filter(terms: DataFrame) -> Column:
    distinct_terms = terms.select("mode", "term").distinct().take(MAX_PUSHED_TERMS + 1)
    if len(distinct_terms) > MAX_PUSHED_TERMS:
        return F.lit(True)
    predicates = (
        F.col("stem" if mode == STEM else "token").startswith(term)
        for mode, term in distinct_terms
    )
    return reduce(or_, predicates, F.lit(False))


def _match_terms_to_tokens(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per matching term and token. If a token matches several terms, only the first counts its hits."""
    token_forms_expr = f"""inline(concat(
        array(struct('{WORD}' AS mode, token AS term), struct('{STEM}' AS mode, stem AS term)),
        transform(
            sequence(1, least(length(token), longest)), n -> struct('{PREFIX}' AS mode, left(token, n) AS term)
        )
    ))"""
    max_term_length = terms.agg(F.coalesce(F.max(F.length("term")), F.lit(1))).scalar()
    return (
        vocabulary.withColumn("longest", max_term_length)
        .selectExpr("token", "count", token_forms_expr)
        .join(terms, ["mode", "term"])
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY search_id, term_no) AS postings"
        )
        .selectExpr(
            "search_id",
            "token",
            "term_no",
            "needed",
            "term_no = min(struct(postings, term_no)) OVER (PARTITION BY search_id).term_no AS is_rarest",
            "term_no = min(term_no) OVER (PARTITION BY search_id, token) AS is_first_use",
        )
    )
