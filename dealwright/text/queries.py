"""Text analytics jobs on a directory of tables. Jobs that persist results write to ``output`` or a temporary path."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealwright.codes import DEFAULT_AS_OF
from dealwright.metrics.patterns import (
    left_join_to_deals,
    filter_to_stored_deals,
    fill_null_arrays,
)
from dealwright.operators.enrichment import ModelLoader
from dealwright.operators.phrases import filter_rules_by_kind
from dealwright.sources.files import materialize
from dealwright.sources.warehouse import Warehouse, read_tables
from dealwright.text import keywords, sentiment, tagging, transcripts
from dealwright.text.refresh import load_and_rescore, load_new_activities
from dealwright.text.replies import DEFAULT_NUM_BATCHES
from dealwright.text.search import Search, search_by_stems, search_by_words
from dealwright.text.search_index import WORD, query_index, refresh_index
from dealwright.text.topics import discover_topics

# Default searches for what users typically look for: supply contracts and invoices.
SAVED_SEARCHES = (
    Search(1, "Договор поставки"),
    Search(2, "счёт на оплату"),
    Search(3, "постав ДОГОВОР", prefix=True),
)


def transcription_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recorded calls that still need a transcript from the speech service."""
    return transcripts.get_untranscribed_calls(
        *read_tables(spark, folder, "activities")
    )


def transcribe_calls(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    speech_model: ModelLoader | None = None,
    speech_name: str = "",
) -> DataFrame:
    """Store call transcripts from the speech service or a model, and return the outcome of each pending call.

    If ``speech_name`` is set, model responses are cached under that name as they arrive.
    """
    return transcripts.transcribe_backlog(
        Warehouse.for_query(spark, folder, output, as_of), speech_model, speech_name
    )


def activity_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text to score for each activity, as input for an external scorer."""
    texts = sentiment.activity_texts(*read_tables(spark, folder, "activities"))
    return texts.select("id", "deal_id", "text_source", "text")


def score_activity_sentiment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    scorer: sentiment.Scorer | None = None,
    only_unscored: bool = False,
    model: str = "",
    portions: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score every activity text, by default with the phrase rules, and store the scores in ``activities``.

    If ``model`` is set, responses are cached under that name in up to ``portions`` batches as they arrive, and cached
    scores are not requested again.
    """
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    sentiment.store_scores(
        warehouse, _resolve_scorer(warehouse, scorer, model, portions), only_unscored
    )
    return sentiment.activity_texts(warehouse.read("activities")).select(
        "id", "deal_id", "text_source", "sentiment"
    )


def refresh_changed_sentiment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    scorer: sentiment.Scorer | None = None,
    speech_model: ModelLoader | None = None,
    model: str = "",
    speech_name: str = "",
) -> DataFrame:
    """Load and transcribe new communications, score only changed texts, and update their deals' sentiment."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    return load_and_rescore(
        warehouse, _resolve_scorer(warehouse, scorer, model), speech_model, speech_name
    )


def deal_sentiment_rollup(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each deal's mean sentiment and positive ratio, and upsert them into ``deal_patterns``."""
    deals, activities, rules = read_tables(
        spark, folder, "deals", "activities", "phrase_rules"
    )
    scores = sentiment.deal_sentiment(activities, sentiment.phrase_scorer(rules))
    rollup = materialize(left_join_to_deals(scores, deals).fillna(0, ["scored_count"]))
    Warehouse.for_query(spark, folder, output, as_of).upsert(
        "deal_patterns", rollup.drop("scored_count")
    )
    return rollup


def manager_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sentiment of each manager's communications."""
    activities, rules = read_tables(spark, folder, "activities", "phrase_rules")
    return sentiment.manager_trend(activities, sentiment.phrase_scorer(rules))


def top_keywords(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each deal's ten most frequent words, and upsert them into ``deal_patterns`` as an array."""
    deals, activities, rules = read_tables(
        spark, folder, "deals", "activities", "phrase_rules"
    )
    ranked = materialize(
        filter_to_stored_deals(keywords.ranked_keywords(activities, rules), deals)
    )
    deal_keywords = fill_null_arrays(
        left_join_to_deals(keywords.keyword_lists(ranked), deals)
    )
    Warehouse.for_query(spark, folder, output, as_of).upsert(
        "deal_patterns", deal_keywords
    )
    return ranked


def approx_frequent_terms(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent terms in the communications of won deals and of lost deals."""
    return keywords.frequent_terms(
        *read_tables(spark, folder, "deals", "activities", "phrase_rules"), min_share
    )


def tag_deal_phrases(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each deal's objections and pain points, and upsert them into ``deal_patterns``."""
    deals, activities, rules = read_tables(
        spark, folder, "deals", "activities", "phrase_rules"
    )
    tags = fill_null_arrays(
        left_join_to_deals(tagging.deal_tags(activities, rules), deals)
    )
    return (
        Warehouse.for_query(spark, folder, output, as_of)
        .upsert("deal_patterns", tags)
        .select(*tags.columns)
    )


def objection_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer objections by frequency, with the outcomes of the associated deals."""
    return tagging.objection_outcomes(
        *read_tables(spark, folder, "deals", "activities", "phrase_rules")
    )


def classify_emails_by_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each email using the phrase rules."""
    return tagging.classify_emails(
        *read_tables(spark, folder, "activities", "phrase_rules")
    )


def search_activities(
    spark: SparkSession, folder: str, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Find activities whose subject and description match every term of a search, exactly or by prefix."""
    return search_by_words(
        *read_tables(spark, folder, "activities", "phrase_rules"), searches
    )


def search_activities_stemmed(
    spark: SparkSession, folder: str, search: str = "договоры поставки"
) -> DataFrame:
    """Find activities that contain every term of a Russian search in any inflected form."""
    return search_by_stems(*read_tables(spark, folder, "activities"), search)


def maintain_search_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Index the stored activities, load activities from new pages, index the changes, and return the index."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    refresh_index(warehouse)
    load_new_activities(warehouse)
    refresh_index(warehouse)
    return warehouse.read("search_index")


def search_indexed_activities(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    searches: str = "",
) -> DataFrame:
    """Refresh the search index and run a batch of searches against it.

    ``searches`` is the path of a Parquet table ``(search_id, text, mode)``. By default, each objection and pain point
    phrase is used as a word search, so its words match even when they are not adjacent or in order.
    """
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    rules = warehouse.require("phrase_rules")
    defaults = filter_rules_by_kind(rules, *tagging.TAG_COLUMNS).selectExpr(
        "lower(phrase) AS search_id", "phrase AS text", f"'{WORD}' AS mode"
    )
    refresh_index(warehouse)
    return query_index(
        warehouse.read("search_index"),
        spark.read.parquet(searches) if searches else defaults,
        rules,
    )


def discover_objection_topics(
    spark: SparkSession, folder: str, min_deals: int = 20, min_z: float = 2.0
) -> DataFrame:
    """Find recurring phrases that correlate with lost deals and are not yet covered by the phrase rules."""
    return discover_topics(
        *read_tables(spark, folder, "deals", "activities", "phrase_rules"),
        min_deals,
        min_z,
    )


def _resolve_scorer(
    warehouse: Warehouse,
    scorer: sentiment.Scorer | None,
    model: str,
    portions: int = DEFAULT_NUM_BATCHES,
) -> sentiment.Scorer:
    scorer = scorer or sentiment.phrase_scorer(warehouse.require("phrase_rules"))
    return (
        sentiment.cached_scorer(warehouse, model, scorer, portions) if model else scorer
    )
