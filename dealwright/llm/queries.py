"""Queries that run each corpus operator with its production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm import (
    decontamination,
    language,
    licenses,
    ngram_model,
    quality,
    sharding,
    simhash,
    warc,
    wrappers,
)
from dealwright.llm.divergence import audit_sources
from dealwright.llm.expressions import in_fold
from dealwright.llm.license_templates import BASE_PHRASES
from dealwright.llm.packing import SEQUENCE_LENGTH, pack_pieces
from dealwright.llm.personal_data import find_personal_data
from dealwright.llm.recognisers import BASE_RECOGNISERS
from dealwright.llm.tasks import utf8
from dealwright.llm.tokenization import tokenize_into_chunks
from dealwright.sources.files import scratch_path

N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = wrappers.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives, and read each record back through the index."""
    scratch_dir = scratch_path(spark, "warc")
    archives = warc.normalise_archives(
        warc.write_archives(read_table(spark, sf_dir, "pages"), scratch_dir),
        scratch_dir,
    )
    records = warc.read_records(warc.read_index(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base phrase positions and labels, most specific other labels, and highest match score."""

    def format_labels(notices_column: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(f"{notices_column}.label")), ","
        )

    scanned = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    reported_notices = F.concat(
        base_notices, licenses.keep_most_specific(F.col("notices"))
    )
    return scanned.withColumns(
        {"base": base_notices, "reported": reported_notices}
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("reported").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using filters trained with one of four folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics and its results against the base rules and adaptive thresholds."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def kd_tree_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    sharded = sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), N_SHARDS, carry=F.crc32(utf8("text"))
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "carried AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained with one of seven folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    model = ngram_model.train_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    scored = ngram_model.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and most similar item."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    return compute_packing_layout(read_table(spark, sf_dir, "documents"))


def compute_packing_layout(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign chunks to training sequences. Token ids are reduced to a CRC-32 first to avoid shuffling them."""
    path = tokenizer_path or get_default_tokenizer_path()
    return pack_pieces(
        tokenize_into_chunks(
            docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, keep_ids=False
        )
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's span count per base PII type, a digest of those spans' offsets, and all span offsets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per language and source, the divergence from every other source and the top ten overrepresented terms."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
