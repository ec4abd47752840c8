"""Turn raw documents into packed training sequences using the ``dealwright.llm`` operators.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is materialized as Parquet
in the shared folder before the next one starts. The four filters return input rows unchanged, including any extra
columns. Every stage accepts an empty table, and none truncates long texts.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from dealwright import build_session
from dealwright.llm import decontamination, language, quality, simhash
from dealwright.llm.queries import compute_packing_layout, read_table
from dealwright.sources.files import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outliers for their language and source.

    A value exactly on a threshold passes, and duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: set[str] | None = None
) -> DataFrame:
    """Drop texts that have no letters, match no language in the labelled documents, or match no ``wanted`` language.

    Ties go to the language that sorts first, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(
        docs, language.train_language_filters(docs), wanted=wanted
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, the one with the smallest id, from each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the folder's ``benchmark`` table. Null texts never match.

    The similarity threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row a position in a training sequence. Null text is treated as empty.

    Only texts longer than a sequence are split. Equal-length chunks, including duplicate rows, are distributed by hash.
    """
    return compute_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table and return the packed chunks of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    table_folder, output_folder = sys.argv[1:]
    run(build_session(), table_folder).write.parquet(output_folder)
