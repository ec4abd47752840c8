"""JSON Lines source for landed API pages and sink for exports."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.schemas import TABLES

# Spark's default pattern would drop the microseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API responses, one per line, using the ``api_pages`` schema.

    A malformed response *body* is valid input and is handled downstream. A malformed *line* means the file itself
    is corrupt, so the read fails instead of silently dropping a page.
    """
    return (
        spark.read.schema(TABLES["api_pages"].ddl).option("mode", "FAILFAST").json(path)
    )


def export_json(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows to a new directory as UTF-8 JSON Lines, preserving nulls and non-ASCII text, and read them back."""
    options = {"encoding": "UTF-8", "timestampNTZFormat": _TIME_FORMAT}
    df.write.options(ignoreNullFields="false", **options).partitionBy(
        *partition_by
    ).json(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**options)
        .json(path)
        .selectExpr(*df.columns)
    )
