"""Export one row per source record, preserving the full payload for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.schemas import TABLES
from dealwright.sources.files import materialize, write_and_read
from dealwright.sources.pages import parse_page_records


def land_records(pages_df: DataFrame, path: str) -> DataFrame:
    """Write all page records to ``<path>/records``, partitioned by entity and fetch date, and return them.

    ``is_latest`` flags the last record in fetch order for each entity and id. Failed pages are written to
    ``<path>/failed_pages`` with their bodies. Pages that landed more than once are deduplicated.
    """
    parsed_df = materialize(
        parse_page_records(pages_df)
        .filter("failed OR raw_data IS NOT NULL")
        .drop("fields", "modified")
    )
    failed_df = (
        parsed_df.filter("failed")
        .dropDuplicates(["page_id"])
        .withColumnRenamed("failed_body", "body")
    )
    failed_df.selectExpr(*TABLES["api_pages"].columns, "error_text").write.parquet(
        f"{path}/failed_pages"
    )

    # Join back on page and position rather than id to avoid skew from ids with many versions.
    latest_df = (
        parsed_df.filter("id IS NOT NULL")
        .groupBy("entity", "id")
        .agg(F.max("fetch_order").alias("last"))
        .selectExpr("last.page_id", "last.record_position", "true AS is_latest")
    )
    records_df = (
        parsed_df.filter("NOT failed")
        .dropDuplicates(["page_id", "record_position"])
        .join(latest_df, ["page_id", "record_position"], "left")
        .selectExpr(
            "* EXCEPT (failed, error_text, failed_body, fetch_order, is_latest)",
            "size(array_distinct(json_object_keys(raw_data))) AS field_count",
            "is_latest IS NOT NULL AS is_latest",
            "cast(fetched_at AS date) AS fetch_date",
        )
    )
    return write_and_read(records_df, f"{path}/records", "entity", "fetch_date")
