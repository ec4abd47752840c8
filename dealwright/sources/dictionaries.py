"""Parse dictionary API responses into sales funnels (categories), deal stages and lead statuses."""

from pyspark.sql import DataFrame

from dealwright.codes import DEFAULT_SORT
from dealwright.functions import exact_json, values
from dealwright.operators.merge import latest_per_key
from dealwright.sources.pages import (
    parse_page_bodies,
    filter_pages_by_entity,
    with_fields,
)


def explode_dictionary_records(pages: DataFrame) -> DataFrame:
    """Explode each page's result into one row per object, with its ``record_position`` and JSON ``raw_data``.

    A result may be an array, an object whose ``categories`` is an array or a single object, or any other
    object, in which case its values are used.
    """
    categories_expr = "members['categories']"
    records_expr = f"""CASE
        WHEN elements IS NOT NULL THEN elements
        WHEN startswith({categories_expr}, '[') THEN from_json({categories_expr}, 'array<string>')
        WHEN startswith({categories_expr}, '{{') THEN array({categories_expr})
        ELSE map_values(members)
    END"""
    return (
        parse_page_bodies(pages)
        .selectExpr(
            "*",
            f"from_json({exact_json.add_sentinels('result_object')}, 'map<string,string>') AS members",
        )
        .selectExpr(
            "page_id",
            "entity",
            "entity_filter",
            "fetched_at",
            f"posexplode_outer({records_expr}) AS (record_position, part)",
        )
        .filter("startswith(part, '{')")
        .selectExpr(
            "* EXCEPT (part)",
            f"{exact_json.strip_sentinels('part')} AS raw_data",
            "struct(fetched_at, page_id, record_position) AS fetch_order",
        )
    )


def parse_categories(pages: DataFrame) -> DataFrame:
    """Return the latest version of each sales funnel. 0 is a valid funnel id."""
    records = with_fields(
        explode_dictionary_records(filter_pages_by_entity(pages, "categories")),
        ["id", "name", "sort", "isDefault"],
    )
    return _get_latest_versions(
        records.selectExpr("*", f"{values.integer('fields.id')} AS id"),
        f"coalesce({values.text('fields.name')}, 'Category ' || id) AS name",
        f"{_sort_order('fields.sort')} AS sort_order",
        "fields.isDefault <=> 'Y' AS is_default",
    )


def deal_stages(pages: DataFrame, known_categories: DataFrame) -> DataFrame:
    """Return the latest version of each stage of a known funnel, matched on the page's request filter."""
    category_filters = known_categories.selectExpr(
        "id AS category_id", "'DEAL_STAGE_' || id AS entity_filter"
    )
    stages = _parse_statuses(pages).join(category_filters, "entity_filter")
    return _get_latest_versions(
        stages, *_status_columns(), "category_id", "id AS status_id"
    )


def lead_statuses(pages: DataFrame) -> DataFrame:
    """Return the latest version of each lead status."""
    return _get_latest_versions(
        _parse_statuses(pages.filter("entity_filter = 'STATUS'")), *_status_columns()
    )


def _sort_order(value: str) -> str:
    return f"coalesce(nullif({values.integer(value, 'int')}, 0), {DEFAULT_SORT})"


def _status_columns() -> list[str]:
    return [
        f"coalesce({values.text('fields.NAME')}, id) AS name",
        f"{_sort_order('fields.SORT')} AS sort_order",
        "fields.COLOR AS color",
        "fields.SEMANTICS AS semantics",
    ]


def _parse_statuses(pages: DataFrame) -> DataFrame:
    records = explode_dictionary_records(filter_pages_by_entity(pages, "statuses"))
    records = with_fields(records, ["STATUS_ID", "NAME", "SORT", "COLOR", "SEMANTICS"])
    return records.selectExpr("*", f"{values.text('fields.STATUS_ID')} AS id")


def _get_latest_versions(records: DataFrame, *columns: str) -> DataFrame:
    versions = records.filter("id IS NOT NULL").selectExpr(
        "id", *columns, "fetch_order"
    )
    return latest_per_key(versions, ["id"], "fetch_order").drop("fetch_order")
