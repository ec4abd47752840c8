"""Refresh the three dictionary (lookup) tables."""

from pyspark.sql import DataFrame

from dealwright.operators.merge import union_all
from dealwright.session import background_jobs
from dealwright.sources import dictionaries
from dealwright.sources.warehouse import Warehouse


def refresh_dictionaries(warehouse: Warehouse) -> None:
    """Upsert deal categories, then their stages, and lead statuses. Entries missing from the source are retained."""
    pages_df = warehouse.require("dictionary_pages")
    with background_jobs(warehouse.spark) as submit:
        statuses_future = submit(
            warehouse.upsert, "lead_statuses", dictionaries.lead_statuses(pages_df)
        )
        warehouse.upsert("deal_categories", dictionaries.parse_categories(pages_df))
        warehouse.upsert(
            "deal_stages",
            dictionaries.deal_stages(pages_df, warehouse.read("deal_categories")),
        )
        statuses_future.result()


def read_dictionary_entries(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three dictionary tables, with a ``kind`` column identifying the source table."""
    tables_by_kind = {
        "category": "deal_categories",
        "stage": "deal_stages",
        "lead_status": "lead_statuses",
    }
    entries_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{kind}' AS kind", "string(id) AS id", "* EXCEPT (id)"
        )
        for kind, table in tables_by_kind.items()
    )
    return entries_df.select(
        "kind",
        "id",
        "name",
        "category_id",
        "sort_order",
        "color",
        "semantics",
        "is_default",
    )
