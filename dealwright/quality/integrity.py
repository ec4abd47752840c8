"""Key and value constraint checks. Unlike a database, file storage does not enforce constraints on write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import LOST, OPEN, OWNER_COMPANY, OWNER_CONTACT, OWNER_DEAL, WON
from dealwright.functions.outcomes import IS_CLOSED, IS_OPEN
from dealwright.operators.merge import union_all
from dealwright.operators.skew import skew_safe_join
from dealwright.plans.stubs import explode_foreign_keys
from dealwright.quality.extraction import get_stored_ids
from dealwright.schemas import LOADED_ENTITIES, PARENT_TABLES, TABLES
from dealwright.sources.entities import parse_entity_pages
from dealwright.sources.files import materialize
from dealwright.sources.pages import filter_pages_by_entity

_OWNER_TABLES = {
    OWNER_DEAL: "deals",
    OWNER_CONTACT: "contacts",
    OWNER_COMPANY: "companies",
}
_PARENT_KEY = ["parent_table", "parent_id"]

# Foreign keys outside the five entity tables, as (table, column, parent table), followed by the NOT NULL
# columns of the dictionary tables.
_AUXILIARY_FOREIGN_KEYS = (
    ("deal_stages", "category_id", "deal_categories"),
    ("leads", "assigned_by_id", "managers"),
    ("leads", "created_by_id", "managers"),
    ("deals", "lead_id", "leads"),
    ("deal_patterns", "deal_id", "deals"),
)
_REQUIRED_COLUMNS = (
    ("deal_categories", "name"),
    ("deal_stages", "name"),
    ("deal_stages", "status_id"),
    ("lead_statuses", "name"),
)

# Predicates for deals that are internally inconsistent or conflict with the stage dictionary (listed_* columns).
_INCONSISTENCY_CHECKS = {
    "unknown_stage": "stage_id IS NOT NULL AND listed_meaning IS NULL",
    "stage_of_other_funnel": "category_id != listed_category",
    "no_valid_outcome": f"({IS_OPEN} OR {IS_CLOSED}) IS NOT TRUE",
    "outcome_differs_from_stage": f"({IS_OPEN} OR {IS_CLOSED}) AND stage_semantic_id != listed_meaning",
    "closed_flag_differs": f"({IS_OPEN} AND closed) OR ({IS_CLOSED} AND NOT closed)",
    "no_close_date": f"{IS_CLOSED} AND closedate IS NULL",
    "closed_before_created": "closedate < date_create",
}


class PrimaryKeyViolationError(ValueError):
    """Raised when a table contains null or duplicate ids."""


def require_unique_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`PrimaryKeyViolationError` if any table contains null or duplicate ids."""
    ids = get_stored_ids(
        {name: df.selectExpr("string(id) AS id") for name, df in tables.items()}
    )
    invalid_ids = ids.groupBy("entity", "id").count().filter("id IS NULL OR count > 1")
    violation_counts = invalid_ids.groupBy("entity").agg(F.sum("count")).collect()
    if violation_counts:
        details = ", ".join(
            f"{table} ({row_count} rows)"
            for table, row_count in sorted(violation_counts)
        )
        raise PrimaryKeyViolationError(f"ids are null or repeated in {details}")


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys and activity owners in the five entity tables that reference a missing row."""
    owner_table_cases = " ".join(
        f"WHEN {code} THEN '{table}'" for code, table in _OWNER_TABLES.items()
    )
    owner_references = tables["activities"].selectExpr(
        "'activities' AS table_name",
        "id",
        "'orphan_owner' AS violation",
        "'owner_id' AS column_name",
        f"CASE owner_type_id {owner_table_cases} END AS parent_table",
        "owner_id AS parent_id",
    )
    foreign_keys = [
        explode_foreign_keys(
            tables[entity],
            entity,
            f"'{entity}' AS table_name",
            "id",
            "'foreign_key' AS violation",
        )
        for entity in LOADED_ENTITIES
    ]
    references = union_all([*foreign_keys, owner_references.dropna(subset=_PARENT_KEY)])
    return _find_orphans(references, get_stored_ids(tables), ["id"]).select(
        "table_name", "id", "column_name", "violation", *_PARENT_KEY
    )


def find_auxiliary_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key violations for leads, stages and metrics, and NOT NULL violations in dictionaries.

    Every table must have an ``id`` column.
    """

    def select_values_to_check(table: str, column: str, violation: str) -> DataFrame:
        label_exprs = (
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"'{violation}' AS violation",
        )
        return tables[table].selectExpr(
            *label_exprs, "string(id) AS id", f"{column} AS parent_id"
        )

    references = union_all(
        select_values_to_check(table, column, "foreign_key").withColumn(
            "parent_table", F.lit(parent)
        )
        for table, column, parent in _AUXILIARY_FOREIGN_KEYS
    )
    parent_ids = get_stored_ids(
        {parent: tables[parent] for _, _, parent in _AUXILIARY_FOREIGN_KEYS}
    )
    orphans = _find_orphans(
        materialize(references.filter("parent_id IS NOT NULL")), parent_ids, ["id"]
    )
    null_violations = [
        select_values_to_check(*required, "not_null")
        .filter("parent_id IS NULL")
        .drop("parent_id")
        for required in _REQUIRED_COLUMNS
    ]
    return union_all([orphans, *null_violations]).select(
        "table_name", "id", "column_name", "violation", *_PARENT_KEY
    )


def find_inconsistent_deals(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Return one row per deal and failed consistency check (``problem``).

    Inconsistent deals drop out of funnels and win rates, or distort durations.
    """
    stage_lookup = stages.selectExpr(
        "id AS stage_id",
        "category_id AS listed_category",
        f"if(semantics IN ('{WON}', '{LOST}'), semantics, '{OPEN}') AS listed_meaning",
    )
    checks_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in _INCONSISTENCY_CHECKS.items()
    )
    return (
        skew_safe_join(deals, stage_lookup, ["stage_id"], "left", spread_by=["id"])
        .selectExpr(
            "id",
            "assigned_by_id",
            f"stack({len(_INCONSISTENCY_CHECKS)}, {checks_sql}) AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def find_rejected_records(
    pages: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find records that violate a key constraint as landed, returning one row per invalid field with ``raw_data``.

    A record is rejected if its id is missing, duplicates an earlier id in the same page, or if it references a
    parent that is in neither ``parents`` nor the landed records.
    """
    identity_columns = ("page_id", "record_position", "entity", "id")
    landed = materialize(
        union_all(
            parse_entity_pages(
                filter_pages_by_entity(pages, entity), entity, TABLES[entity].parents
            )
            .filter("raw_data IS NOT NULL")
            .select(*identity_columns, "raw_data", *TABLES[entity].parents)
            for entity in LOADED_ENTITIES
        )
    )
    records = landed.drop("raw_data").distinct()
    is_duplicate = (
        "min(record_position) OVER (PARTITION BY page_id, id) < record_position"
    )
    invalid_ids = records.selectExpr(
        *identity_columns,
        "'ID' AS field_name",
        f"CASE WHEN id IS NULL THEN 'missing_key' WHEN {is_duplicate} THEN 'duplicate_key' END AS violation",
    ).filter("violation IS NOT NULL")

    keyed_records = records.filter("id IS NOT NULL")
    references = union_all(
        explode_foreign_keys(
            filter_pages_by_entity(keyed_records, entity), entity, *identity_columns
        )
        for entity in LOADED_ENTITIES
    )
    parent_ids = get_stored_ids(parents).unionByName(
        filter_pages_by_entity(keyed_records, *PARENT_TABLES).select("entity", "id")
    )
    orphans = _find_orphans(references, parent_ids, ["page_id"]).selectExpr(
        *identity_columns,
        "upper(column_name) AS field_name",
        "'unknown_parent' AS violation",
        "parent_id",
    )
    raw_records = landed.select("page_id", "record_position", "raw_data")
    return (
        union_all([invalid_ids, orphans])
        .join(raw_records, ["page_id", "record_position"])
        .select(
            "page_id",
            "record_position",
            "field_name",
            "entity",
            "id",
            "violation",
            "parent_id",
            "raw_data",
        )
        .distinct()
    )


def _find_orphans(
    references: DataFrame, parent_ids: DataFrame, salt_columns: list[str]
) -> DataFrame:
    """Return the references whose parent is not among the ``(entity, id)`` pairs in ``parent_ids``.

    An aggregation finds the missing parents first. They are usually few enough to broadcast, which avoids
    shuffling the references, most of which point to the same few managers.
    """
    all_keys = references.selectExpr(*_PARENT_KEY, "false AS is_known").union(
        parent_ids.selectExpr("entity", "id", "true")
    )
    missing_parents = (
        all_keys.groupBy(*_PARENT_KEY)
        .agg(F.expr("bool_or(is_known) AS is_known"))
        .filter("NOT is_known")
    )
    return skew_safe_join(
        references,
        materialize(missing_parents.select(*_PARENT_KEY)),
        _PARENT_KEY,
        "inner",
        spread_by=salt_columns,
    )
