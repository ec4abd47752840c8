"""The raw zone for routine loads: every landed page, exploded into records once.

Each run discovers unprocessed page files and ingests their new pages as one batch, called a *delivery*: a folder under
``landed/`` that is committed by adding it to the ``deliveries`` table. Records are partitioned by entity and
modification date, with keyless records and failed pages quarantined alongside them. A run's scan size therefore depends
on its new pages and time window, not on the length of the history. Late-arriving pages go into the next delivery.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealwright.operators.evaluation import observe_metrics
from dealwright.operators.merge import literal_rows, union_all
from dealwright.operators.skew import repartition_small_input
from dealwright.plans.staging import (
    ACCEPTED,
    FAILED_PAGE,
    KEYLESS,
    REJECTS,
    VERDICT_SQL,
)
from dealwright.schemas import LOADABLE_TABLES, TABLES
from dealwright.sources.entities import modified_after
from dealwright.sources.files import glob_paths, read_folders
from dealwright.sources.pages import (
    DEAL_LOOKUP,
    LIST_ENTITIES,
    filter_pages_by_entity,
    parse_raw_records,
    explode_raw_records,
)
from dealwright.sources.warehouse import Warehouse

# Partition dates are clamped to at most this many days before the fetch date, and future-dated records share a
# sentinel partition. This bounds a delivery's partition count even if its records span years.
_DAILY_PARTITION_DAYS = 3
_MODIFIED_BY_SQL = f"""CASE
    WHEN verdict != '{ACCEPTED}' THEN NULL
    WHEN fetched_at IS NULL OR date(modified_utc) > date(fetched_at) + 1 THEN DATE '9999-12-31'
    ELSE greatest(date(modified_utc), date(fetched_at) - {_DAILY_PARTITION_DAYS})
END AS modified_by"""

_LANDING_AREA = "landed"
_ENTITIES = (
    *(entity for entity in LOADABLE_TABLES if entity in LIST_ENTITIES),
    DEAL_LOOKUP,
)
_PAGE_SCHEMA = "page struct<entity:string,page_id:bigint,fetched_at:timestamp_ntz>"
_TEXT_SCHEMA = """page_id bigint, run_id bigint, entity string, page_start bigint, fetched_at timestamp_ntz,
    entity_filter string, failed boolean, error_text string, failed_body string, record_position int, raw_data string"""
_ENTRY_SCHEMA = f"{_TEXT_SCHEMA}, needs_care boolean, modified_utc timestamp_ntz, verdict string, modified_by date"

# The state that a delivery's ledger records for each input page.
_SINGLE = "single"
_REPEATED = "repeated"
_KNOWN = "known"


@dataclass(frozen=True)
class PageFiles:
    """Page files or folders, in Parquet or JSON Lines format, that can be read incrementally."""

    locations: Sequence[str]
    file_format: str = "parquet"

    def read(
        self, spark: SparkSession, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read pages from all files, or only from ``file_paths`` as returned by :meth:`listing`."""
        reader = (
            spark.read.format(self.file_format)
            .schema(TABLES["api_pages"].ddl)
            .option("mode", "FAILFAST")
        )
        file_filter = (
            F.lit(True)
            if file_paths is None
            else F.col("_metadata.file_path").isin(list(file_paths))
        )
        return union_all(
            reader.load(location).filter(file_filter) for location in self.locations
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return ``(path, length, modified_millis)`` for every file without opening it."""
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(self.locations))
        )
        modified_sql = "unix_millis(modificationTime) AS modified_millis"
        return files.selectExpr("_metadata.file_path AS path", "length", modified_sql)


class RawZone:
    """A warehouse's deliveries, numbered from 1. Concurrent writers are not supported."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._deliveries = (
            warehouse.read("deliveries").collect()
            if warehouse.exists("deliveries")
            else []
        )

    @property
    def last_delivery(self) -> int:
        """The number of the latest delivery, or 0 if there is none."""
        return len(self._deliveries)

    def land(self, pages: PageFiles | DataFrame) -> None:
        """Ingest pages that are not in an earlier delivery. For file input, read only new or modified files."""
        if isinstance(pages, DataFrame):
            self._deliver(pages)
            return
        listing = pages.listing(self._spark)
        new_files = listing.join(
            self._warehouse.read("landed_files"), listing.columns, "left_anti"
        ).collect()
        if new_files:
            self._deliver(pages.read(self._spark, [file.path for file in new_files]))
            self._append("landed_files", [file.asDict() for file in new_files])

    def records(
        self, entity: str, cutoff: datetime | None = None, after: int = 0
    ) -> DataFrame:
        """Return the entity's keyed raw records modified after ``cutoff``, from deliveries numbered above ``after``."""
        predicate = f"entity = '{entity}' AND verdict = '{ACCEPTED}' AND {modified_after(cutoff)}"
        if cutoff:
            predicate += f" AND modified_by >= DATE '{cutoff.date().isoformat()}'"

        def may_contain_matches(delivery: Row) -> bool:
            return delivery.number > after and (
                not cutoff or (delivery.last_modified or cutoff) > cutoff
            )

        entries = self._read("records", _ENTRY_SCHEMA, may_contain_matches)
        return entries.filter(predicate).drop("modified_utc", "verdict", "modified_by")

    def page_counts(self, entity: str, after: int = 0) -> dict[str, int]:
        """Sum the entity's ``pages_read``, ``pages_failed`` and ``records_failed`` over deliveries above ``after``."""
        totals = Counter(pages_read=0, pages_failed=0, records_failed=0)
        for delivery in self._deliveries:
            if delivery.number > after:
                totals.update(delivery.counts[entity].asDict())
        return dict(totals)

    def rejects(self) -> DataFrame:
        """Return the distinct keyless records and failed pages quarantined by deliveries, full loads and streams."""
        delivered = self._read("records", _ENTRY_SCHEMA, lambda delivery: True).filter(
            f"verdict != '{ACCEPTED}'"
        )
        reject_paths = [
            path
            for root in self._roots
            for path in glob_paths(self._spark, f"{root}/{REJECTS}/*/*")
        ]
        staged = read_folders(
            self._spark, reject_paths, f"{_TEXT_SCHEMA}, verdict string"
        )
        return delivered.select(*staged.columns).union(staged).drop("failed").distinct()

    def _deliver(self, pages: DataFrame) -> None:
        pages = filter_pages_by_entity(pages, *_ENTITIES).withColumn(
            "page", F.struct("entity", "page_id", "fetched_at")
        )
        folder = self._warehouse.new_path(_LANDING_AREA)
        page_metrics = self._write_ledger(pages.select("page"), f"{folder}/pages")
        if not page_metrics[_SINGLE] and not page_metrics[_REPEATED]:
            return

        def read_ledger(*states: str) -> DataFrame:
            return read_folders(
                self._spark,
                [f"{folder}/pages/state={s}" for s in states if page_metrics[s]],
                _PAGE_SCHEMA,
            )

        # Join page bodies only against the few known or duplicate pages, and shuffle only duplicate pages' records.
        raw_records = explode_raw_records(
            repartition_small_input(pages, "page_id").join(
                read_ledger(_KNOWN, _REPEATED), "page", "left_anti"
            )
        )
        if page_metrics[_REPEATED]:
            raw_records = raw_records.union(
                explode_raw_records(
                    pages.join(read_ledger(_REPEATED), "page", "left_semi")
                ).distinct()
            )
        record_metrics = _write_records(raw_records, f"{folder}/records")
        counts = {
            entity: {
                "pages_read": page_metrics[entity],
                "pages_failed": record_metrics[f"{FAILED_PAGE}_{entity}"],
                "records_failed": record_metrics[f"{KEYLESS}_{entity}"],
            }
            for entity in _ENTITIES
        }
        delivery = {
            "number": self.last_delivery + 1,
            "folder": folder.rpartition("/")[2],
            "first_fetch": page_metrics["first_fetch"],
            "last_fetch": page_metrics["last_fetch"],
            "last_modified": record_metrics["last_modified"],
            "counts": counts,
        }
        self._deliveries += self._append("deliveries", [delivery]).collect()

    def _write_ledger(self, pages: DataFrame, path: str) -> dict:
        """Write each distinct page's state. Return page counts by state and metrics for the new pages."""
        state_sql = f"CASE WHEN known THEN '{_KNOWN}' WHEN count > 1 THEN '{_REPEATED}' ELSE '{_SINGLE}' END AS state"
        known_pages = (
            self._delivered_around(pages).distinct().withColumn("known", F.lit(True))
        )
        fetched_at_sql = f"if(state = '{_KNOWN}', NULL, page.fetched_at)"
        ledger, observation = observe_metrics(
            pages.groupBy("page")
            .count()
            .join(known_pages, "page", "left")
            .selectExpr("page", state_sql),
            first_fetch=f"string(min({fetched_at_sql}))",
            last_fetch=f"string(max({fetched_at_sql}))",
            **{
                state: f"count_if(state = '{state}')"
                for state in (_SINGLE, _REPEATED, _KNOWN)
            },
            **{
                entity: f"count_if(state != '{_KNOWN}' AND page.entity = '{entity}')"
                for entity in _ENTITIES
            },
        )
        ledger.write.partitionBy("state").parquet(path)
        return observation.get

    def _delivered_around(self, pages: DataFrame) -> DataFrame:
        """Return pages from deliveries whose fetch range overlaps the input's, since duplicates share a fetch time."""
        first_fetch = last_fetch = None
        if self._deliveries:
            first_fetch, last_fetch = pages.selectExpr(
                "min(page.fetched_at)", "max(page.fetched_at)"
            ).first()

        def overlaps(delivery: Row) -> bool:
            has_fetch_times = bool(first_fetch and delivery.first_fetch)
            return (
                has_fetch_times
                and first_fetch <= delivery.last_fetch
                and delivery.first_fetch <= last_fetch
            )

        return self._read("pages", _PAGE_SCHEMA, overlaps).select("page")

    def _read(
        self, subfolder: str, ddl: str, delivery_filter: Callable[[Row], bool]
    ) -> DataFrame:
        paths = [
            path
            for delivery in filter(delivery_filter, self._deliveries)
            for root in self._roots
            for path in glob_paths(
                self._spark, f"{root}/{_LANDING_AREA}/{delivery.folder}/{subfolder}"
            )
        ]
        return read_folders(self._spark, paths, ddl)

    def _append(self, table: str, rows: list[dict]) -> DataFrame:
        return self._warehouse.put(
            table, literal_rows(self._spark, TABLES[table], rows)
        )

    @property
    def _roots(self) -> set[str]:
        return {self._warehouse.folder, self._warehouse.output}


def _write_records(raw_records: DataFrame, path: str) -> dict:
    """Write records and failed pages. Return the latest modification time and reject counts by verdict and entity."""
    entries = parse_raw_records(
        raw_records.selectExpr("*", "struct(*) AS text")
    ).filter("failed OR raw_data IS NOT NULL")
    entries, observation = observe_metrics(
        entries.selectExpr("*", VERDICT_SQL).selectExpr(
            "text.*", "modified_utc", "verdict", _MODIFIED_BY_SQL
        ),
        last_modified="string(max(modified_utc))",
        **{
            f"{verdict}_{entity}": f"count_if(verdict = '{verdict}' AND entity = '{entity}')"
            for verdict in (KEYLESS, FAILED_PAGE)
            for entity in _ENTITIES
        },
    )
    entries.write.partitionBy("entity", "verdict", "modified_by").parquet(path)
    return observation.get
