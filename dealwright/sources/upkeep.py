"""Incrementally maintain derived tables from the change feeds of their input tables.

Every write records its changed rows in the warehouse, regardless of which job made it. Each derivation keeps a
*checkpoint*: the last processed version of each input. A refresh processes all later writes before advancing the
checkpoint, so writers need not know their downstream consumers and a failure at any point only causes reprocessing.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from dealwright.operators.merge import filter_changes_by_columns
from dealwright.schemas import TABLES
from dealwright.sources.files import (
    last_numbered_file,
    write_text_atomically,
    read_text,
)
from dealwright.sources.warehouse import Warehouse

_CHECKPOINTS_DIR = "_marks"


@dataclass(frozen=True)
class Derivation:
    """A computation that populates ``table``, or some of its columns, from the given columns of its ``inputs``."""

    name: str
    table: str
    inputs: Mapping[str, Sequence[str]]

    def read(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Read an input's key and tracked columns. Using only these ensures that no relevant change is missed."""
        return warehouse.require(name).select(*TABLES[name].key, *self.inputs[name])


@contextmanager
def catching_up(
    warehouse: Warehouse, derivation: Derivation, settings: str = ""
) -> Iterator[dict[str, DataFrame] | None]:
    """Yield the derivation's unprocessed changes and advance its checkpoint if the block succeeds.

    Yields the :meth:`Warehouse.changes` of each modified input, excluding updates to untracked columns. Yields None
    if a full refresh is required: on the first run, when ``settings`` change, or when an input's changes are
    unavailable. Read the inputs inside the block, so that a concurrent write is reprocessed rather than missed.
    """
    checkpoint = read_checkpoint(warehouse, derivation.name)
    new_checkpoint = {
        "settings": settings,
        "versions": {name: warehouse.version(name) for name in derivation.inputs},
    }
    changes = _changes_between(warehouse, derivation, checkpoint, new_checkpoint)
    if checkpoint and changes is None:
        # Invalidate the checkpoint so that it cannot be reused after an interrupted full refresh.
        write_checkpoint(warehouse, derivation.name, None)
    yield changes
    if changes != {}:
        write_checkpoint(warehouse, derivation.name, new_checkpoint)


def read_checkpoint(warehouse: Warehouse, name: str) -> Any:
    """Return the latest value stored under ``name`` by :func:`write_checkpoint`, or None."""
    for root in (warehouse.output, warehouse.folder):
        if version := last_numbered_file(
            warehouse.spark, f"{root}/{_CHECKPOINTS_DIR}/{name}"
        ):
            return json.loads(
                read_text(
                    warehouse.spark, f"{root}/{_CHECKPOINTS_DIR}/{name}/{version}"
                )
            )
    return None


def write_checkpoint(warehouse: Warehouse, name: str, checkpoint: Any) -> None:
    """Persist a job's progress as a small JSON value."""
    path = f"{warehouse.output}/{_CHECKPOINTS_DIR}/{name}"
    write_text_atomically(
        warehouse.spark,
        f"{path}/{last_numbered_file(warehouse.spark, path) + 1}",
        json.dumps(checkpoint),
    )


def _changes_between(
    warehouse: Warehouse,
    derivation: Derivation,
    checkpoint: dict | None,
    new_checkpoint: dict,
) -> dict[str, DataFrame] | None:
    if (
        not checkpoint
        or checkpoint["settings"] != new_checkpoint["settings"]
        or not warehouse.exists(derivation.table)
    ):
        return None
    changes = {}
    for name, columns in derivation.inputs.items():
        last_version = checkpoint["versions"].get(name, 0)
        if last_version != new_checkpoint["versions"][name]:
            if (changes_df := warehouse.changes(name, last_version)) is None:
                return None
            changes[name] = filter_changes_by_columns(changes_df, columns)
    return changes
