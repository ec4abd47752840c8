"""Column cleansing for any table, using the rules applied to source records during ingestion.

Intended for tables that do not come through the API, such as a CSV export of the CRM. Each function replaces
the specified columns and leaves the others unchanged.
"""

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import values


def clean_integers(
    rows: DataFrame, columns: Iterable[str], default: int | None = None
) -> DataFrame:
    """Parse numbers and truncate them toward zero; blank or invalid values get the default."""
    return _clean_columns(rows, columns, values.integer, "string", default)


def clean_amounts(
    rows: DataFrame, columns: Iterable[str], default: Decimal | int | None = None
) -> DataFrame:
    """Parse monetary amounts to four decimal places; blank or invalid values get the default."""
    return _clean_columns(rows, columns, values.amount, "string", default)


def clean_timestamps(
    rows: DataFrame, columns: Iterable[str], to_utc: bool = False
) -> DataFrame:
    """Parse ISO 8601 dates and timestamps as wall-clock time, or convert to UTC; invalid values become null."""
    return _clean_columns(
        rows, columns, values.utc_instant if to_utc else values.wall_clock, "string"
    )


def clean_flags(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings, numbers, booleans or variants as non-null flags."""
    return _clean_columns(rows, columns, values.flag, "variant")


def primary_values(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace variant arrays of phone numbers or e-mail addresses with their first value."""
    return _clean_columns(rows, columns, values.first_value, "variant")


def fill_empty(rows: DataFrame, defaults: Mapping[str, str | int | None]) -> DataFrame:
    """Replace nulls, empty strings and, in numeric columns, zeros with each column's default."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            column: F.coalesce(
                F.nullif(column, F.lit("" if dtypes[column] == "string" else 0)),
                F.lit(default),
            )
            for column, default in defaults.items()
        }
    )


def with_full_name(
    rows: DataFrame, parts: Iterable[str] = ("name", "second_name", "last_name")
) -> DataFrame:
    """Add ``full_name`` by concatenating the non-null, non-empty name parts; it is null if there are none."""
    return rows.withColumn(
        "full_name", F.expr(values.concat_name_parts(*[f"`{part}`" for part in parts]))
    )


def _clean_columns(
    rows: DataFrame,
    columns: Iterable[str],
    parser: Callable[[str], str],
    source_type: str,
    default: Decimal | int | None = None,
) -> DataFrame:
    cleaned = {
        column: F.expr(parser(f"cast(`{column}` AS {source_type})"))
        for column in columns
    }
    if default is not None:
        cleaned = {
            column: F.coalesce(value, F.lit(default))
            for column, value in cleaned.items()
        }
    return rows.withColumns(cleaned)
