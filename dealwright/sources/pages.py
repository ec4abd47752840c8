"""Parse landed API responses into source records.

A *list page* holds up to 50 elements in its ``result`` array; a *lookup page* holds a single object there. A page
is *failed* if its body is not a JSON object or has the key ``error``. A *record* is any page element that is a
JSON object, and it is *keyed* if its ``ID`` parses as an integer. ``fetch_order`` (fetch time, page, position)
orders the versions of a record.

No function here shuffles, so all of them also support streaming DataFrames. The input may contain duplicate pages;
callers deduplicate where it is cheapest, usually after the bodies have been reduced to a few columns.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions import exact_json, values
from dealwright.operators.evaluation import with_computed
from dealwright.schemas import LOADED_ENTITIES

LIST_ENTITIES = (*LOADED_ENTITIES, "leads", "telephony")
DEAL_LOOKUP = "deal_detail"
COMPANY_LOOKUP = "company_detail"
USER_LIST = "users"

_IS_LOOKUP = f"entity IN {(DEAL_LOOKUP, COMPANY_LOOKUP)}"
_PAGE_COLUMNS = (
    "page_id",
    "run_id",
    "entity",
    "page_start",
    "fetched_at",
    "entity_filter",
)

# Contiguous ranges of the fetch order, coarsest first, used to distribute a hot key's versions and reduce skew.
FETCH_SLICES = (
    "struct(date(fetched_at), hour(fetched_at))",
    "struct(fetched_at, shiftright(page_id, 8))",
)

# A parsed page's records as JSON strings, in their original positions. Non-record elements are null.
RAW_RECORDS_SQL = f"""CASE
    WHEN entity IN {(*LIST_ENTITIES, USER_LIST)} THEN elements
    WHEN {_IS_LOOKUP} AND result_object != '{{}}' THEN array(result_object)
END"""


def filter_pages_by_entity(pages_df: DataFrame, *entities: str) -> DataFrame:
    """Return the pages for the given entities. The filter is pushed down, so other bodies are never parsed."""
    return pages_df.filter(F.col("entity").isin(*entities))


def parse_page_bodies(pages_df: DataFrame) -> DataFrame:
    """Parse each page's response body into additional columns.

    A ``failed`` page has an ``error_text`` and, if provided, the source's ``error`` code. For successful pages,
    ``elements`` holds an array result, with objects as JSON strings and other values as null; ``result_object``
    holds an object result as a JSON string; and ``total`` is the reported record count. If ``needs_care`` is
    false, no number in the page exceeds double precision.
    """

    def get_field(name: str) -> str:
        return f"coalesce(as_list.{name}, as_other.{name})"

    def object_or_null(json_expr: str) -> str:
        return f"if(startswith({json_expr}, '{{'), {exact_json.strip_sentinels(json_expr)}, NULL)"

    error_sql = f"try_cast({get_field('error')} AS string)"
    return (
        _with_envelopes(pages_df)
        .selectExpr(
            "*",
            f"(as_list IS NULL AND as_other IS NULL) OR {get_field('error')} IS NOT NULL AS failed",
            f"nullif({exact_json.strip_sentinels(error_sql)}, '') AS error",
            f"nullif({exact_json.strip_sentinels(get_field('error_description'))}, '') AS error_description",
            f"{exact_json.strip_sentinels(get_field('total'))} AS total",
            "octet_length(marked_body) > octet_length(body) AS needs_care",
        )
        .selectExpr(
            *pages_df.columns,
            "failed",
            "error",
            "if(failed, coalesce(error_description, error, 'unreadable'), NULL) AS error_text",
            f"{values.integer('total')} AS total",
            "needs_care",
            f"if(failed, NULL, transform(as_list.result, element -> {object_or_null('element')})) AS elements",
            f"if(failed, NULL, {object_or_null('as_other.result')}) AS result_object",
        )
    )


def explode_raw_records(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with the record's JSON string in ``raw_data``.

    Every page yields at least one row, and non-record rows have a null ``raw_data``. A ``failed`` page's row
    includes its ``error_text`` and ``failed_body``.
    """
    parsed_df = parse_page_bodies(pages_df).selectExpr(
        *_PAGE_COLUMNS,
        "failed",
        "error_text",
        "if(failed, body, NULL) AS failed_body",
        "needs_care",
        f"{RAW_RECORDS_SQL} AS texts",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (texts)", "posexplode_outer(texts) AS (record_position, raw_data)"
    )


def parse_page_records(
    pages_df: DataFrame, fields: Iterable[str] = (), variants: Iterable[str] = ()
) -> DataFrame:
    """Apply :func:`explode_raw_records` and then :func:`parse_raw_records` to the pages."""
    return parse_raw_records(explode_raw_records(pages_df), fields, variants)


def parse_raw_records(
    raw_df: DataFrame, fields: Iterable[str] = (), variants: Iterable[str] = ()
) -> DataFrame:
    """Parse the output of :func:`explode_raw_records`.

    Adds ``fetch_order``, ``id``, the modification time as wall-clock time (``modified``) and in UTC
    (``modified_utc``), and the ``fields`` struct described in :func:`with_fields`.
    """
    fields_col = _parse_fields_losslessly(
        values.json_fields,
        ["ID", "DATE_MODIFY", "LAST_UPDATED", *fields],
        variants,
        "needs_care",
    )
    modified_sql = "if(entity = 'activities', fields.LAST_UPDATED, fields.DATE_MODIFY)"
    return with_computed(raw_df, "fields", fields_col).selectExpr(
        "* EXCEPT (needs_care)",
        "struct(fetched_at, page_id, record_position) AS fetch_order",
        f"{values.integer('fields.ID')} AS id",
        f"{values.wall_clock(modified_sql)} AS modified",
        f"{values.utc_instant(modified_sql)} AS modified_utc",
    )


def records_with_id(pages_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_page_records` that have a non-null id."""
    return parse_page_records(pages_df).filter("id IS NOT NULL")


def with_fields(
    df: DataFrame, fields: Iterable[str], variants: Iterable[str] = ()
) -> DataFrame:
    """Add a ``fields`` struct with the given keys of ``raw_data``; all are null if it is not a JSON object.

    ``fields`` are parsed as strings, with arrays and objects as compact JSON; ``variants`` keep their JSON type.
    """
    return with_computed(
        df, "fields", _parse_fields_losslessly(values.json_object, fields, variants)
    )


def _parse_fields_losslessly(
    parse: Callable[[str, str], str],
    fields: Iterable[str],
    variants: Iterable[str],
    precheck: str = "true",
) -> Column:
    """Parse fields of ``raw_data`` into a struct.

    Records that match ``precheck`` and contain a high-precision number are reparsed so string fields keep every digit.
    """
    types = {**dict.fromkeys(fields, "string"), **dict.fromkeys(variants, "variant")}
    struct_type = f"struct<{','.join(f'`{name}`:{sql_type}' for name, sql_type in types.items())}>"
    plain, marked = (
        parse(json_expr, struct_type)
        for json_expr in ("raw_data", exact_json.add_sentinels("raw_data"))
    )
    projection = ", ".join(
        f"{exact_json.strip_sentinels(f'marked.`{name}`') if sql_type == 'string' else f'plain.`{name}`'} AS `{name}`"
        for name, sql_type in types.items()
    )
    exact = f"zip_with(array({plain}), array({marked}), (plain, marked) -> if(plain IS NULL, NULL, struct({projection})))"
    return F.expr(
        f"if({precheck} AND {exact_json.has_high_precision_number('raw_data')}, {exact}[0], {plain})"
    )


def _with_envelopes(pages_df: DataFrame) -> DataFrame:
    """Add sentinels to the body and parse it into ``as_list`` (array or missing result) or ``as_other``."""
    return (
        pages_df.selectExpr("*", f"{exact_json.add_sentinels('body')} AS marked_body")
        .selectExpr(
            "*",
            f"CASE WHEN NOT {_IS_LOOKUP} THEN {_parse_envelope_sql('array<string>')} END AS as_list",
        )
        .selectExpr(
            "*",
            f"CASE WHEN as_list IS NULL THEN {_parse_envelope_sql('string')} END AS as_other",
        )
    )


def _parse_envelope_sql(result_type: str) -> str:
    return values.json_object(
        "marked_body",
        f"struct<result:{result_type},total:string,error:variant,error_description:string>",
    )
