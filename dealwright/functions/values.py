"""Parsers for loosely typed values in source records.

Each parser takes and returns a SQL expression, so dozens of fields can be parsed in a single
``selectExpr``. Invalid input never raises an error: malformed or out-of-range values become null.
Values are validated by regex before casting, because Spark's casts accept more formats and are slow to reject the rest.
"""

_INTEGER_PATTERN = r"r'^\d{1,18}\z'"
_NUMBER_PATTERN = r"r'^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,4})? *\z'"
_EXCESS_DECIMALS_PATTERN = r"r'(?<=\.\d{18})\d+ *\z'"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"r'^({_DATE_PATTERN}(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z'"

# Disable the non-standard JSON extensions that Spark accepts by default.
_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""


def text(value: str) -> str:
    """Convert an empty string to null. Other strings are returned as is, without trimming."""
    return f"nullif({value}, '')"


def integer(value: str, sql_type: str = "bigint") -> str:
    """Parse a decimal number with an optional fraction and exponent, truncating toward zero."""
    # Drop digits beyond the decimal type's scale first, or 0.99...9 would round up to 1.
    as_decimal = f"try_cast(regexp_replace({value}, {_EXCESS_DECIMALS_PATTERN}, '') AS decimal(38,18))"
    return f"""try_cast(CASE
        WHEN {value} RLIKE {_INTEGER_PATTERN} THEN cast({value} AS bigint)
        WHEN {value} RLIKE {_NUMBER_PATTERN} THEN try_cast({as_decimal} AS bigint)
    END AS {sql_type})"""


def foreign_key(value: str) -> str:
    """Parse an integer foreign key, converting 0 (no parent) to null."""
    return f"nullif({integer(value)}, 0)"


def amount(value: str) -> str:
    """Parse a decimal number, rounding half away from zero to four decimal places."""
    return f"CASE WHEN {value} RLIKE {_NUMBER_PATTERN} THEN try_cast({value} AS decimal(20,4)) END"


def wall_clock(value: str) -> str:
    """Parse an ISO 8601 date or timestamp as wall-clock time, ignoring its offset."""
    return f"try_cast(get(regexp_extract_all({value}, {_TIMESTAMP_PATTERN}, 1), 0) AS timestamp_ntz)"


def utc_instant(value: str) -> str:
    """Parse an ISO 8601 date or timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    sign = f"substr({value}, -6, 1)"
    hours = f"try_cast(substr({value}, -6, 3) AS int)"
    minutes = f"try_cast({sign} || substr({value}, -2) AS int)"
    return f"""({wall_clock(value)} - CASE
        WHEN {sign} IN ('+', '-') AND substr({value}, -3, 1) = ':'
        THEN make_dt_interval(0, {hours}, {minutes})
        ELSE make_dt_interval(0)
    END)"""


def flag(variant: str) -> str:
    """Parse a boolean: true for Y, YES, TRUE or 1 (case-insensitive), JSON true and non-zero numbers; never null.

    Takes a variant because the number 2 is true but the string "2" is not.
    """
    as_text = f"try_cast({variant} AS string)"
    return f"""CASE
        WHEN {as_text} RLIKE r'(?i)^(?:Y|YES|TRUE|1)\\z' THEN true
        WHEN {as_text} RLIKE {_NUMBER_PATTERN}
        THEN schema_of_variant({variant}) != 'STRING' AND try_cast({as_text} AS double) != 0
        ELSE false
    END"""


def first_value(variant: str) -> str:
    """Extract ``VALUE`` from the first element of a phone or address array, with no fallback to later elements."""
    return f"try_variant_get({variant}, '$[0].VALUE', 'string')"


def concat_name_parts(*parts: str) -> str:
    """Join the parts with single spaces, skipping null and empty ones; null if none remain."""
    return text(f"concat_ws(' ', {', '.join(text(part) for part in parts)})")


def json_fields(document: str, struct_type: str) -> str:
    """Parse JSON text that is known to be an object into a struct."""
    return f"from_json({document}, '{struct_type}', {_JSON_OPTIONS})"


def json_object(document: str, struct_type: str) -> str:
    """Parse arbitrary text into a struct; null unless it is exactly one JSON object that matches the schema."""
    # Spark stops parsing after the first value. The wrapper's last key is only reached if there is no trailing content.
    wrapped = f"""'{{"object":' || {document} || ',"complete":true}}'"""
    parsed = json_fields(
        wrapped, f"struct<object:{struct_type},complete:boolean,unreadable:string>"
    )
    return f"get(transform(array({parsed}), p -> if(p.complete AND p.unreadable IS NULL, p.object, NULL)), 0)"
