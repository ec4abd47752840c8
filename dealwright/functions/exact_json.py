"""Lossless extraction of JSON values as strings.

With a string target type, ``from_json`` rounds fractional numbers to double precision, and makes a string containing
JSON indistinguishable from nested JSON. Variants avoid both problems, but reject duplicate keys, reorder keys and
still round numbers with an exponent. These two rare kinds of value are therefore tagged with sentinels before
parsing, and the sentinels are stripped afterwards. Each function takes and returns a SQL expression.
"""

_SENTINEL = "dealwright-6f1c0b7e52a94d38-"
_NUMBER_MARK = f"{_SENTINEL}n"
_STRING_MARK = f"{_SENTINEL}s"

# An opening brace or bracket, literal or Unicode-escaped.
_OPENING_BRACKET = r"(?:[{\[]|\\u00[57][bB])"

# A double preserves any number with up to 15 digits and an exponent of at most two digits.
_HIGH_PRECISION_NUMBER = r"-?+(?:[\d.]{17}|[\d.]{16}[eE]|[\d.]++[eE][+-]?+\d{3})"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SKIP_TO_HIGH_PRECISION_NUMBER = rf"""(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_HIGH_PRECISION_NUMBER}){_JSON_NUMBER})*+"""


def has_high_precision_number(document: str) -> str:
    """Cheaply check for numbers that could lose precision as doubles, with no false negatives and few false positives."""
    return rf"{document} RLIKE r'[:,\[]\s*+{_HIGH_PRECISION_NUMBER}'"


def add_sentinels(document: str) -> str:
    """Quote high-precision numbers, and prefix them and any strings that start like JSON with a sentinel."""
    numbers_tagged = rf"""regexp_replace({document}, r'\G({_SKIP_TO_HIGH_PRECISION_NUMBER})({_JSON_NUMBER})', '$1"{_NUMBER_MARK}$2"')"""
    fully_tagged = f"""regexp_replace({numbers_tagged}, r'"(?={_OPENING_BRACKET})', '"{_STRING_MARK}')"""
    may_need_sentinels = rf"""{document} RLIKE r'[:,\[](?!"[^{{\[\\])\s*+(?:"{_OPENING_BRACKET}|{_HIGH_PRECISION_NUMBER})'"""
    return f"if({may_need_sentinels}, {fully_tagged}, {document})"


def strip_sentinels(value: str) -> str:
    """Restore the original text of a value parsed as a string from the output of :func:`add_sentinels`."""
    sentinel_pattern = f'"{_NUMBER_MARK}([^"]*)"|{_NUMBER_MARK}|{_STRING_MARK}'
    return f"if(contains({value}, '{_SENTINEL}'), regexp_replace({value}, '{sentinel_pattern}', '$1'), {value})"


def json_to_map(document: str) -> str:
    """Parse a JSON object into a map of strings, keeping nested arrays and objects as compact JSON."""
    return f"transform_values(from_json({add_sentinels(document)}, 'map<string,string>'), (k, v) -> {strip_sentinels('v')})"
