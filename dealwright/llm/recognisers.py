"""PII recognisers, each with a regex that finds candidate spans, a validator, and context words.

Patterns use possessive quantifiers and never restart inside a run that failed to match, so they take linear time and
constant stack space on any input. They find the same leftmost, non-overlapping matches as their unoptimised forms.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.llm.expressions import matches, total


@dataclass(frozen=True)
class Recogniser:
    """Detection and scoring rules for one PII type.

    ``pattern`` is a Java regex whose matches must be at least two characters long and contain no control characters.
    ``confirms`` validates each match, and ``score`` is the base score of a valid one. Nearby words from ``supporting``
    raise the score and words from ``opposing`` lower it; both are given in lowercase. If ``always_reported`` is set,
    valid matches are reported regardless of score. ``needs`` is a prefilter regex: ``pattern`` runs only if ``needs``
    finds a match in the text after everything except digits, ``@`` and ``+`` is stripped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = ""
    always_reported: bool = False
    needs: str = ""


def passes_luhn(number: Column) -> Column:
    """Check whether the number ends in a valid Luhn check digit (ISO/IEC 7812)."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        total(F.transform(F.reverse(matches(number, "[0-9]")), weight_digit)) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has a valid mod-97 checksum (ISO 7064).

    After moving the first four characters to the end and mapping letters to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(matches(rotated, "[0-9A-Z]"), F.lit(0), update_remainder) == 1


def _has_digit_count(text: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]+", "")).between(
        min_digits, max_digits
    )


def _is_card(number: Column) -> Column:
    return _has_digit_count(number, 13, 19) & passes_luhn(number)


def _is_phone(number: Column) -> Column:
    return _has_digit_count(number, 9, 15)


def _is_ip(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_issued_ssn(number: Column) -> Column:
    return ~number.rlike("^(?:000|666|9)|-00-|0000$")


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Context words in English, German, French and Spanish.
_PHONE_KEYWORDS = "call cell fax mobile phone tel telephone handy telefon portable tél téléphone móvil teléfono"
_NON_PII_KEYWORDS = "invoice isbn order serial sku tracking bestellung rechnung commande facture factura pedido"

# PII types that can be identified by format alone, without supporting context.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.7,
        "contact email mail mailto write kontakt courriel contacto correo",
        "clone scp ssh",
        always_reported=True,
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        0.5,
        "address client host ip login server adresse serveur dirección servidor",
        "build chapter release section version kapitel chapitre versión",
        always_reported=True,
        needs="[0-9]{4}",
    ),
    Recogniser(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.6,
        "amex card credit cvv debit mastercard visa karte kreditkarte carte tarjeta",
        _NON_PII_KEYWORDS,
        always_reported=True,
        needs="[0-9]{13}",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.6,
        _PHONE_KEYWORDS,
        _NON_PII_KEYWORDS,
        always_reported=True,
        needs=r"\+[0-9]{9}",
    ),
)

RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        f"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_PATTERN})(?![0-9A-Za-z])",
        passes_mod_97,
        0.75,
        "account bank bic iban transfer konto überweisung compte virement cuenta transferencia",
        "serial sku tracking",
        needs="[0-9]{2}",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        _is_issued_ssn,
        0.3,
        "security social ssn taxpayer",
        _NON_PII_KEYWORDS,
        needs="[0-9]{9}",
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ ./-].)[0-9]{1,4}+\)?(?:[ /-][0-9]{2,8}+)++(?!\w)",
        _is_phone,
        0.25,
        _PHONE_KEYWORDS,
        _NON_PII_KEYWORDS,
        needs="[0-9]{9}",
    ),
)
