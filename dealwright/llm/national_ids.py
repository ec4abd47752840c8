"""Optional PII recognisers for national ID numbers. To enable, pass ``(*RECOGNISERS, *NATIONAL_ID_RECOGNISERS)``.

Between 1% and 10% of arbitrary numbers also pass these checksums. Each recogniser's base score is therefore below
the default threshold, and a match is reported only near a context keyword for that ID type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwright.llm.expressions import matches, total
from dealwright.llm.recognisers import Recogniser

# Spanish DNI/NIE check letters, indexed by remainder.
_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_NO_CONTEXT_SCORE = 0.3


def passes_mod_11_10(number: Column) -> Column:
    """Return whether the last digit is a valid ISO 7064 MOD 11,10 check digit."""

    def update_checksum(acc: Column, digit: Column) -> Column:
        return (F.when(acc == 0, 10).otherwise(acc) * 2 % 11 + digit.cast("int")) % 10

    return F.aggregate(matches(number, "[0-9]"), F.lit(5), update_checksum) == 1


def _passes_spanish_checksum(number: Column) -> Column:
    """Validate a DNI/NIE check letter. The leading X, Y or Z of an NIE (foreigner ID) maps to 0, 1 or 2."""
    remainder = F.translate(F.substring(number, 1, 8), "XYZ", "012").cast("int") % len(
        _CHECK_LETTERS
    )
    return number.endswith(F.substring(F.lit(_CHECK_LETTERS), remainder + 1, 1))


def _passes_french_checksum(number: Column) -> Column:
    """Validate NIR check digits. The Corsican department codes 2A and 2B map to 19 and 18."""
    for search, replacement in ((" ", ""), ("2A", "19"), ("2B", "18")):
        number = F.replace(number, F.lit(search), F.lit(replacement))
    return (
        F.substring(number, 1, 13).cast("long") % 97
        + F.substring(number, 14, 2).cast("int")
        == 97
    )


def _passes_russian_checksum(number: Column) -> Column:
    digits = F.slice(matches(number, "[0-9]"), 1, 9)
    weighted_sum = total(
        F.transform(digits, lambda digit, i: digit.cast("int") * (9 - i))
    )
    return weighted_sum % 101 % 100 == F.substring(number, -2, 2).cast("int")


NATIONAL_ID_RECOGNISERS = (
    Recogniser(
        "german_tax_id",
        r"(?<!\w)[1-9][0-9](?: ?[0-9]{3}){3}(?!\w)",
        passes_mod_11_10,
        _NO_CONTEXT_SCORE,
        "identifikationsnummer idnr steuer steueridentifikationsnummer",
        "bestellung rechnung",
        needs="[0-9]{11}",
    ),
    Recogniser(
        "french_nir",
        r"(?<!\w)[12](?: ?[0-9]{2}){2} ?(?:[0-9]{2}|2[AB])(?: ?[0-9]{3}){2} ?[0-9]{2}(?!\w)",
        _passes_french_checksum,
        _NO_CONTEXT_SCORE,
        "insee nir sécu sociale vitale",
        "commande facture",
        needs="[0-9]{14}",
    ),
    Recogniser(
        "spanish_dni",
        r"(?<!\w)[0-9XYZ][0-9]{7}-?[A-Z](?!\w)",
        _passes_spanish_checksum,
        _NO_CONTEXT_SCORE,
        "dni identidad nie nif",
        "factura pedido",
        needs="[0-9]{7}",
    ),
    Recogniser(
        "russian_snils",
        r"(?<![\w-])[0-9]{3}(?:-[0-9]{3}){2}[ -][0-9]{2}(?!-?\w)",
        _passes_russian_checksum,
        _NO_CONTEXT_SCORE,
        "snils снилс страховой",
        "артикул заказ",
        needs="[0-9]{11}",
    ),
)
