"""The Snowball stemming algorithm for Russian, as native regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VOWEL = "[аеиоуыэюя]"
_NON_VOWEL = "[^аеиоуыэюя]"

# The classes of endings that the published algorithm defines. Each has the endings that count anywhere, and
# those that count only after the letters а and я.
ENDINGS = {
    "gerund": ("ив ивши ившись ыв ывши ывшись", "в вши вшись"),
    "adjective": (
        "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
        "",
    ),
    "participle": ("ивш ывш ующ", "ем нн вш ющ щ"),
    "reflexive": ("ся сь", ""),
    "verb": (
        "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю",
        "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    ),
    "noun": (
        "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я",
        "",
    ),
    "superlative": ("ейш ейше", ""),
    "derivational": ("ост ость", ""),
}


def _ending_pattern(kind: str) -> str:
    """A pattern for any ending of one class."""
    anywhere, after_a = ENDINGS[kind]
    return f"(?:{'|'.join([*anywhere.split(), *[f'(?<=[ая]){ending}' for ending in after_a.split()]])})"


# A noun ending is only removed if no adjective or verb ending is, even where it would be the longer one.
_ADJECTIVE_OR_VERB = f"(?:{_ending_pattern('participle')}?{_ending_pattern('adjective')}|{_ending_pattern('verb')}){_ending_pattern('reflexive')}?$"
_NOUN = f"(?!.{{1,3}}{_ADJECTIVE_OR_VERB}){_ending_pattern('noun')}{_ending_pattern('reflexive')}?$"

# The steps, as (pattern, replacement) on the part of a word after its first vowel. A pattern is anchored
# at the end, so its leftmost match is the longest ending.
_STEPS = (
    (
        f"{_ending_pattern('gerund')}$|{_ADJECTIVE_OR_VERB}|{_NOUN}|{_ending_pattern('reflexive')}$",
        "",
    ),
    ("и$", ""),
    (
        f"^({_VOWEL}*+{_NON_VOWEL}++{_VOWEL}++{_NON_VOWEL}.*){_ending_pattern('derivational')}$",
        "$1",
    ),
    (
        f"(?:(?<=н)н{_ending_pattern('superlative')}?|{_ending_pattern('superlative')}|ь)$",
        "",
    ),
)
_THROUGH_FIRST_VOWEL = f"^{_NON_VOWEL}*{_VOWEL}?"


def fold_yo(text: str | Column) -> Column:
    """Read ё as е, since most Russian writing does not tell them apart."""
    return F.replace(text, F.lit("ё"), F.lit("е"))


def russian_stem(token: str | Column) -> Column:
    """The stem of a lower-case token without ё. It is always a beginning of the token."""
    rest = F.regexp_replace(token, _THROUGH_FIRST_VOWEL, "")
    for pattern, replacement in _STEPS:
        rest = F.regexp_replace(rest, pattern, replacement)
    return F.concat(F.regexp_extract(token, _THROUGH_FIRST_VOWEL, 0), rest)
