"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def words(*texts: str | Column) -> Column:
    """Extract maximal runs of Unicode letters and digits, preserving case. Null texts yield no tokens.

    Lowercase after tokenizing, not before: lowercasing can introduce combining marks, which would split a word.
    """
    return F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(_TOKEN_PATTERN), 0)


def tokenize(*texts: str | Column) -> Column:
    """Split the texts with :func:`words` and lowercase each token."""
    return F.transform(words(*texts), lambda word: F.lower(word))


def has_letter(token: str | Column) -> Column:
    """Check whether the token contains a letter; false for purely numeric tokens."""
    return F.rlike(token, F.lit(r"\p{L}"))
