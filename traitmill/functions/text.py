"""Normalization and tokenization of user-entered text. "Space" always means U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from traitmill.functions import as_column


def null_if_empty(text: str | Column) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return when(text != "", text)


def trim_to_null(text: str | Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(trim(text))


def single_spaced(text: str | Column) -> Column:
    return regexp_replace(text, " {2,}", " ")


def normalize_email(text: str | Column) -> Column:
    """Trim and lowercase an email for matching. Return null unless it has exactly one @."""
    return when(as_column(text).rlike(r"\A[^@]*@[^@]*\z"), lower(trim(text)))


def extract_terms(text: str | Column) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
