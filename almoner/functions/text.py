"""Tokenize mission statements into words."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, lit, split, translate

# A single translate pass lowercases ASCII letters and maps ASCII whitespace to spaces.
# Punctuation has no counterpart in the second string, so it is removed.
_TRANSLATE_FROM = string.ascii_uppercase + string.whitespace + string.punctuation
_TRANSLATE_TO = string.ascii_lowercase + " " * len(string.whitespace)


def words(text: Column | str) -> Column:
    """All words of a text in order: "Non-profit, KIDS!" gives nonprofit and kids.

    Digits and characters outside ASCII stay as they are. A null text has no words.
    """
    normalized = translate(coalesce(text, lit("")), _TRANSLATE_FROM, _TRANSLATE_TO)
    return array_remove(split(normalized, " "), "")


def leading_words(text: Column | str, length: int) -> Column:
    """Split text into words and truncate to the model's input ``length``."""
    return F.slice(words(text), 1, length)
