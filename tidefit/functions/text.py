"""Column expressions for extracting substrings from free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.functions.values import recode

# The look-behind and the possessive quantifier keep the search linear on very long words.
_WORD_BEFORE_PERIOD_PATTERN = r"(?<![A-Za-z])([A-Za-z]++)\."


def extract_word_before_period(text: Column, replacements: Mapping[str, str]) -> Column:
    """Extract and recode the first run of ASCII letters directly before a period.

    Returns '' if there is no match and null for null input.

    Words in ``replacements`` are usually matched by a map lookup that is several times faster than
    the regex. Include common words, most frequent first, even if they map to themselves.
    """
    if not all(word.isascii() and word.isalpha() for word in replacements):
        raise ValueError("only words of ASCII letters can be recoded")
    last_word = F.substring_index(F.substring_index(text, ".", 1), " ", -1)
    lookup_result = F.try_element_at(
        complex_literal(dict(replacements), "map<string,string>"), last_word
    )
    regex_result = recode(
        F.regexp_extract(text, _WORD_BEFORE_PERIOD_PATTERN, 1), replacements
    )
    return F.coalesce(F.when(text.contains("."), lookup_result), regex_result)


def extract_text_before(text: Column, separator: str) -> Column:
    """Return the trimmed text before the first separator, or null if it is empty or there is no separator."""
    prefix = F.trim(F.substring_index(text, separator, 1))
    return F.when(text.contains(separator), F.nullif(prefix, F.lit("")))
