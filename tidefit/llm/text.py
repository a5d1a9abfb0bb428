"""Column expressions on a document's ``text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any non-alphanumeric ASCII character.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def text_or_empty() -> Column:
    """Return the text, with null replaced by an empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text, with invalid UTF-8 bytes replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text).alias("text_hash")


def word_keys() -> Column:
    """Return a comparison key for each run of letters, digits and non-ASCII characters, ignoring case for A-Z only.

    ``lower`` alone would also lowercase other alphabets, and ``translate`` is several times slower, so the
    UTF-8 bytes are decoded as Latin-1 first. Outside A-Z, ``lower`` then changes only lead bytes and never
    makes two characters collide. Keys of non-ASCII words are therefore suitable for comparison but not display.
    """
    lowercased = F.lower(F.decode(text_or_empty().cast("binary"), "ISO-8859-1"))
    return F.array_remove(F.split(lowercased, f"{WORD_SEPARATOR_PATTERN}+"), "")
