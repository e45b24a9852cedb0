"""Column expressions shared by the corpus operators: words of a text, word hashes, text identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word, ignoring letter case."""
    return F.transform(words_of(F.lower(text)), lambda w: F.xxhash64(w))


def text_key(text: Column) -> Column:
    """The MD5 digest in hexadecimal: an identity of the exact text; NULL counts as the empty text."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))
