"""Column expressions that read texts and split them into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]+"


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty strings."""
    return F.array_remove(F.split(text, separator), "")


def hash_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """Return a 64-bit hash of each lowercased word."""
    return F.transform(
        split_words(F.lower(text), separator), lambda word: F.xxhash64(word)
    )
