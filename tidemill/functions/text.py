"""Normalize log messages so that those differing only in their IDs compare equal."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole word containing a digit. The lookbehind and possessive quantifiers keep matching linear.
_WORD_WITH_DIGIT = r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+"


def mask_numbers(text: Column, mask: str) -> Column:
    """Collapse spaces, replace words containing a digit with ``mask``, and lowercase A-Z."""
    normalized = F.trim(F.regexp_replace(text, r"[ \t\r]+", " "))
    masked = F.regexp_replace(normalized, _WORD_WITH_DIGIT, mask)
    return F.translate(masked, string.ascii_uppercase, string.ascii_lowercase)


def extract_error_pattern(message: Column) -> Column:
    """Return an error's normalized first line (no stack trace), with numbers masked as ``#``."""
    return mask_numbers(F.substring_index(F.coalesce(message, F.lit("")), "\n", 1), "#")
