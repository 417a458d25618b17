"""Text expressions: white-space stripping, sentence splitting and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII white space, the information separators
# U+001C..U+001F, NEL, NO-BREAK SPACE and the Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Sentences end at every maximal run of full stops and exclamation marks.
SENTENCE_BREAK = r"[.!]+"

# A word is a maximal run of Unicode letters, Unicode digits and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, line breaks and Unicode spaces included."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def sentence_array(text: Column) -> Column:
    """Array of stripped, non-empty sentences of ``text``; empty array for null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK, -1)
    stripped = F.transform(pieces, strip_ws)
    return F.filter(stripped, lambda s: F.length(s) > 0)


def word_array(sentence: Column) -> Column:
    """Lower-cased words of ``sentence`` in order."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), 0)
