"""Decoding expressions for raw device bytes, numeric text and JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import WHITESPACE_CLASS

# An optionally signed run of decimal digits.
INTEGER_TEXT = r"[+-]?[0-9]+"
# A finite decimal number, optionally signed, with an optional fraction and exponent.
NUMBER_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Stands for a U+FFFD of the text itself; private-use characters no device sends.
HELD_REPLACEMENT = "\uF8FE\uF8FF\uF8FE"


def _padded(core: str) -> str:
    """Whole-text pattern: ``core`` as group 1, surrounded only by white space."""
    return f"^{WHITESPACE_CLASS}*({core}){WHITESPACE_CLASS}*\\z"


def utf8_or_null(raw: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(raw.cast("string"))


def utf8_dropping_invalid(raw: Column) -> Column:
    """Bytes as text with every invalid UTF-8 sequence removed.

    Spark marks those with U+FFFD, so one that the text itself has is set aside meanwhile.
    """
    held = F.replace(raw.cast("string"), F.lit("\uFFFD"), F.lit(HELD_REPLACEMENT))
    valid = F.replace(F.make_valid_utf8(held), F.lit("\uFFFD"), F.lit(""))
    return F.replace(valid, F.lit(HELD_REPLACEMENT), F.lit("\uFFFD"))


def strict_int(text: Column) -> Column:
    """Integer value of ``text`` when, stripped, it is a signed digit run that fits in 32 bits.

    Each decoder references its input once, so the optimizer never has to copy the expression
    into pushed-down filters.
    """
    return F.regexp_extract(text, _padded(INTEGER_TEXT), 1).try_cast("int")


def number_or_null(text: Column) -> Column:
    """Stripped finite number text as a double, else null."""
    return F.regexp_extract(text, _padded(NUMBER_TEXT), 1).try_cast("double")


def lenient_int(text: Column) -> Column:
    """Finite number text truncated toward zero to a 32-bit integer, else null."""
    return number_or_null(text).try_cast("int")
