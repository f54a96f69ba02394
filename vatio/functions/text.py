"""Meter history text fields and house ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement in a CSV export: a decimal number written with a dot.  NA
# markers and anything else (a decimal comma, words) are no number.
CSV_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A decimal number, as accepted in the panel column and in house ids.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"

# Panel column words, matched after trimming and lower-casing.
PANEL_TRUE_WORDS = ["true", "t", "yes", "y"]
PANEL_FALSE_WORDS = ["false", "f", "no", "n"]


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def csv_number(text: Column) -> Column:
    """CSV measurement text to DOUBLE; null for NA markers and bad text."""
    return F.when(text.rlike(CSV_NUMBER), strip_ws(text).try_cast("double"))


def panel_flag(text: Column) -> Column:
    """CSV panel column to BOOLEAN by its text: true/t/yes/y and non-zero
    numbers are true, false/f/no/n and zero are false, the rest is null."""
    word = F.lower(strip_ws(text))
    number = F.when(word.rlike(DECIMAL_TEXT), word.try_cast("double"))
    return (
        F.when(word.isin(*PANEL_TRUE_WORDS), F.lit(True))
        .when(word.isin(*PANEL_FALSE_WORDS), F.lit(False))
        .when(number.isNotNull(), number != 0)
    )


def canonical_house_id(text: Column) -> Column:
    """Trim a house id; a decimal number with an integral value (1234.0)
    becomes that integer's plain text.  Other forms stay as they are."""
    trimmed = strip_ws(text)
    # Decided on the text: a cast would round 5.00000000001 to 5.
    whole = F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?0*|\.0+)$"), F.regexp_extract(trimmed, r"^([+-]?[0-9]*)", 1))
    number = F.when(whole.rlike("[0-9]"), whole.try_cast("decimal(38,0)")).when(whole.isNotNull(), F.lit(0))
    return F.coalesce(number.cast("string"), trimmed)


def numeric_house_value(text: Column) -> Column:
    """The numeric value of a house id whose trimmed text is a decimal
    number, for ordering ids as numbers; null otherwise."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
