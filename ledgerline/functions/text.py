"""Text cleaning expressions.

Feeds arrive as untrimmed text.  Spark's one-argument ``trim`` strips only
spaces, while the feeds also carry tabs, so every job trims both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every text value.
BLANK_CHARS = " \t"

# Placeholder spellings that the card feed uses for "no value" (exact case).
CARD_PLACEHOLDERS = ["", "NULL", "null", "N/A", "NA"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(col_(c), F.lit(BLANK_CHARS))


def blank_to_null(c: str | Column) -> Column:
    """Trim; an empty result becomes NULL."""
    return F.nullif(strip(c), F.lit(""))


def placeholders_to_null(c: str | Column, placeholders: list[str] = CARD_PLACEHOLDERS) -> Column:
    """Trim; a placeholder spelling (exact case) becomes NULL."""
    s = strip(c)
    return F.when(s.isin(placeholders), F.lit(None).cast("string")).otherwise(s)


def first_upper(c: str | Column) -> Column:
    """First character upper case, the rest lower case (``mALE`` -> ``Male``)."""
    s = col_(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
