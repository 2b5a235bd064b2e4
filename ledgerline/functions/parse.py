"""Typed parsing of text values, with rescue of values that fail their type.

Rules shared by every feed:

* a value is trimmed of spaces and tabs before parsing; blank parses to NULL;
* dates are ``yyyy-MM-dd`` and times ``yyyy-MM-dd HH:mm:ss`` (UTC); invalid
  calendar values fail;
* numbers are plain decimal text: digit grouping (``12,500.00``), currency
  signs, ``NaN`` or ``Infinity`` fail;
* booleans accept true/false, t/f, yes/no, y/n and 1/0 in any case.

A non-blank value whose parse gives NULL has *failed* its type; landing keeps
the raw text of such values in ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_, strip

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Plain decimal number text, with an optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole number text with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Accepted boolean spellings (compared lower-cased).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def parse_timestamp(c: str | Column) -> Column:
    return F.try_to_timestamp(strip(c), F.lit(TIMESTAMP_FORMAT))


def parse_date(c: str | Column) -> Column:
    return F.try_to_date(strip(c), DATE_FORMAT)


def parse_double(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Decimal of the given shape; extra places round half up, overflow fails."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_boolean(c: str | Column) -> Column:
    s = F.lower(strip(c))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


_PARSERS = {
    "timestamp": parse_timestamp,
    "date": parse_date,
    "double": parse_double,
    "int": parse_int,
    "boolean": parse_boolean,
}


def parse_as(c: str | Column, type_name: str) -> Column:
    """Parse text ``c`` as ``type_name`` (timestamp, date, double, int,
    boolean or decimal(p,s)); NULL when it does not parse."""
    t = type_name.lower().replace(" ", "")
    if t.startswith("decimal("):
        p, s = t[len("decimal("):-1].split(",")
        return parse_decimal(c, int(p), int(s))
    return _PARSERS[t](c)


def failed_parse(raw: str | Column, parsed: Column) -> Column:
    """True when ``raw`` is non-blank but its parse is NULL (never NULL itself)."""
    r = col_(raw)
    return F.coalesce(r.isNotNull() & (strip(r) != F.lit("")) & parsed.isNull(), F.lit(False))
