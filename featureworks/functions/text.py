"""Text parsing for listing feeds and key formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Property-type keywords, tried in this order as case-sensitive substrings of the title.
PROPERTY_KEYWORDS = ("cabin", "house", "apartment", "villa", "chalet")
OTHER_PROPERTY = "other"

# Default listing date for missing or unreadable date text.
DEFAULT_LISTING_DATE = "1900-01-01"

# Date layouts accepted in listing feeds: ISO and US month/day/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text holding a plain decimal number as a double; anything else is NULL.

    ``try_cast`` alone would also accept ``'12d'``, ``'NaN'`` and padded text, so the
    text is checked against :data:`DECIMAL_PATTERN` first.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def parse_money(c) -> Column:
    """Price text such as ``$1,234.50`` as dollars: drop every ``$`` and comma, then parse."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def parse_listing_date(c, default: str = DEFAULT_LISTING_DATE) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy`` naming a real date, as midnight; else the default.

    Parsing is strict: ``2023-02-30`` and ``2023-6-1`` fall to the default, and blanks
    around the text are not removed.
    """
    c = _col(c)
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso, us, F.lit(default).cast("date")).cast("timestamp_ntz")


def first_integer(c, default: float = 0.0) -> Column:
    """The first run of ASCII digits as a number (``'1.5 beds'`` gives 1); else ``default``."""
    digits = F.regexp_extract(_col(c), "[0-9]+", 0)
    return F.coalesce(F.when(digits != "", digits.cast("double")), F.lit(default))


def keyword_classify(
    c,
    keywords=PROPERTY_KEYWORDS,
    default: str = OTHER_PROPERTY,
    case_sensitive: bool = True,
) -> Column:
    """The first keyword found as a substring of the text, in rule order; else ``default``."""
    text = _col(c) if case_sensitive else F.lower(_col(c))
    out = F.lit(default)
    for kw in reversed(keywords):
        probe = kw if case_sensitive else kw.lower()
        out = F.when(text.contains(probe), F.lit(kw)).otherwise(out)
    return out


def customer_key(c) -> Column:
    """Integer id as a customer key: ``CUST_`` and at least three digits (7 gives CUST_007)."""
    return F.format_string("CUST_%03d", _col(c))
