"""Lenient money parsing for ledger exports.

Rules:

1. trim white space of every kind;
2. delete every comma, ASCII space and dash (hyphen, en dash, em dash,
   minus sign) - so signs are lost and a reversal counts as a collection;
3. an empty rest, or a lone ``.``, is 0 (an unpaid slot);
4. a plain number (optional ``+``, digits with an optional fraction or a bare
   fraction, optional exponent) becomes ``decimal(18,4)``, rounded half-up;
5. anything else, and values of 1e14 or more, is null.

Decimals keep sums exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import trim_whitespace

MONEY_TYPE = "decimal(18,4)"

# Characters removed inside a money text: comma, space, hyphen, en dash,
# em dash, minus sign.
REMOVED_CHARS = ", -\u2013\u2014\u2212"

# What is left must be a plain decimal number.
PLAIN_NUMBER = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?$"


def strip_money_text(col: Column | str) -> Column:
    """The text left after trimming and removing separators and dashes."""
    return F.translate(trim_whitespace(col), REMOVED_CHARS, "")


def parse_money(col: Column | str) -> Column:
    """Parse a money text column into ``decimal(18,4)``; null when unreadable.

    Trimming and removal use character sets (no regex); one regular
    expression checks that the rest is a plain number before the cast.
    """
    rest = strip_money_text(col)
    return (
        F.when(rest.isin("", "."), F.lit(0).cast(MONEY_TYPE))
        .when(rest.rlike(PLAIN_NUMBER), rest.try_cast(MONEY_TYPE))
    )


def has_leading_dash(col: Column | str) -> Column:
    """True when the trimmed text starts with a dash and contains a digit."""
    t = trim_whitespace(col)
    return t.rlike("^[\\-\u2013\u2014\u2212].*[0-9]")
