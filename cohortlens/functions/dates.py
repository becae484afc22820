"""Date parsing, months on book and cohort labels.

Accepted date texts, after trimming white space of every kind:

* ``yyyy-MM-dd``                (midnight)
* ``yyyy-MM-dd HH:mm:ss``       (the time is kept)
* ``M/d/yyyy``                  (month first, one or two digits)

Impossible dates (``2025-02-30``) and every other text give null.  The text
is rewritten to a canonical ``yyyy-MM-dd[ HH:mm:ss]`` form, kept only when it
matches that form exactly, and cast to ``timestamp_ntz``: a wall-clock value
that does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import trim_whitespace

# Month-first dates; single digits are padded before the rewrite.
_ONE_DIGIT_MONTH = r"^([0-9])/"
_ONE_DIGIT_DAY = r"^([0-9]{2})/([0-9])/"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# The canonical form accepted after the rewrite.
CANONICAL = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
)


def canonical_date_text(col: Column | str) -> Column:
    """The canonical ``yyyy-MM-dd[ HH:mm:ss]`` text of a date, or null.

    Only texts containing ``/`` go through the month-first rewrite, so the
    common ISO case costs one trim and one pattern check.
    """
    t = trim_whitespace(col)
    padded = F.regexp_replace(F.regexp_replace(t, _ONE_DIGIT_MONTH, "0$1/"), _ONE_DIGIT_DAY, "$1/0$2/")
    iso = F.when(F.instr(t, "/") > 0, F.regexp_replace(padded, _US_DATE, "$3-$1-$2")).otherwise(t)
    return F.when(iso.rlike(CANONICAL), iso)


def parse_date(col: Column | str) -> Column:
    """Parse a date text column into ``timestamp_ntz``; null when invalid."""
    return canonical_date_text(col).try_cast("timestamp_ntz")


def months_on_book(origination: Column | str, payment: Column | str) -> Column:
    """Calendar-month boundaries between two timestamps; days and times ignored.

    31 January -> 7 February is 1 and 1 February -> 28 February is 0.  Unlike
    ``months_between`` this counts month boundaries, as vintage curves need.
    """
    o = F.col(origination) if isinstance(origination, str) else origination
    p = F.col(payment) if isinstance(payment, str) else payment
    return ((F.year(p) - F.year(o)) * 12 + F.month(p) - F.month(o)).cast("int")


def cohort_label(origination: Column | str) -> Column:
    """Origination month as ``yyyy-MM``; sorts chronologically as text."""
    o = F.col(origination) if isinstance(origination, str) else origination
    return F.date_format(o, "yyyy-MM")


def month_label(ts: Column | str) -> Column:
    """Calendar month of any timestamp as ``yyyy-MM``."""
    return cohort_label(ts)
