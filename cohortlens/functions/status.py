"""Servicing status text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import trim_whitespace

# Servicing statuses after normalisation.
STATUSES = ["active", "closed", "written_off", "repossessed"]


def normalise_status(col: Column | str) -> Column:
    """Trim, lower-case and join inner words with ``_``.

    ``' Written Off'``, ``'WRITTEN_OFF'`` and ``'written_off '`` all become
    ``'written_off'``.
    """
    t = F.lower(trim_whitespace(col))
    return F.regexp_replace(t, " +", "_")
