"""Asset id cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import trim_whitespace

# Texts that exports use for a missing asset id.
MISSING_ID_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "None"]


def clean_asset_id(col: Column | str) -> Column:
    """Trim white space; null when nothing is left or the text is a null token."""
    t = trim_whitespace(col)
    return F.when((t == "") | t.isin(*MISSING_ID_TOKENS), F.lit(None).cast("string")).otherwise(t)
