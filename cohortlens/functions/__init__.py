"""Column expressions shared by every job; all are Spark built-ins, no UDFs."""

from cohortlens.functions.dates import cohort_label, months_on_book, parse_date
from cohortlens.functions.ids import clean_asset_id
from cohortlens.functions.money import parse_money
from cohortlens.functions.status import normalise_status
from cohortlens.functions.text import trim_whitespace

__all__ = [
    "clean_asset_id",
    "cohort_label",
    "months_on_book",
    "normalise_status",
    "parse_date",
    "parse_money",
    "trim_whitespace",
]
