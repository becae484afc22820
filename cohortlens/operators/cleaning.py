"""Load, type, deduplicate and validate an installment ledger.

The ledger arrives as text.  ``parse_ledger`` types it with column
expressions; ``dedupe_ledger`` collapses rows equal after parsing (nulls equal
to nulls) and counts the copies; ``label_ledger`` attaches the first
validation rule each distinct row breaks, or its months on book and cohort.
The split into cleaned and excluded rows is then a pair of filters over the
labelled rows, so both outputs come from one deduplication shuffle.

Rules, in priority order (the labels are report data and must not change):

1. origination date unparseable;
2. payment date unparseable;
3. payment date equal to the epoch sentinel 1970-01-01 00:00:00;
4. payment date before origination (times included);
5. months on book above ``max_mob`` (24 by default; 24 itself is valid);
6. advance null or not positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    clean_asset_id,
    cohort_label,
    months_on_book,
    parse_date,
    parse_money,
)
from cohortlens.sources.tables import LEDGER_COLUMNS

MAX_MOB = 24

MONEY_COLUMNS = ["total_advance", "total_emi", "payment_amount"]
DATE_COLUMNS = ["origination_date", "payment_date"]

# Exclusion labels, in rule order.
REASON_ORIGINATION = "Unparseable Origination_Date"
REASON_PAYMENT_DATE = "Unparseable Payment_Date"
REASON_EPOCH = "Sentinel / Epoch Payment_Date (1970-01-01)"
REASON_BEFORE_ORIGINATION = "Payment_Date before Origination_Date"
REASON_ADVANCE = "Missing or non-positive Total_Advance"


def mob_reason(max_mob: int = MAX_MOB) -> str:
    """Label of the months-on-book rule; it embeds the limit and an em dash."""
    return f"Months on Book > {max_mob} — likely data entry error"


def reasons(max_mob: int = MAX_MOB) -> list[str]:
    return [
        REASON_ORIGINATION,
        REASON_PAYMENT_DATE,
        REASON_EPOCH,
        REASON_BEFORE_ORIGINATION,
        mob_reason(max_mob),
        REASON_ADVANCE,
    ]


def epoch() -> Column:
    """The sentinel payment date 1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def extra_columns(df: DataFrame) -> list[str]:
    """Columns beyond the nine ledger columns; they pass through unchanged."""
    return [c for c in df.columns if c not in LEDGER_COLUMNS]


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Type the ledger: money as ``decimal(18,4)``, dates as ``timestamp_ntz``.

    ``asset_id`` is trimmed and null tokens become null; ``branch_id`` becomes
    a number; receipt and remarks stay as they are.  Extra columns follow the
    nine ledger columns unchanged.
    """
    present = set(raw.columns)

    def column(name: str, type_name: str = "string"):
        # Optional columns (receipt, branch, remarks) may be absent from an export.
        return F.col(name) if name in present else F.lit(None).cast(type_name)

    typed = {
        "asset_id": clean_asset_id(F.col("asset_id").cast("string")),
        "origination_date": parse_date("origination_date"),
        "total_advance": parse_money("total_advance"),
        "total_emi": parse_money("total_emi"),
        "payment_date": parse_date("payment_date"),
        "payment_amount": parse_money("payment_amount"),
        "receipt_no": column("receipt_no").cast("string"),
        "branch_id": column("branch_id").try_cast("bigint"),
        "remarks": column("remarks").cast("string"),
    }
    extras = extra_columns(raw)
    return raw.select(*[typed[c].alias(c) for c in LEDGER_COLUMNS], *extras)


def dedupe_ledger(parsed: DataFrame) -> DataFrame:
    """One row per distinct parsed row with ``copies``, the rows collapsed into it.

    Grouping treats nulls as equal.  The aggregate runs partially on the map
    side, so exact repeats shrink before the shuffle, and the shuffle is
    hash-partitioned on every column, so no single asset can skew it.
    """
    return parsed.groupBy(*parsed.columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_ledger(parsed: DataFrame) -> DataFrame:
    """The distinct parsed rows, without copy counts."""
    return parsed.distinct()


def exclusion_reason(max_mob: int = MAX_MOB) -> Column:
    """Label of the first validation rule a parsed row breaks, else null."""
    o = F.col("origination_date")
    p = F.col("payment_date")
    adv = F.col("total_advance")
    return (
        F.when(o.isNull(), F.lit(REASON_ORIGINATION))
        .when(p.isNull(), F.lit(REASON_PAYMENT_DATE))
        .when(p == epoch(), F.lit(REASON_EPOCH))
        .when(p < o, F.lit(REASON_BEFORE_ORIGINATION))
        .when(months_on_book(o, p) > max_mob, F.lit(mob_reason(max_mob)))
        .when(adv.isNull() | (adv <= 0), F.lit(REASON_ADVANCE))
    )


def label_ledger(distinct: DataFrame, max_mob: int = MAX_MOB) -> DataFrame:
    """Attach ``exclusion_reason``; on valid rows also fill and derive.

    Valid rows get a null payment turned into 0, ``months_on_book`` and
    ``cohort``; excluded rows keep a null payment and get neither.
    """
    reason = exclusion_reason(max_mob)
    valid = reason.isNull()
    filled_payment = (
        F.when(valid, F.coalesce(F.col("payment_amount"), F.lit(0).cast("decimal(18,4)")))
        .otherwise(F.col("payment_amount"))
    )
    return distinct.select(
        *[filled_payment.alias(c) if c == "payment_amount" else F.col(c) for c in distinct.columns],
        reason.alias("exclusion_reason"),
        F.when(valid, months_on_book("origination_date", "payment_date")).alias("months_on_book"),
        F.when(valid, cohort_label("origination_date")).alias("cohort"),
    )


def excluded_rows(labelled: DataFrame) -> DataFrame:
    """Distinct rows that break a rule, with the label of the first one."""
    cols = [c for c in labelled.columns if c not in ("months_on_book", "cohort", "copies")]
    return labelled.where(F.col("exclusion_reason").isNotNull()).select(*cols)


def cleaned_installments(labelled: DataFrame) -> DataFrame:
    """Distinct valid rows with months on book and cohort."""
    cols = [c for c in labelled.columns if c not in ("exclusion_reason", "copies")]
    return labelled.where(F.col("exclusion_reason").isNull()).select(*cols)


def load_and_clean(parsed: DataFrame, max_mob: int = MAX_MOB) -> DataFrame:
    """Every distinct parsed row with its exclusion reason or cohort and age."""
    return label_ledger(distinct_ledger(parsed), max_mob)


def cleaning_audit(counted: DataFrame, max_mob: int = MAX_MOB) -> DataFrame:
    """Counts of what cleaning did, from the deduplicated rows with ``copies``.

    raw = duplicates + excluded + cleaned holds by construction.
    """
    labelled = label_ledger(counted, max_mob)
    is_clean = F.col("exclusion_reason").isNull()
    return labelled.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(~is_clean).cast("bigint").alias("excluded_rows"),
        F.count_if(is_clean).cast("bigint").alias("cleaned_rows"),
        F.count_distinct(F.when(is_clean, F.col("cohort"))).alias("cohorts"),
        F.count_distinct(F.when(is_clean, F.col("asset_id"))).alias("assets"),
    )


def exclusion_breakdown(excluded: DataFrame) -> DataFrame:
    """Excluded rows per reason, ranked most frequent first, ties by reason."""
    counts = excluded.groupBy("exclusion_reason").agg(F.count(F.lit(1)).alias("row_count"))
    # At most six reasons, so a single-partition window is harmless here.
    w = Window.orderBy(F.desc("row_count"), F.asc("exclusion_reason"))
    return counts.select("exclusion_reason", "row_count", F.row_number().over(w).alias("rank"))


def _text_columns(raw: DataFrame, columns: list[str], text_name: str) -> DataFrame:
    """Long form ``(column_name, <text_name>)`` of the given raw text columns."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return raw.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, {text_name})"))


def money_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null money text with its parsed amount."""
    texts = _text_columns(raw, MONEY_COLUMNS, "money_text").where(F.col("money_text").isNotNull())
    return texts.select("money_text").distinct().select(
        "money_text", parse_money("money_text").alias("amount")
    )


def date_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its parsed timestamp."""
    texts = _text_columns(raw, DATE_COLUMNS, "date_text").where(F.col("date_text").isNotNull())
    return texts.select("date_text").distinct().select("date_text", parse_date("date_text").alias("parsed"))


def money_parse_failures(raw: DataFrame) -> DataFrame:
    """Money texts that do not parse, per column, with their row counts."""
    texts = _text_columns(raw, MONEY_COLUMNS, "money_text")
    bad = texts.where(F.col("money_text").isNotNull() & parse_money("money_text").isNull())
    return bad.groupBy("column_name", "money_text").agg(F.count(F.lit(1)).alias("row_count"))


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Date texts that do not parse, per column, with their row counts."""
    texts = _text_columns(raw, DATE_COLUMNS, "date_text")
    bad = texts.where(F.col("date_text").isNotNull() & parse_date("date_text").isNull())
    return bad.groupBy("column_name", "date_text").agg(F.count(F.lit(1)).alias("row_count"))


def date_pairs(raw: DataFrame) -> DataFrame:
    """Distinct parsed (origination, payment) pairs with unfloored age and cohort."""
    pairs = raw.select(
        parse_date("origination_date").alias("origination_date"),
        parse_date("payment_date").alias("payment_date"),
    ).where(F.col("origination_date").isNotNull() & F.col("payment_date").isNotNull())
    return pairs.distinct().select(
        "origination_date",
        "payment_date",
        months_on_book("origination_date", "payment_date").alias("months_on_book"),
        cohort_label("origination_date").alias("cohort"),
    )
