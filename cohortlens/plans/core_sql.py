"""Reference SQL (DuckDB dialect) for the report jobs in :mod:`cohortlens.plans.core`.

Each constant states, independently of the Spark code, what one job returns,
over the raw tables registered as views under their own names
(``installments`` and so on).  The tests run both and compare the results.
The parsing rules are written here with DuckDB's own functions (regular
expression gates and ``strptime``), not by mirroring the Spark expressions.
"""

from __future__ import annotations

# White space of every kind, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def money_sql(x: str) -> str:
    """Lenient money text -> DECIMAL(18,4); signs are dropped, junk is NULL."""
    s = f"regexp_replace({trim_ws_sql(x)}, '[, \\-–—−]', '', 'g')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {s} IN ('', '.') THEN CAST(0 AS DECIMAL(18,4)) "
        rf"WHEN regexp_full_match({s}, '\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END)"
    )


def date_sql(x: str) -> str:
    """Date text -> TIMESTAMP by the three accepted formats; NULL otherwise."""
    t = trim_ws_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y') END)"
    )


def asset_id_sql(x: str) -> str:
    t = trim_ws_sql(x)
    return f"(CASE WHEN {t} IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN NULL ELSE {t} END)"


def mob_sql(o: str, p: str) -> str:
    return f"(CAST((year({p}) - year({o})) * 12 + month({p}) - month({o}) AS INTEGER))"


def reason_sql(o: str = "origination_date", p: str = "payment_date", adv: str = "total_advance") -> str:
    return (
        f"(CASE WHEN {o} IS NULL THEN 'Unparseable Origination_Date' "
        f"WHEN {p} IS NULL THEN 'Unparseable Payment_Date' "
        f"WHEN {p} = TIMESTAMP '1970-01-01 00:00:00' THEN 'Sentinel / Epoch Payment_Date (1970-01-01)' "
        f"WHEN {p} < {o} THEN 'Payment_Date before Origination_Date' "
        f"WHEN {mob_sql(o, p)} > 24 THEN 'Months on Book > 24 — likely data entry error' "
        f"WHEN {adv} IS NULL OR {adv} <= 0 THEN 'Missing or non-positive Total_Advance' END)"
    )


def parsed_columns_sql(src: str) -> str:
    """SELECT list typing the nine ledger columns of ``src``."""
    return (
        f"{asset_id_sql(f'{src}.asset_id')} AS asset_id, "
        f"{date_sql(f'{src}.origination_date')} AS origination_date, "
        f"{money_sql(f'{src}.total_advance')} AS total_advance, "
        f"{money_sql(f'{src}.total_emi')} AS total_emi, "
        f"{date_sql(f'{src}.payment_date')} AS payment_date, "
        f"{money_sql(f'{src}.payment_amount')} AS payment_amount, "
        f"{src}.receipt_no AS receipt_no, CAST({src}.branch_id AS BIGINT) AS branch_id, "
        f"{src}.remarks AS remarks"
    )


LEDGER = "asset_id, origination_date, total_advance, total_emi, payment_date, payment_amount, receipt_no, branch_id, remarks"


def ledger_ctes(source: str = "installments") -> str:
    """CTEs from a raw ledger to cleaned rows, asset register, capital and curves."""
    return f"""
parsed AS (SELECT {parsed_columns_sql('r')} FROM {source} r),
distinct_rows AS (SELECT DISTINCT * FROM parsed),
labelled AS (
  SELECT {LEDGER.replace('payment_amount,', "CASE WHEN reason IS NULL THEN COALESCE(payment_amount, 0) ELSE payment_amount END AS payment_amount,")},
         reason AS exclusion_reason,
         CASE WHEN reason IS NULL THEN {mob_sql('origination_date', 'payment_date')} END AS months_on_book,
         CASE WHEN reason IS NULL THEN strftime(origination_date, '%Y-%m') END AS cohort
  FROM (SELECT *, {reason_sql()} AS reason FROM distinct_rows)),
cleaned AS (SELECT {LEDGER}, months_on_book, cohort FROM labelled WHERE exclusion_reason IS NULL),
excluded AS (SELECT {LEDGER}, exclusion_reason FROM labelled WHERE exclusion_reason IS NOT NULL),
register AS (
  SELECT asset_id, cohort, total_advance, total_emi, branch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY origination_date, payment_date, total_advance,
                                 total_emi NULLS FIRST, branch_id NULLS FIRST) AS rn
    FROM cleaned WHERE asset_id IS NOT NULL) WHERE rn = 1),
capital AS (
  SELECT cohort, count(*) AS asset_count, CAST(sum(total_advance) AS DOUBLE) AS cohort_total_advance
  FROM register GROUP BY cohort),
cells AS (
  SELECT cohort, months_on_book, CAST(sum(payment_amount) AS DOUBLE) AS period_collections
  FROM cleaned WHERE payment_amount > 0 GROUP BY cohort, months_on_book),
spine AS (
  SELECT cohort, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS months_on_book
  FROM (SELECT cohort, min(months_on_book) AS lo, max(months_on_book) AS hi FROM cells GROUP BY cohort)),
dense AS (
  SELECT s.cohort, s.months_on_book, COALESCE(c.period_collections, 0.0) AS period_collections,
         c.period_collections IS NULL AS is_gap
  FROM spine s LEFT JOIN cells c ON s.cohort = c.cohort AND s.months_on_book = c.months_on_book),
moic AS (
  SELECT cohort, months_on_book, period_collections, cohort_total_advance,
         period_collections / cohort_total_advance AS payment_moic,
         cumulative_collections,
         cumulative_collections / cohort_total_advance AS cumulative_moic,
         cumulative_collections / cohort_total_advance - 1.0 AS net_moic
  FROM (SELECT d.*, k.cohort_total_advance,
               sum(d.period_collections) OVER (PARTITION BY d.cohort ORDER BY d.months_on_book
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_collections
        FROM dense d LEFT JOIN capital k ON d.cohort = k.cohort)),
kpis AS (
  SELECT cohort, sum(period_collections) AS total_collected, max(months_on_book) AS max_months_on_book,
         max(cumulative_moic) AS max_cumulative_moic, max(net_moic) AS max_net_moic,
         avg(payment_moic) AS avg_payment_moic, max(months_on_book) AS latest_mob,
         arg_max(cumulative_moic, months_on_book) AS latest_cumulative_moic,
         arg_max(payment_moic, months_on_book) AS latest_payment_moic,
         min(CASE WHEN cumulative_moic >= 1.0 THEN months_on_book END) AS months_to_breakeven,
         min(CASE WHEN cumulative_moic >= 1.3 THEN months_on_book END) AS months_to_target_1_3x
  FROM moic GROUP BY cohort),
summary AS (
  SELECT c.cohort, c.asset_count, c.cohort_total_advance, k.total_collected, k.max_months_on_book,
         k.max_cumulative_moic, k.max_net_moic, k.avg_payment_moic,
         k.latest_mob, k.latest_cumulative_moic, k.months_to_breakeven, k.months_to_target_1_3x
  FROM capital c LEFT JOIN kpis k ON c.cohort = k.cohort),
insights AS (
  SELECT *, row_number() OVER (ORDER BY latest_cumulative_moic DESC NULLS LAST,
                                        collection_share_pct DESC NULLS LAST, cohort) AS insight_rank
  FROM (SELECT *,
          100 * total_collected / sum(total_collected) OVER () AS collection_share_pct,
          100 * cohort_total_advance / sum(cohort_total_advance) OVER () AS advance_share_pct,
          CASE WHEN latest_cumulative_moic >= 1.3 THEN 'Beyond target'
               WHEN latest_cumulative_moic >= 1.0 THEN 'Recovered' ELSE 'Below breakeven' END AS recovery_status,
          COALESCE(latest_mob >= 12, false) AS seasoned_12m
        FROM summary))
"""


def _with(body: str, source: str = "installments") -> str:
    return f"WITH {ledger_ctes(source)}\n{body}"


_RAW_MONEY_TEXTS = """
SELECT 'total_advance' AS column_name, total_advance AS money_text FROM installments
UNION ALL SELECT 'total_emi', total_emi FROM installments
UNION ALL SELECT 'payment_amount', payment_amount FROM installments"""

_RAW_DATE_TEXTS = """
SELECT 'origination_date' AS column_name, origination_date AS date_text FROM installments
UNION ALL SELECT 'payment_date', payment_date FROM installments"""

PARSE_MONEY_SQL = f"""
SELECT money_text, {money_sql('money_text')} AS amount
FROM (SELECT DISTINCT money_text FROM ({_RAW_MONEY_TEXTS}) WHERE money_text IS NOT NULL)"""

PARSE_DATES_SQL = f"""
SELECT date_text, {date_sql('date_text')} AS parsed
FROM (SELECT DISTINCT date_text FROM ({_RAW_DATE_TEXTS}) WHERE date_text IS NOT NULL)"""

MONEY_PARSE_FAILURES_SQL = f"""
SELECT column_name, money_text, count(*) AS row_count FROM ({_RAW_MONEY_TEXTS})
WHERE money_text IS NOT NULL AND {money_sql('money_text')} IS NULL
GROUP BY column_name, money_text"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT column_name, date_text, count(*) AS row_count FROM ({_RAW_DATE_TEXTS})
WHERE date_text IS NOT NULL AND {date_sql('date_text')} IS NULL
GROUP BY column_name, date_text"""

DEDUPE_LEDGER_SQL = f"""
WITH parsed AS (SELECT {parsed_columns_sql('r')} FROM installments r)
SELECT {LEDGER}, count(*) AS copies FROM parsed GROUP BY ALL"""

MONTHS_ON_BOOK_SQL = f"""
SELECT origination_date, payment_date, {mob_sql('origination_date', 'payment_date')} AS months_on_book,
       strftime(origination_date, '%Y-%m') AS cohort
FROM (SELECT DISTINCT {date_sql('origination_date')} AS origination_date, {date_sql('payment_date')} AS payment_date
      FROM installments)
WHERE origination_date IS NOT NULL AND payment_date IS NOT NULL"""

LOAD_AND_CLEAN_SQL = _with("SELECT * FROM labelled")
EXCLUDED_ROWS_SQL = _with("SELECT * FROM excluded")
CLEANED_INSTALLMENTS_SQL = _with("SELECT * FROM cleaned")

CLEANING_AUDIT_SQL = _with("""
SELECT (SELECT count(*) FROM installments) AS raw_rows,
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM distinct_rows) AS duplicate_rows,
       (SELECT count(*) FROM excluded) AS excluded_rows,
       (SELECT count(*) FROM cleaned) AS cleaned_rows,
       (SELECT count(DISTINCT cohort) FROM cleaned) AS cohorts,
       (SELECT count(DISTINCT asset_id) FROM cleaned) AS assets""")

EXCLUSION_BREAKDOWN_SQL = _with("""
SELECT exclusion_reason, row_count,
       CAST(row_number() OVER (ORDER BY row_count DESC, exclusion_reason) AS INTEGER) AS rank
FROM (SELECT exclusion_reason, count(*) AS row_count FROM excluded GROUP BY exclusion_reason)""")

ASSET_REGISTER_SQL = _with("SELECT asset_id, cohort, total_advance FROM register")
COHORT_CAPITAL_SQL = _with("SELECT * FROM capital")
PERIOD_COLLECTIONS_SQL = _with("SELECT * FROM cells")
DENSE_COLLECTIONS_SQL = _with("SELECT * FROM dense")
MOIC_TABLE_SQL = _with("SELECT * FROM moic")

COHORT_SUMMARY_SQL = _with("""
SELECT cohort, asset_count, cohort_total_advance, total_collected, max_months_on_book,
       max_cumulative_moic, max_net_moic, avg_payment_moic FROM summary""")


def _matrix_sql(value: str) -> str:
    cols = ", ".join(
        f"max(CASE WHEN months_on_book = {k} THEN {value} END) AS mob_{k}" for k in range(25)
    )
    return _with(f"SELECT cohort, {cols} FROM moic GROUP BY cohort")


CUMULATIVE_MOIC_MATRIX_SQL = _matrix_sql("cumulative_moic")
PAYMENT_MOIC_MATRIX_SQL = _matrix_sql("payment_moic")

LATEST_POSITION_SQL = _with("""
SELECT cohort, latest_mob, latest_cumulative_moic, latest_payment_moic FROM kpis""")

THRESHOLD_CROSSINGS_SQL = _with("""
SELECT cohort, months_to_breakeven, months_to_target_1_3x FROM kpis""")

EXECUTIVE_INSIGHTS_SQL = _with("""
SELECT cohort, recovery_status, seasoned_12m, latest_mob, latest_cumulative_moic, months_to_breakeven,
       months_to_target_1_3x, collection_share_pct, advance_share_pct, max_cumulative_moic,
       CAST(insight_rank AS INTEGER) AS insight_rank
FROM insights""")

PORTFOLIO_SUMMARY_SQL = _with("""
SELECT * FROM (VALUES
  ('Portfolio Recovery Rate',
   (SELECT round_even(COALESCE(sum(total_collected), 0) / sum(cohort_total_advance), 4) FROM insights), 'x'),
  ('Recovered Cohort Share',
   (SELECT round_even(COALESCE(sum(collection_share_pct) FILTER (WHERE latest_cumulative_moic >= 1.0), 0), 2)
    FROM insights), '% of collections'),
  ('Top-3 Cohort Share',
   (SELECT round_even(COALESCE(sum(collection_share_pct) FILTER (WHERE insight_rank <= 3), 0), 2)
    FROM insights), '% of collections'),
  ('Seasoned Cohorts (12M+)', (SELECT CAST(count(*) FILTER (WHERE seasoned_12m) AS DOUBLE) FROM insights), 'cohorts'),
  ('Cohorts Above 1.0x',
   (SELECT CAST(count(*) FILTER (WHERE latest_cumulative_moic >= 1.0) AS DOUBLE) FROM insights), 'cohorts'),
  ('Cohorts Above 1.3x',
   (SELECT CAST(count(*) FILTER (WHERE latest_cumulative_moic >= 1.3) AS DOUBLE) FROM insights), 'cohorts')
) AS t(metric, value, unit)""")

CURVE_DIAGNOSTICS_SQL = _with("""
SELECT count(DISTINCT cohort) AS cohorts, max(months_on_book) AS max_months_on_book,
       max(cumulative_moic) AS max_cumulative_moic,
       arg_min(cohort, (-cumulative_moic, cohort)) FILTER (WHERE cumulative_moic IS NOT NULL) AS best_cohort,
       min(net_moic) AS min_net_moic, max(net_moic) AS max_net_moic,
       arg_min(cohort, (-net_moic, cohort)) FILTER (WHERE net_moic IS NOT NULL) AS best_net_cohort
FROM moic""")

CURVE_SERIES_SQL = _with("""
SELECT m.cohort, m.months_on_book, m.cumulative_moic, m.net_moic, CAST(i.cohort_index AS INTEGER) AS cohort_index
FROM moic m JOIN (SELECT cohort, row_number() OVER (ORDER BY cohort) AS cohort_index
                  FROM (SELECT DISTINCT cohort FROM moic)) i ON m.cohort = i.cohort""")

MOIC_HEATMAP_SQL = _with("""
SELECT c.cohort, a.months_on_book, m.cumulative_moic
FROM (SELECT DISTINCT cohort FROM moic) c
CROSS JOIN (SELECT DISTINCT months_on_book FROM moic) a
LEFT JOIN moic m ON m.cohort = c.cohort AND m.months_on_book = a.months_on_book""")

RECOVERY_RANKING_SQL = _with("""
SELECT cohort, max_cumulative_moic, total_collected, cohort_total_advance,
       total_collected - cohort_total_advance AS recovery_spread,
       COALESCE(max_cumulative_moic >= 1.0, false) AS recovered,
       CAST(row_number() OVER (ORDER BY max_cumulative_moic ASC NULLS LAST, cohort) AS INTEGER) AS ranking_position
FROM summary""")

DASHBOARD_KPIS_SQL = _with("""
SELECT (SELECT count(DISTINCT cohort) FROM moic) AS cohorts_on_curve,
       (SELECT sum(total_collected) / sum(cohort_total_advance) FROM summary) AS recovery_rate,
       (SELECT arg_min(cohort, (-latest_cumulative_moic, cohort)) FILTER (WHERE latest_cumulative_moic IS NOT NULL)
        FROM insights) AS best_cohort,
       (SELECT max(latest_cumulative_moic) FROM insights) AS best_cohort_moic,
       (SELECT arg_min(cohort, (-total_collected, cohort)) FILTER (WHERE total_collected IS NOT NULL)
        FROM summary) AS top_collector_cohort,
       (SELECT avg(max_cumulative_moic) FROM summary) AS mean_peak_moic,
       (SELECT max(months_on_book) FROM moic) AS peak_mob""")

COHORT_CURVE_SLICE_SQL = _with("""
SELECT cohort, months_on_book, cumulative_moic, net_moic, payment_moic,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY months_on_book) AS INTEGER) AS step
FROM moic WHERE cohort IN ('2024-01', '2024-07', '2025-01')""")

LEDGER_PREVIEW_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY asset_id NULLS LAST, payment_date NULLS LAST, origination_date NULLS LAST,
                                        payment_amount NULLS LAST, total_advance NULLS LAST,
                                        receipt_no NULLS LAST) AS INTEGER) AS position,
       asset_id, origination_date, total_advance, payment_date, payment_amount, receipt_no, months_on_book, cohort
FROM cleaned
ORDER BY position
LIMIT 10""")

VINTAGE_REPORT_SQL = _with("""
SELECT 'cleaned_installments' AS table_name, count(*) AS row_count FROM cleaned
UNION ALL SELECT 'excluded_rows', count(*) FROM excluded
UNION ALL SELECT 'moic_table', count(*) FROM moic
UNION ALL SELECT 'cohort_summary', count(*) FROM summary
UNION ALL SELECT 'executive_insights', count(*) FROM insights
UNION ALL SELECT 'cumulative_moic_matrix', count(DISTINCT cohort) FROM moic
UNION ALL SELECT 'payment_moic_matrix', count(DISTINCT cohort) FROM moic
UNION ALL SELECT 'portfolio_summary', 6""")
