"""Reference SQL (DuckDB dialect) for the jobs in :mod:`cohortlens.plans.analysis`.

Written over the raw tables registered as views under their own names.  The
ledger CTEs (parsing, cleaning, register, capital, curves) are shared with
:mod:`cohortlens.plans.core_sql`.
"""

from __future__ import annotations

from cohortlens.plans.core_sql import (
    LEDGER,
    date_sql,
    ledger_ctes,
    money_sql,
    parsed_columns_sql,
    reason_sql,
    trim_ws_sql,
)


def _with(body: str, source: str = "installments") -> str:
    return f"WITH {ledger_ctes(source)},\n{STATUS_CTES}\n{body}"


def _with_tail(tail: str) -> str:
    """Like ``_with`` for a body that starts with more CTEs (``, name AS (...)``)."""
    return f"WITH {ledger_ctes()},\n{STATUS_CTES}{tail}"


def _norm_status(x: str) -> str:
    return f"regexp_replace(lower({trim_ws_sql(x)}), ' +', '_', 'g')"


STATUS_CTES = f"""
norm_status AS (SELECT asset_id, status_at, recorded_at, {_norm_status('status')} AS status,
                       product, plan FROM asset_status),
latest_status AS (
  SELECT asset_id, status, status_at, recorded_at, status_changes FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id
                                 ORDER BY status_at DESC, recorded_at DESC, status DESC NULLS LAST) AS rn,
           count(DISTINCT (status_at, status)) OVER (PARTITION BY asset_id) AS status_changes
    FROM norm_status) WHERE rn = 1),
assets_status AS (
  SELECT r.*, CASE WHEN s.asset_id IS NULL THEN 'missing' ELSE s.status END AS status
  FROM register r LEFT JOIN latest_status s ON r.asset_id = s.asset_id),
asset_coll AS (
  SELECT asset_id, COALESCE(sum(payment_amount) FILTER (WHERE payment_amount > 0), 0) AS collected,
         count(*) FILTER (WHERE payment_amount > 0) AS paid_rows,
         max(months_on_book) FILTER (WHERE payment_amount > 0) AS last_paid_mob
  FROM cleaned WHERE asset_id IS NOT NULL GROUP BY asset_id)
"""

LATEST_ASSET_STATUS_SQL = _with("SELECT * FROM latest_status")

STATUS_MIX_BY_COHORT_SQL = _with("""
SELECT cohort, status, count(*) AS assets, CAST(sum(total_advance) AS DOUBLE) AS advance
FROM assets_status GROUP BY cohort, status""")

WRITEOFF_RATE_BY_COHORT_SQL = _with("""
SELECT cohort, count(*) AS assets,
       count(*) FILTER (WHERE status = 'written_off') AS written_off,
       count(*) FILTER (WHERE status = 'repossessed') AS repossessed,
       (count(*) FILTER (WHERE status = 'written_off')) / count(*) AS writeoff_rate,
       CAST(COALESCE(sum(total_advance) FILTER (WHERE status IN ('written_off', 'repossessed')), 0) AS DOUBLE)
         AS loss_advance
FROM assets_status GROUP BY cohort""")

COLLECTIONS_BY_STATUS_SQL = _with("""
SELECT status, count(*) AS assets, CAST(sum(total_advance) AS DOUBLE) AS advance,
       CAST(COALESCE(sum(c.collected), 0) AS DOUBLE) AS collected,
       CAST(COALESCE(sum(c.collected), 0) AS DOUBLE) / CAST(sum(total_advance) AS DOUBLE) AS moic_to_date
FROM assets_status a LEFT JOIN asset_coll c ON a.asset_id = c.asset_id GROUP BY status""")

LEDGER_STATUS_RECONCILIATION_SQL = _with("""
SELECT category, count(*) FILTER (WHERE cat = category) AS assets
FROM (SELECT CASE WHEN l.asset_id IS NOT NULL AND s.asset_id IS NOT NULL THEN 'both'
                  WHEN l.asset_id IS NOT NULL THEN 'ledger_only' ELSE 'status_only' END AS cat
      FROM (SELECT DISTINCT asset_id FROM parsed WHERE asset_id IS NOT NULL) l
      FULL JOIN (SELECT DISTINCT asset_id FROM asset_status) s ON l.asset_id = s.asset_id)
CROSS JOIN (VALUES ('both'), ('ledger_only'), ('status_only')) AS c(category)
GROUP BY category""")

_PRODUCT_COHORT_SUMMARY_TAIL = """
, attr AS (
  SELECT a.asset_id, p.product, q.plan FROM (SELECT DISTINCT asset_id FROM asset_status) a
  LEFT JOIN (SELECT asset_id, arg_max(product, (status_at, recorded_at, product)) AS product
             FROM asset_status WHERE product IS NOT NULL GROUP BY asset_id) p ON a.asset_id = p.asset_id
  LEFT JOIN (SELECT asset_id, arg_max(plan, (status_at, recorded_at, plan)) AS plan
             FROM asset_status WHERE plan IS NOT NULL GROUP BY asset_id) q ON a.asset_id = q.asset_id),
reg AS (SELECT r.asset_id, r.cohort, r.total_advance, t.product, t.plan
        FROM register r LEFT JOIN attr t ON r.asset_id = t.asset_id),
cap AS (SELECT product, plan, cohort, count(*) AS asset_count, sum(total_advance) AS advance
        FROM reg GROUP BY ALL),
col AS (SELECT g.product, g.plan, c.cohort, sum(c.payment_amount) AS collected
        FROM cleaned c LEFT JOIN reg g ON c.asset_id = g.asset_id
        WHERE c.payment_amount > 0 GROUP BY ALL)
SELECT COALESCE(cap.product, col.product) AS product, COALESCE(cap.plan, col.plan) AS plan,
       COALESCE(cap.cohort, col.cohort) AS cohort,
       COALESCE(asset_count, 0) AS asset_count, CAST(COALESCE(advance, 0) AS DOUBLE) AS advance,
       CAST(COALESCE(collected, 0) AS DOUBLE) AS collected,
       CAST(COALESCE(collected, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(advance, 0) AS DOUBLE), 0) AS moic_to_date
FROM cap FULL JOIN col ON cap.product IS NOT DISTINCT FROM col.product
  AND cap.plan IS NOT DISTINCT FROM col.plan AND cap.cohort IS NOT DISTINCT FROM col.cohort"""


def _curves_by(key_rows: str, key_reg: str, key: str) -> str:
    """MOIC curves per (key, cohort): rows grouped by their own key, assets by their first row's."""
    return f"""
, g_cells AS (SELECT {key_rows} AS k, cohort, months_on_book, CAST(sum(payment_amount) AS DOUBLE) AS pc
              FROM cleaned WHERE payment_amount > 0 GROUP BY ALL),
g_cap AS (SELECT {key_reg} AS k, cohort, CAST(sum(total_advance) AS DOUBLE) AS adv FROM register GROUP BY ALL),
g_spine AS (SELECT k, cohort, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS months_on_book
            FROM (SELECT k, cohort, min(months_on_book) AS lo, max(months_on_book) AS hi FROM g_cells GROUP BY ALL)),
g_dense AS (SELECT s.k, s.cohort, s.months_on_book, COALESCE(c.pc, 0.0) AS pc
            FROM g_spine s LEFT JOIN g_cells c ON s.k IS NOT DISTINCT FROM c.k AND s.cohort = c.cohort
                                             AND s.months_on_book = c.months_on_book)
SELECT k AS {key}, cohort, months_on_book, pc AS period_collections, adv AS cohort_total_advance,
       pc / adv AS payment_moic, cum AS cumulative_collections, cum / adv AS cumulative_moic,
       cum / adv - 1.0 AS net_moic
FROM (SELECT d.*, p.adv, sum(d.pc) OVER (PARTITION BY d.k, d.cohort ORDER BY d.months_on_book
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g_dense d LEFT JOIN g_cap p ON d.k IS NOT DISTINCT FROM p.k AND d.cohort = p.cohort)"""


def _band(x: str) -> str:
    return (f"(CASE WHEN {x} < 10000 THEN 'under_10k' WHEN {x} < 20000 THEN '10k_20k' "
            f"WHEN {x} < 50000 THEN '20k_50k' ELSE '50k_plus' END)")


MOIC_BY_BRANCH_SQL = _with_tail(_curves_by("branch_id", "branch_id", "branch_id"))
ADVANCE_BAND_CURVES_SQL = _with_tail(_curves_by(_band("total_advance"), _band("total_advance"), "advance_band"))

PRODUCT_COHORT_SUMMARY_SQL = _with_tail(_PRODUCT_COHORT_SUMMARY_TAIL)

BRANCH_LEAGUE_TABLE_SQL = _with("""
SELECT b.branch_id, b.branch_name, b.zone, COALESCE(s.assets, 0) AS assets, s.advance,
       CAST(COALESCE(c.collected, 0) AS DOUBLE) AS collected,
       CAST(COALESCE(c.collected, 0) AS DOUBLE) / s.advance AS recovery_rate,
       CAST(row_number() OVER (ORDER BY CAST(COALESCE(c.collected, 0) AS DOUBLE) / s.advance DESC NULLS LAST,
                                        b.branch_id) AS INTEGER) AS league_rank
FROM branches b
LEFT JOIN (SELECT branch_id, count(*) AS assets, CAST(sum(total_advance) AS DOUBLE) AS advance
           FROM register GROUP BY branch_id) s ON b.branch_id = s.branch_id
LEFT JOIN (SELECT branch_id, sum(payment_amount) AS collected FROM cleaned WHERE payment_amount > 0
           GROUP BY branch_id) c ON b.branch_id = c.branch_id""")

ZONE_CHANNEL_SUMMARY_SQL = _with_tail("""
, cap AS (SELECT b.zone, b.channel, r.cohort, count(*) AS asset_count, sum(r.total_advance) AS advance
          FROM register r LEFT JOIN branches b ON r.branch_id = b.branch_id GROUP BY ALL),
col AS (SELECT b.zone, b.channel, c.cohort, sum(c.payment_amount) AS collected
        FROM cleaned c LEFT JOIN branches b ON c.branch_id = b.branch_id WHERE c.payment_amount > 0 GROUP BY ALL)
SELECT COALESCE(cap.zone, col.zone) AS zone, COALESCE(cap.channel, col.channel) AS channel,
       COALESCE(cap.cohort, col.cohort) AS cohort, COALESCE(asset_count, 0) AS asset_count,
       CAST(COALESCE(advance, 0) AS DOUBLE) AS advance, CAST(COALESCE(collected, 0) AS DOUBLE) AS collected,
       CAST(COALESCE(collected, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(advance, 0) AS DOUBLE), 0) AS moic_to_date
FROM cap FULL JOIN col ON cap.zone IS NOT DISTINCT FROM col.zone AND cap.channel IS NOT DISTINCT FROM col.channel
  AND cap.cohort = col.cohort""")

ASSET_MOIC_SQL = _with("""
SELECT r.asset_id, r.cohort, CAST(r.total_advance AS DOUBLE) AS total_advance,
       CAST(r.total_emi AS DOUBLE) AS total_emi, CAST(COALESCE(c.collected, 0) AS DOUBLE) AS collected,
       COALESCE(c.paid_rows, 0) AS paid_rows, c.last_paid_mob,
       CAST(COALESCE(c.collected, 0) AS DOUBLE) / CAST(r.total_advance AS DOUBLE) AS asset_moic,
       CASE WHEN r.total_emi <> 0 THEN CAST(COALESCE(c.collected, 0) AS DOUBLE) / CAST(r.total_emi AS DOUBLE) END
         AS emi_paid_share
FROM register r LEFT JOIN asset_coll c ON r.asset_id = c.asset_id""")

ASSET_THRESHOLD_CROSSINGS_SQL = _with("""
SELECT r.asset_id, r.cohort,
       CAST(min(a.months_on_book) FILTER (WHERE a.running >= r.total_advance) AS INTEGER) AS months_to_breakeven,
       CAST(min(a.months_on_book) FILTER (WHERE a.running >= 1.3 * r.total_advance) AS INTEGER)
         AS months_to_target_1_3x
FROM register r LEFT JOIN (
  SELECT asset_id, months_on_book,
         sum(amount) OVER (PARTITION BY asset_id ORDER BY months_on_book) AS running
  FROM (SELECT asset_id, months_on_book, sum(payment_amount) AS amount FROM cleaned
        WHERE asset_id IS NOT NULL AND payment_amount > 0 GROUP BY ALL)) a ON r.asset_id = a.asset_id
GROUP BY r.asset_id, r.cohort""")

ASSET_CONFLICTS_SQL = _with("""
SELECT s.asset_id, s.cohorts, s.advances, s.row_count, r.cohort AS first_cohort, r.total_advance AS first_advance
FROM (SELECT asset_id, count(DISTINCT cohort) AS cohorts, count(DISTINCT total_advance) AS advances,
             count(*) AS row_count FROM cleaned WHERE asset_id IS NOT NULL GROUP BY asset_id) s
JOIN register r ON s.asset_id = r.asset_id WHERE s.cohorts > 1 OR s.advances > 1""")

MISSED_SLOT_STREAKS_SQL = _with_tail("""
, d AS (SELECT asset_id, CAST(payment_date AS DATE) AS due_date, bool_or(payment_amount > 0) AS paid
        FROM cleaned WHERE asset_id IS NOT NULL AND payment_date < TIMESTAMP '2026-07-01 00:00:00'
        GROUP BY ALL),
isl AS (SELECT asset_id, paid,
               sum(CAST(paid AS INTEGER)) OVER (PARTITION BY asset_id ORDER BY due_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
        FROM d),
runs AS (SELECT asset_id, max(n) AS longest FROM (SELECT asset_id, island, count(*) AS n FROM isl
                                                  WHERE NOT paid GROUP BY ALL) GROUP BY asset_id),
cnt AS (SELECT asset_id, count(*) AS due_dates, count(*) FILTER (WHERE NOT paid) AS unpaid_dates
        FROM d GROUP BY asset_id)
SELECT r.asset_id, COALESCE(c.due_dates, 0) AS due_dates, COALESCE(c.unpaid_dates, 0) AS unpaid_dates,
       COALESCE(u.longest, 0) AS longest_unpaid_run
FROM register r LEFT JOIN cnt c ON r.asset_id = c.asset_id LEFT JOIN runs u ON r.asset_id = u.asset_id""")

COLLECTION_EFFICIENCY_SQL = _with("""
SELECT r.cohort, r.emi_due, r.assets_without_emi, s.total_collected AS collected,
       CASE WHEN r.emi_due <> 0 THEN s.total_collected / r.emi_due END AS efficiency
FROM (SELECT cohort, CAST(sum(total_emi) AS DOUBLE) AS emi_due,
             count(*) FILTER (WHERE total_emi IS NULL) AS assets_without_emi FROM register GROUP BY cohort) r
LEFT JOIN summary s ON r.cohort = s.cohort""")

ORPHAN_PAYMENTS_SQL = _with("""
SELECT cohort, count(*) FILTER (WHERE asset_id IS NULL AND payment_amount > 0) AS payment_rows,
       CAST(sum(payment_amount) FILTER (WHERE asset_id IS NULL AND payment_amount > 0) AS DOUBLE) AS amount,
       100 * CAST(sum(payment_amount) FILTER (WHERE asset_id IS NULL AND payment_amount > 0) AS DOUBLE)
           / CAST(sum(payment_amount) FILTER (WHERE payment_amount > 0) AS DOUBLE) AS share_pct
FROM cleaned GROUP BY cohort
HAVING count(*) FILTER (WHERE asset_id IS NULL AND payment_amount > 0) > 0""")

COHORT_COVERAGE_GAPS_SQL = _with("""
SELECT COALESCE(c.cohort, p.cohort) AS cohort,
       CASE WHEN c.cohort IS NOT NULL THEN 'no_payments' ELSE 'no_assets' END AS gap,
       c.asset_count, c.cohort_total_advance, p.collected
FROM capital c FULL JOIN (SELECT cohort, sum(period_collections) AS collected FROM cells GROUP BY cohort) p
  ON c.cohort = p.cohort
WHERE c.cohort IS NULL OR p.cohort IS NULL""")

MOB_ROW_PROFILE_SQL = _with("""
SELECT months_on_book, count(*) AS rows, count(*) FILTER (WHERE payment_amount > 0) AS paid_rows,
       count(*) FILTER (WHERE payment_amount = 0) AS unpaid_rows, CAST(sum(payment_amount) AS DOUBLE) AS amount
FROM cleaned GROUP BY months_on_book""")

UNPAID_SLOT_RATES_SQL = _with("""
SELECT cohort, months_on_book, count(*) AS slots, count(*) FILTER (WHERE payment_amount = 0) AS unpaid,
       (count(*) FILTER (WHERE payment_amount = 0)) / count(*) AS unpaid_share
FROM cleaned GROUP BY cohort, months_on_book""")

SIGNED_PAYMENT_ROWS_SQL = f"""
SELECT cohort, count(*) AS row_count, CAST(sum(amount) AS DOUBLE) AS amount
FROM (SELECT strftime({date_sql('origination_date')}, '%Y-%m') AS cohort,
             {money_sql('payment_amount')} AS amount, {trim_ws_sql('payment_amount')} AS t
      FROM installments)
WHERE regexp_matches(t, '^[-–—−]') AND regexp_matches(t, '[0-9]') AND amount > 0
GROUP BY cohort"""

DUPLICATE_RECEIPTS_SQL = f"""
WITH d AS (SELECT DISTINCT {parsed_columns_sql('r')} FROM installments r)
SELECT receipt_no, count(*) AS distinct_rows, count(DISTINCT asset_id) AS assets,
       count(DISTINCT payment_amount) AS amounts
FROM d WHERE receipt_no IS NOT NULL GROUP BY receipt_no HAVING count(*) >= 2"""

EXCLUDED_BY_COHORT_SQL = _with("""
SELECT strftime(origination_date, '%Y-%m') AS cohort, exclusion_reason, count(*) AS row_count,
       CAST(COALESCE(sum(payment_amount), 0) AS DOUBLE) AS amount
FROM excluded GROUP BY ALL""")

MONTHLY_CASH_COLLECTIONS_SQL = _with("""
SELECT strftime(payment_date, '%Y-%m') AS payment_month, CAST(sum(payment_amount) AS DOUBLE) AS collections,
       count(*) AS payments, count(DISTINCT asset_id) AS paying_assets, count(DISTINCT cohort) AS cohorts
FROM cleaned WHERE payment_amount > 0 GROUP BY ALL""")

COHORT_RANK_AT_MOB_SQL = _with("""
SELECT cohort, months_on_book, cumulative_moic,
       CAST(row_number() OVER (PARTITION BY months_on_book ORDER BY cumulative_moic DESC, cohort) AS INTEGER)
         AS rank_at_mob,
       count(*) OVER (PARTITION BY months_on_book) AS cohorts_at_mob
FROM moic WHERE cumulative_moic IS NOT NULL""")

COHORT_VS_AVERAGE_CURVE_SQL = _with("""
SELECT cohort, months_on_book, cumulative_moic, avg(cumulative_moic) OVER (PARTITION BY months_on_book) AS average_moic,
       cumulative_moic - avg(cumulative_moic) OVER (PARTITION BY months_on_book) AS gap
FROM moic WHERE cumulative_moic IS NOT NULL""")

_CHAIN_LADDER_TAIL = """
, m AS (SELECT * FROM moic WHERE cumulative_moic IS NOT NULL),
f AS (SELECT a.months_on_book AS k, sum(b.cumulative_collections) / NULLIF(sum(a.cumulative_collections), 0) AS factor
      FROM m a JOIN m b ON a.cohort = b.cohort AND b.months_on_book = a.months_on_book + 1
      WHERE a.months_on_book < 24 GROUP BY a.months_on_book),
l AS (SELECT cohort, max(months_on_book) AS latest, arg_max(cumulative_moic, months_on_book) AS base
      FROM m GROUP BY cohort HAVING max(months_on_book) < 24),
steps AS (SELECT l.cohort, l.base, s.k, f.factor FROM l, LATERAL (SELECT unnest(range(l.latest, 24)) AS k) s
          LEFT JOIN f ON f.k = s.k),
proj AS (SELECT cohort, k + 1 AS months_on_book, factor,
                base * exp(sum(ln(factor)) OVER (PARTITION BY cohort ORDER BY k)) AS projected_cumulative_moic,
                max(CASE WHEN factor IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY cohort ORDER BY k) AS stopped
         FROM steps),
chain AS (SELECT cohort, CAST(months_on_book AS INTEGER) AS months_on_book, projected_cumulative_moic, factor
          FROM proj WHERE stopped = 0)"""

CHAIN_LADDER_PROJECTION_SQL = _with_tail(_CHAIN_LADDER_TAIL + "\nSELECT * FROM chain")

PROJECTED_BREAKEVEN_SQL = _with_tail(_CHAIN_LADDER_TAIL + """
SELECT a.cohort, CAST(COALESCE(a.actual, p.projected) AS INTEGER) AS months_to_breakeven,
       CASE WHEN a.actual IS NOT NULL THEN 'actual' WHEN p.projected IS NOT NULL THEN 'projected' END AS basis
FROM (SELECT cohort, min(months_on_book) FILTER (WHERE cumulative_moic >= 1.0) AS actual FROM m GROUP BY cohort) a
LEFT JOIN (SELECT cohort, min(months_on_book) FILTER (WHERE projected_cumulative_moic >= 1.0) AS projected
           FROM chain GROUP BY cohort) p ON a.cohort = p.cohort""")

AS_OF_MOIC_TABLE_SQL = "WITH " + ledger_ctes("installments").replace(
    "cleaned AS (SELECT {LEDGER}, months_on_book, cohort FROM labelled WHERE exclusion_reason IS NULL)".replace(
        "{LEDGER}", LEDGER),
    f"cleaned AS (SELECT {LEDGER}, months_on_book, cohort FROM labelled WHERE exclusion_reason IS NULL "
    "AND payment_date < TIMESTAMP '2025-07-01 00:00:00')",
) + "\nSELECT * FROM moic"

_FEED_PARSED = f"""
fparsed AS (SELECT f.delivery_id, f.received_at, f.file_name, {parsed_columns_sql('f')} FROM installment_feed f),
flabel AS (SELECT *, {reason_sql()} AS exclusion_reason FROM fparsed)"""

FEED_VALIDATION_SQL = f"""
WITH {_FEED_PARSED}
SELECT delivery_id, received_at, file_name,
       CASE WHEN exclusion_reason IS NULL THEN COALESCE(payment_amount, 0) ELSE payment_amount END AS payment_amount,
       exclusion_reason,
       CASE WHEN exclusion_reason IS NULL
            THEN CAST((year(payment_date) - year(origination_date)) * 12
                      + month(payment_date) - month(origination_date) AS INTEGER) END AS months_on_book,
       CASE WHEN exclusion_reason IS NULL THEN strftime(origination_date, '%Y-%m') END AS cohort
FROM flabel"""

FEED_REDELIVERY_DEDUPE_SQL = f"""
WITH {_FEED_PARSED}
SELECT min(delivery_id) AS first_delivery_id, min(received_at) AS first_received_at, count(*) AS deliveries,
       count(DISTINCT file_name) AS files
FROM fparsed GROUP BY {LEDGER}"""

FEED_FILE_AUDIT_SQL = f"""
WITH {_FEED_PARSED},
firsts AS (SELECT file_name, count(*) AS first_rows FROM (
             SELECT arg_min(file_name, delivery_id) AS file_name FROM fparsed GROUP BY {LEDGER}) GROUP BY file_name)
SELECT l.file_name, count(*) AS delivered_rows, count(*) - COALESCE(any_value(f.first_rows), 0) AS redelivered_rows,
       count(*) FILTER (WHERE exclusion_reason IS NOT NULL) AS invalid_rows,
       count(*) FILTER (WHERE exclusion_reason IS NULL AND
                        CAST(timezone('UTC', received_at) AS DATE) - CAST(payment_date AS DATE) > 30) AS late_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM flabel l LEFT JOIN firsts f ON l.file_name = f.file_name GROUP BY l.file_name"""

_UNION_SOURCE = "(SELECT * FROM installments UNION ALL SELECT " + LEDGER + " FROM installment_feed)"

_BEFORE = "WITH " + ledger_ctes("installments") + " SELECT * FROM moic"
_AFTER = "WITH " + ledger_ctes(_UNION_SOURCE) + " SELECT * FROM moic"

MOIC_RESTATEMENT_SQL = f"""
WITH before AS ({_BEFORE}),
after AS ({_AFTER})
SELECT COALESCE(b.cohort, a.cohort) AS cohort, COALESCE(b.months_on_book, a.months_on_book) AS months_on_book,
       b.period_collections AS period_collections_before, a.period_collections AS period_collections_after,
       b.cumulative_moic AS cumulative_moic_before, a.cumulative_moic AS cumulative_moic_after,
       NOT (b.period_collections IS NOT DISTINCT FROM a.period_collections
            AND b.cumulative_moic IS NOT DISTINCT FROM a.cumulative_moic) AS changed
FROM before b FULL JOIN after a ON b.cohort = a.cohort AND b.months_on_book = a.months_on_book"""

INCREMENTAL_LEDGER_REFRESH_SQL = "WITH " + ledger_ctes(_UNION_SOURCE) + "\nSELECT * FROM labelled"

ASSET_REGISTER_UPSERT_SQL = (
    "WITH " + ledger_ctes(_UNION_SOURCE) + """,
ledger_assets AS (
  SELECT DISTINCT a.asset_id FROM (SELECT * FROM (""" + "WITH " + ledger_ctes("installments") + """
                                   SELECT asset_id FROM register)) a)
SELECT r.asset_id, r.cohort, r.total_advance,
       CASE WHEN l.asset_id IS NOT NULL THEN 'ledger' ELSE 'feed' END AS source
FROM register r LEFT JOIN ledger_assets l ON r.asset_id = l.asset_id"""
)

_FIRST_DELIVERIES = f"""
WITH {_FEED_PARSED},
firsts AS (SELECT arg_min(delivery_id, delivery_id) AS delivery_id FROM fparsed GROUP BY {LEDGER}),
rows AS (
  SELECT l.delivery_id, l.received_at, l.file_name, l.exclusion_reason,
         CASE WHEN l.exclusion_reason IS NULL THEN COALESCE(l.payment_amount, 0) ELSE l.payment_amount END
           AS payment_amount,
         CASE WHEN l.exclusion_reason IS NULL
              THEN CAST((year(l.payment_date) - year(l.origination_date)) * 12
                        + month(l.payment_date) - month(l.origination_date) AS INTEGER) END AS months_on_book,
         CASE WHEN l.exclusion_reason IS NULL THEN strftime(l.origination_date, '%Y-%m') END AS cohort
  FROM flabel l JOIN firsts f ON l.delivery_id = f.delivery_id)"""

STREAMING_CLEAN_AND_QUARANTINE_SQL = _FIRST_DELIVERIES + """
SELECT delivery_id, received_at, exclusion_reason, months_on_book, cohort FROM rows"""

STREAMING_MOIC_COLLECTIONS_SQL = _FIRST_DELIVERIES + """
SELECT cohort, months_on_book, CAST(sum(payment_amount) AS DOUBLE) AS period_collections, count(*) AS payments
FROM rows WHERE exclusion_reason IS NULL AND payment_amount > 0 GROUP BY cohort, months_on_book"""

STREAMING_EXCLUSION_COUNTS_SQL = _FIRST_DELIVERIES + """
SELECT file_name, exclusion_reason, count(*) AS row_count
FROM rows WHERE exclusion_reason IS NOT NULL GROUP BY file_name, exclusion_reason"""

STREAMING_LATEST_STATUS_SQL = LATEST_ASSET_STATUS_SQL

APPROX_BRANCH_HEAVY_HITTERS_SQL = _with("""
SELECT branch_id, CAST(rows AS DOUBLE) AS approx_rows FROM (
  SELECT branch_id, count(*) AS rows, sum(count(*)) OVER () AS n
  FROM cleaned WHERE payment_amount > 0 AND branch_id IS NOT NULL GROUP BY branch_id)
WHERE rows >= 0.05 * n""")

# Brute force: every cleaned row joins every month end on or after its payment
# month, and the register, capital and curves are rebuilt per month end.
MONTH_END_SNAPSHOT_HISTORY_SQL = _with_tail("""
, months AS (SELECT CAST(i AS INTEGER) AS snap FROM range(2023 * 12 + 6, 2026 * 12 + 6) t(i)),
cm AS (SELECT m.snap, c.* FROM cleaned c JOIN months m
       ON year(c.payment_date) * 12 + month(c.payment_date) - 1 <= m.snap),
reg_m AS (SELECT snap, asset_id, cohort, total_advance FROM (
            SELECT *, row_number() OVER (PARTITION BY snap, asset_id
                                         ORDER BY origination_date, payment_date, total_advance,
                                                  total_emi NULLS FIRST, branch_id NULLS FIRST) AS rn
            FROM cm WHERE asset_id IS NOT NULL) WHERE rn = 1),
cap_m AS (SELECT snap, cohort, CAST(sum(total_advance) AS DOUBLE) AS adv FROM reg_m GROUP BY ALL),
cells_m AS (SELECT snap, cohort, months_on_book, CAST(sum(payment_amount) AS DOUBLE) AS pc
            FROM cm WHERE payment_amount > 0 GROUP BY ALL),
spine_m AS (SELECT snap, cohort, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS months_on_book
            FROM (SELECT snap, cohort, min(months_on_book) AS lo, max(months_on_book) AS hi
                  FROM cells_m GROUP BY ALL)),
dense_m AS (SELECT s.snap, s.cohort, s.months_on_book, COALESCE(c.pc, 0.0) AS pc
            FROM spine_m s LEFT JOIN cells_m c
              ON s.snap = c.snap AND s.cohort = c.cohort AND s.months_on_book = c.months_on_book)
SELECT printf('%04d-%02d', d.snap // 12, d.snap % 12 + 1) AS as_of_month, d.cohort, d.months_on_book,
       d.pc AS period_collections, k.adv AS cohort_total_advance,
       sum(d.pc) OVER (PARTITION BY d.snap, d.cohort ORDER BY d.months_on_book
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / k.adv AS cumulative_moic
FROM dense_m d LEFT JOIN cap_m k ON d.snap = k.snap AND d.cohort = k.cohort""")
