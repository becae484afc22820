"""Reference SQL (DuckDB dialect) for the jobs in :mod:`cohortlens.plans.loans`.

Written the long way: every loan meets every slot or month end, and all its
payments are added up again for each.
"""

from __future__ import annotations

from cohortlens.plans.analysis_sql import STATUS_CTES
from cohortlens.plans.core_sql import ledger_ctes

_LOANS = f"""WITH {ledger_ctes()},
loans AS (SELECT t.* FROM loan_terms t WHERE t.asset_id IN (SELECT asset_id FROM register)),
days AS (SELECT asset_id, CAST(payment_date AS DATE) AS paid_on, sum(payment_amount) AS paid
         FROM cleaned WHERE payment_amount > 0 GROUP BY ALL),
running AS (SELECT *, sum(paid) OVER (PARTITION BY asset_id ORDER BY paid_on) AS total FROM days)"""

SLOT_SETTLEMENT_SQL = f"""{_LOANS},
slots AS (SELECT *, CAST(unnest(range(1, tenure_slots + 1)) AS INTEGER) AS slot_no FROM loans)
SELECT s.asset_id, slot_no, CAST(signed_on + slot_no * slot_days AS DATE) AS due_on,
       CAST(greatest(0, least(slot_amount, COALESCE(max(total), 0) - (slot_no - 1) * slot_amount)) AS DOUBLE) AS settled_amount,
       min(paid_on) FILTER (WHERE total >= slot_no * slot_amount) AS settled_on,
       CAST(min(paid_on) FILTER (WHERE total >= slot_no * slot_amount) - CAST(signed_on + slot_no * slot_days AS DATE) AS INTEGER) AS days_late
FROM slots s LEFT JOIN running r ON s.asset_id = r.asset_id
GROUP BY s.asset_id, slot_no, signed_on, slot_days, slot_amount"""

_POSITIONS = f"""{_LOANS},
month_ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(DATE '2023-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
owed AS (
  SELECT l.asset_id, month_end, any_value(signed_on) AS signed_on, any_value(slot_days) AS slot_days, any_value(slot_amount) AS slot_amount,
         any_value(tenure_slots * slot_amount) AS agreed, COALESCE(sum(paid), 0) AS collected
  FROM month_ends JOIN loans l ON signed_on <= month_end LEFT JOIN days d ON d.asset_id = l.asset_id AND paid_on <= month_end
  GROUP BY l.asset_id, month_end),
late AS (SELECT *, agreed - collected AS outstanding,
                month_end - CAST(signed_on + CAST(floor(collected / slot_amount) + 1 AS INTEGER) * slot_days AS DATE) AS days_late FROM owed),
positions AS (
  SELECT *, CASE WHEN outstanding <= 0 THEN 'paid_off' WHEN days_late <= 0 THEN 'current' WHEN days_late <= 30 THEN '1-30'
                 WHEN days_late <= 60 THEN '31-60' WHEN days_late <= 90 THEN '61-90' ELSE 'over_90' END AS bucket FROM late)"""

PORTFOLIO_AT_RISK_SQL = f"""{_POSITIONS}
SELECT month_end, bucket, count(*) AS loans, CAST(sum(outstanding) AS DOUBLE) AS outstanding,
       CAST(sum(outstanding) AS DOUBLE) / CAST(sum(sum(outstanding)) OVER (PARTITION BY month_end) AS DOUBLE) AS outstanding_share
FROM positions WHERE bucket <> 'paid_off' GROUP BY month_end, bucket"""

ARREARS_ROLL_RATES_SQL = f"""{_POSITIONS}
SELECT b.month_end, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month_end, a.bucket) AS share
FROM positions a JOIN positions b ON a.asset_id = b.asset_id AND b.month_end = last_day(a.month_end + 1)
WHERE a.bucket <> 'paid_off' GROUP BY b.month_end, a.bucket, b.bucket"""

LOAN_TAPE_SQL = f"""{_POSITIONS},
{STATUS_CTES},
facts AS (SELECT asset_id, min(branch_id) AS branch_id, COALESCE(sum(payment_amount), 0) AS collected,
                 CAST(max(payment_date) FILTER (WHERE payment_amount > 0) AS DATE) AS last_paid_on
          FROM cleaned WHERE asset_id IS NOT NULL GROUP BY asset_id),
products AS (SELECT asset_id, arg_max(product, (status_at, recorded_at, product)) AS product
             FROM asset_status WHERE product IS NOT NULL GROUP BY asset_id),
tape AS (
  SELECT a.asset_id, a.cohort, CAST(a.total_advance AS DOUBLE) AS total_advance, f.branch_id, b.zone, b.channel, p.product, a.status,
         CAST(f.collected AS DOUBLE) AS collected, CAST(f.collected AS DOUBLE) / CAST(a.total_advance AS DOUBLE) AS asset_moic, last_paid_on,
         CAST(l.signed_on + l.tenure_slots * l.slot_days AS DATE) AS maturity, CAST(greatest(o.outstanding, 0) AS DOUBLE) AS outstanding,
         CAST(CASE WHEN o.outstanding <= 0 THEN 0 ELSE greatest(o.days_late, 0) END AS INTEGER) AS days_past_due
  FROM assets_status a JOIN facts f ON a.asset_id = f.asset_id LEFT JOIN branches b ON f.branch_id = b.branch_id
  LEFT JOIN products p ON a.asset_id = p.asset_id LEFT JOIN loan_terms l ON a.asset_id = l.asset_id
  LEFT JOIN positions o ON a.asset_id = o.asset_id AND o.month_end = DATE '2026-06-30')
SELECT *, zone IS NULL OR status IS NULL OR status = 'missing' OR maturity IS NULL AS incomplete FROM tape"""
