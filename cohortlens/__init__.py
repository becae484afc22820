"""cohortlens: vintage (cohort) MOIC analytics for installment-loan ledgers on Spark.

The package turns a raw ledger of installment payments into cohort repayment
curves and the tables built on them.  Every step is a lazy DataFrame
transformation made of Spark built-in expressions:

* ``functions``  - column expressions: money and date parsing, months on book,
  cohort labels, status normalisation.
* ``sources``    - readers for the ledger (Parquet tables, headed CSV exports)
  and the report writer.
* ``operators``  - DataFrame -> DataFrame steps: cleaning, curves, summaries,
  insights, servicing status, branches, assets, feeds, projections.
* ``plans``      - named jobs that read a data folder and run a whole query.
* ``streaming``  - Structured Streaming jobs over the delivery feed and the
  servicing status events.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
