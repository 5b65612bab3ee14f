"""revledger: subscription revenue analytics on Spark.

Turns a billing event log and a customer snapshot into one ledger of
recurring-revenue movements, and computes monthly waterfalls, executive
summaries, cohort retention, revenue retention, ARR forecasts, churn reports
and data-quality checks from it, as DataFrame functions with exact decimal
arithmetic.
"""

__version__ = "0.1.0"
