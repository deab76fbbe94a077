"""Back-office data engine for investment data on Spark.

Trading calendars and date arithmetic on them, flattening of nested JSON
account and holdings exports, scrubbing and loading of staging rows, a work
ledger of export jobs, and reports over the loaded positions.  Every operator
is a DataFrame transformation; the jobs in :mod:`bookwright.plans` compose
them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
