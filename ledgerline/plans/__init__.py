"""Runnable jobs over a folder of stored tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
project's Parquet tables (``raw_messages``, ``processed_messages``,
``ledger``, ``bank_customers``, ``customer_signups``, ``load_runs``), and
returns a DataFrame. Jobs that write (sinks, loads, streams) write under a
new run folder of the session's shared checkpoint folder and return what
they wrote, read back.
"""
