"""A Spark engine for payment transactions.

It decodes streams of JSON transaction messages, labels a repeatable random
share of them as suspicious, validates and deduplicates them into an
insert-only ledger, and loads time windows of the ledger into a star schema
of customer, location, transaction-type, fraud-status and calendar
dimensions around one fact table. Batch and streaming jobs share the same
DataFrame operators.
"""
