"""Structured Streaming jobs: the labeller, the ledger loader and the alert feed.

Each job is a stateless micro-batch query with its own checkpoint. Restarting
from the checkpoint resumes at the first unprocessed offset or file. Topics kept
as files get every message once, and ledger loads skip the events they already
hold. Kafka topics get every message at least once: a batch that failed half-way
is published again, and the loader then leaves out the repeated events.
"""
