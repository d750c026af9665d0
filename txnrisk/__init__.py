"""Fraud analytics on large mobile-money transaction tables, as Spark DataFrame jobs.

The library audits data quality, reports where and when fraud concentrates,
builds per-account history and velocity features, ranks unusual transactions
with a distributed isolation forest, and trains and evaluates classifiers on
chronological splits.

Layout:

- ``txnrisk.functions``: column expressions (safe division, NaN handling, time helpers, display formats).
- ``txnrisk.sources``: table readers, CSV export ingestion, report and feature storage.
- ``txnrisk.operators``: ``DataFrame -> DataFrame`` building blocks.
- ``txnrisk.plans``: complete jobs of ``(spark, data_dir)`` that read the tables and return a result.
- ``txnrisk.streaming``: Structured Streaming jobs over arriving transactions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
