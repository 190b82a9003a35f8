"""Commodity price warehouse on Spark.

Strict CSV ingestion of price feeds, a star schema of one fact and seven
dimensions, per-series time-series analytics, data-quality audits and
dashboard reports, all as DataFrame jobs.
"""

__all__ = ["schema"]
