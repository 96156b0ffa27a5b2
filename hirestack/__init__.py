"""hirestack: rental-operations analytics on Apache Spark.

Reports, availability search, derived state (booking totals, customer
loyalty, equipment status, stock ledgers, ratings), data-quality checks,
lookups, GPS analytics and Structured Streaming jobs for an equipment-hire
business, expressed with the DataFrame API so Catalyst and AQE plan them.
"""

from hirestack.session import build_session, work_dir
from hirestack.sources.catalog import Tables

__all__ = ["Tables", "build_session", "work_dir"]
