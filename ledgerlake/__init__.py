"""ledgerlake: accounting and tax analytics on Spark.

Turns operational records of purchases, sales, bank payments and monthly tax
filings into a star-schema warehouse with reporting views, a bronze/silver/gold
lakehouse, data-quality checks and a streaming ingest of purchase invoices.
Every step is a DataFrame transformation that Catalyst plans and Spark runs
distributed; I/O stays at the edges (``sources`` and ``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
