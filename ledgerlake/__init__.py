"""Retail-bank analytics on Spark.

Clients, accounts, cards, currencies, credits, deposits and card operations
are stored as Parquet tables. The package reads them as DataFrames and
builds reports, integrity checks, feed ingestion, table generation and
streaming jobs from built-in Spark operators, so that Catalyst plans the
work and the cluster runs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
