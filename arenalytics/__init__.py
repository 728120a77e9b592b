"""Analytics over game-match, ad-view, screening and verse tables on Spark.

Operators are plain functions over DataFrames (``operators``), column
expressions (``functions``), readers and writers (``sources``), named jobs that
bind operators to tables (``plans``) and streaming ingestion (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
