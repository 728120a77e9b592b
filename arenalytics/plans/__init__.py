"""Named jobs: each binds operators to the tables in a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file
per table (``<folder>/<table>.parquet``).
"""
