"""JSON records: one object per row, keys equal to column names, NULL as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str) -> None:
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
