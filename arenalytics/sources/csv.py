"""Headed CSV: export with a NULL marker, typed and inferred reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',            # inner quotes are doubled
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",   # blanks around text are data
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, null_value: str = NULL_MARKER) -> None:
    """Headed, comma-separated export with no index; NULL written as ``null_value``.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; empty strings are written as ``""`` so they stay distinct from NULL.
    """
    df.write.options(**{**_CSV_OPTIONS, "nullValue": null_value, "emptyValue": '""'}).mode(
        "errorifexists").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   null_value: str = NULL_MARKER) -> DataFrame:
    """Read headed CSV into a fixed schema; ``null_value`` and empty unquoted fields are NULL."""
    return (spark.read.options(**{**_CSV_OPTIONS, "nullValue": null_value, "multiLine": "true",
                                  "mode": "FAILFAST"})
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = NULL_MARKER) -> DataFrame:
    """Read headed CSV, typing each column from all of its values (a full pass)."""
    return (spark.read.options(**{**_CSV_OPTIONS, "nullValue": null_value, "multiLine": "true",
                                  "inferSchema": "true", "samplingRatio": "1.0", "preferDate": "false"})
            .csv(path))


def inferred_type_name(t: T.DataType) -> str:
    """Name of an inferred column type in the int/bigint/double/timestamp/string ladder."""
    if isinstance(t, T.IntegerType):
        return "int"
    if isinstance(t, T.LongType):
        return "bigint"
    if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"
