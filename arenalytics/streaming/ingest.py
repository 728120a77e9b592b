"""Exactly-once, de-duplicated ingestion of arriving rows into a Parquet table.

The stream keeps the set of ingested keys in the state store (partitioned by
key across shuffle partitions), so a key re-delivered in any later batch is
dropped. No watermark is set: late rows are never dropped for lateness, and
keys are never evicted. Progress (offsets and state) lives in the checkpoint
folder and the file sink commits each batch in its own log, so a restart
after a stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def start_dedup_ingest(spark: SparkSession, source: str, schema: T.StructType, target: str,
                       checkpoint: str, key: Sequence[str] = ("id",), source_format: str = "parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       query_name: str | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start the stream; ``source`` is a folder of arriving files, optionally only
    those whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schema).format(source_format)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream: DataFrame = reader.load(source).dropDuplicates(list(key))
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                     key: Sequence[str] = ("id",), max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None) -> DataFrame:
    """Ingest everything that has arrived, wait for it, and return the target table."""
    q = start_dedup_ingest(spark, source, schema, target, checkpoint, key,
                           max_files_per_trigger=max_files_per_trigger, available_now=True,
                           file_pattern=file_pattern)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(schema).parquet(target)
