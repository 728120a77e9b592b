"""Streaming jobs over the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_folder
from ..sources.tables import read_table
from ..streaming.ingest import ingest_available


def stream_match_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered match files as a stream into a new de-duplicated table."""
    schema = read_table(spark, folder, "matches").schema
    run = fresh_folder(spark, "match-ingest")
    # As a pattern the path may name one file or a folder of part files; a plain one must be a folder.
    return ingest_available(spark, f"{folder}/matches.parque[t]", schema, target=f"{run}/table", checkpoint=f"{run}/checkpoint",
                            key=["id"])
