"""Joins that send a side to every executor only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import ensure_checkpoint_dir

SMALL_ROWS = 1_000_000  # rows of a few numbers each


def sent_if_small(rows: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """``rows``, computed once, and broadcast in joins if there are at most ``most``."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def without(docs: DataFrame, left_out: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``doc_id`` is not among ``left_out``."""
    return docs.join(sent_if_small(left_out.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
