"""Key, reference, NOT NULL and length rules over a set of tables: count what breaks them, or refuse it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    table: str
    rule: str                       # primary_key, foreign_key, not_null or max_length
    columns: tuple[str, ...]
    target: tuple[str, str] | None = None   # (table, column) for foreign keys
    limit: int | None = None                # characters, for max_length


def _violations(tables: Mapping[str, DataFrame], r: Rule) -> DataFrame:
    df = tables[r.table]
    cols = [F.col(c) for c in r.columns]
    if r.rule == "primary_key":
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | c.isNull()
        # rows with a NULL key, plus every row of a key held by more than one row
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
        keyed_null = F.lit(False)
        for c in r.columns:
            keyed_null = keyed_null | F.col(c).isNull()
        return groups.agg(F.coalesce(F.sum(F.when(keyed_null | (F.col("c") > 1), F.col("c"))), F.lit(0))
                          .cast("long").alias("violations"))
    if r.rule == "foreign_key":
        (tt, tc), c = r.target, r.columns[0]
        keys = tables[tt].select(F.col(tc).alias("_k")).filter(F.col("_k").isNotNull())
        vals = df.select(F.col(c).alias("_k")).filter(F.col("_k").isNotNull())
        return vals.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    if r.rule == "not_null":
        return df.agg(F.count_if(cols[0].isNull()).cast("long").alias("violations"))
    if r.rule == "max_length":
        return df.agg(F.count_if(cols[0].isNotNull() & (F.char_length(cols[0]) > r.limit))
                      .cast("long").alias("violations"))
    raise ValueError(f"unknown rule {r.rule!r}")


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table, rule, columns (comma-joined), violations (0 included)."""
    out = None
    for r in rules:
        part = _violations(tables, r).select(F.lit(r.table).alias("table"), F.lit(r.rule).alias("rule"),
                                             F.lit(",".join(r.columns)).alias("columns"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


REASONS = ("nulls", "too_long", "orphans", "duplicates")


def judge_rows(name: str, df: DataFrame, rules: Sequence[Rule], accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of a table with ``_reason`` (why they are refused, or NULL) and ``_times`` (how many).

    The first of ``REASONS`` that applies counts. References are looked up among the ``accepted`` rows
    of other tables; a NULL reference is an orphan. Of rows that share a key one is accepted, the first
    by its values, and the others are duplicates. Copies are counted before anything is sorted, so a
    row that was delivered millions of times costs no more than any other.
    """
    own = [r for r in rules if r.table == name]
    columns, never = [F.col(f"`{c}`") for c in df.columns], F.lit(False)
    rows = df.groupBy(*columns).agg(F.count("*").alias("_times"))
    references = [r for r in own if r.rule == "foreign_key"]
    nulls, too_long, orphans = never, never, never
    for n, r in enumerate(references):
        table, column = r.target
        keys = accepted[table].select(F.col(column).alias(f"_key{n}"))
        rows = rows.join(keys, F.col(r.columns[0]) == F.col(f"_key{n}"), "left")
        orphans = orphans | F.col(f"_key{n}").isNull()
    for r in own:
        if r.rule == "not_null" and r.columns not in [ref.columns for ref in references]:
            nulls = nulls | F.col(r.columns[0]).isNull()
        if r.rule == "max_length":
            too_long = too_long | F.coalesce(F.char_length(r.columns[0]) > r.limit, never)
    rows = rows.withColumn("_reason", F.when(nulls, "nulls").when(too_long, "too_long").when(orphans, "orphans"))

    def part(reason, times):
        return F.struct(F.lit(reason).cast("string").alias("_reason"), times.cast("long").alias("_times"))

    times, parts = F.col("_times"), F.array(part(None, F.col("_times")))
    for r in own:
        if r.rule == "primary_key":
            order = Window.partitionBy("_reason", *r.columns).orderBy(*columns)
            rows = rows.withColumn("_place", F.row_number().over(order))
            parts = F.when(F.col("_place") == 1, F.array(part(None, F.lit(1)), part("duplicates", times - 1))).otherwise(
                F.array(part("duplicates", times)))
    parts = F.when(F.col("_reason").isNull(), parts).otherwise(F.array(F.struct("_reason", "_times")))
    return rows.select(*columns, F.explode(F.filter(parts, lambda p: p["_times"] > 0)).alias("_part")).select(*columns, "_part.*")


def repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``_times`` says."""
    return rows.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_n", "_times")
