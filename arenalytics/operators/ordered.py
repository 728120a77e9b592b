"""Order statistics without single-task sorts: exact quantiles and running sums.

Both start from a table of distinct values with counts (a partial aggregate,
so hot values collapse map-side), split the value range into buckets at
approximate quantiles, rank inside each bucket with a window, and add the
broadcast totals of earlier buckets. Only bucket totals (bounded by the bucket
count) are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_folder

DEFAULT_BUCKETS = 256


def unpivot_values(df: DataFrame, cols: Sequence[str], value_type: str = "double",
                   keep_nulls: bool = False, key_cols: Sequence[str] = ()) -> DataFrame:
    """Long form ``(column, value)`` of the chosen columns; NaN counts as NULL."""
    items = []
    for c in cols:
        v = F.col(f"`{c}`").cast(value_type)
        if value_type in ("double", "float"):
            v = F.nanvl(v, F.lit(None).cast(value_type))
        items.append(F.struct(F.lit(c).alias("column"), v.alias("value")))
    out = df.select(*[F.col(k) for k in key_cols], F.explode(F.array(*items)).alias("_kv"))
    out = out.select(*key_cols, "_kv.column", "_kv.value")
    return out if keep_nulls else out.filter(F.col("value").isNotNull())


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Index of the bucket holding ``value`` given sorted inner boundaries."""
    return F.size(F.filter(bounds, lambda b: b < value))


def value_counts(long: DataFrame, group: str = "column") -> DataFrame:
    """``(group, value, c)``: how often each non-null value occurs per group."""
    return long.groupBy(group, "value").agg(F.count(F.lit(1)).alias("c"))


def cumulative_counts(counts: DataFrame, group: str = "column", sum_cols: Sequence[str] = ("c",),
                      descending: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<col>_before`` (sum over strictly earlier values in ``group``) for each sum column.

    ``counts`` has one row per (group, value). Values are ordered ascending,
    or descending when asked.
    """
    probs = [i / buckets for i in range(1, buckets)]
    key = F.col("value") * (-1.0 if descending else 1.0)
    keyed = counts.withColumn("_k", key.cast("double"))
    bounds = keyed.groupBy(group).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("_k", probs, 10000))).alias("_bounds"))
    b = keyed.join(F.broadcast(bounds), group, "inner").withColumn("_b", _bucket_of(F.col("_k"), F.col("_bounds")))
    totals = b.groupBy(group, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                                           for c in sum_cols])
    w_in = Window.partitionBy(group, "_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_i_{c}") for c in sum_cols])
    joined = inner.join(F.broadcast(offsets), [group, "_b"], "inner")
    return joined.select(*counts.columns,
                         *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"{c}_before") for c in sum_cols])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(column, prob, value)``: linearly interpolated quantiles of non-null values.

    The q quantile sits at position q·(n−1) of the sorted values, from 0. The
    values at the two neighbouring positions are found in the cumulative count
    table; a column without values gives NULL.
    """
    long = unpivot_values(df, cols)
    counts = value_counts(long)
    cum = cumulative_counts(counts, buckets=buckets)
    n = counts.groupBy("column").agg(F.sum("c").alias("n"))
    targets = n.select("column", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
    targets = targets.withColumn("_pos", F.col("prob") * (F.col("n") - 1))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ends = targets.select("column", "prob", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("_hi").alias("rank")))).alias("_e"), "_pos", "_lo")
    ends = ends.select(F.col("column").alias("_col"), "prob", "_pos", "_lo", "_e.end", "_e.rank")
    # ``ends`` has (columns x probs x 2) rows, so it is broadcast; the count table streams.
    hit = cum.join(F.broadcast(ends), (F.col("column") == F.col("_col")) &
                   (F.col("c_before") <= F.col("rank")) & (F.col("rank") < F.col("c_before") + F.col("c")),
                   "inner")
    picked = hit.groupBy("column", "prob", "_pos", "_lo").agg(
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("_vhi"))
    value = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    found = picked.select("column", "prob", value.alias("value"))
    grid = df.sparkSession.createDataFrame([(c, float(p)) for c in cols for p in probs],
                                           "column string, prob double")
    return grid.join(found, ["column", "prob"], "left")


def quantile_map(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles gathered to the driver: a model-sized {column: {prob: value}}."""
    out: dict[str, dict[float, float | None]] = {c: {} for c in cols}
    for r in exact_quantiles(df, cols, probs).collect():
        out[r["column"]][round(r["prob"], 12)] = r["value"]
    return {c: {round(float(p), 12): out[c].get(round(float(p), 12)) for p in probs} for c in cols}


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read back from a new table.

    Unlike a checkpoint it forgets the size estimates of the plan before it, which in loops of joins
    grow beyond measure.
    """
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place ``n``, from 0, in the order of some columns.

    Sorted rows are written as a table first, so that places stay the same if a task runs again.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("_part").count()  # a row for each partition, so it can be broadcast
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft("_part", 33)
    return rows.join(F.broadcast(parts), "_part").withColumn("n", place).drop("_part", "_at", "_before")
