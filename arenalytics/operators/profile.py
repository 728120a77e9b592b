"""Column profiles: overview, sizes, kinds, missing values, summaries, histograms.

Each profile is one or two passes over the input; per-column work is
unpivoted into ``(column, value)`` rows so that the aggregation is shared
and partial (map-side) aggregation applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordered import exact_quantiles, quantile_map, unpivot_values
from .relational import column_kind

TYPE_WIDTH = {"int": 4, "bigint": 8, "double": 8, "timestamp": 8, "float": 4, "smallint": 2,
              "tinyint": 1, "boolean": 1, "date": 4}


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _present(df: DataFrame, c: str) -> Column:
    """Value is neither NULL nor NaN."""
    t = dict(df.dtypes)[c]
    ok = _q(c).isNotNull()
    return ok & ~F.isnan(_q(c)) if t in ("double", "float") else ok


def type_name(t: T.DataType) -> str:
    """Spark's short type name; timestamps with and without a zone both read 'timestamp'."""
    name = t.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def _rows_of(items: list[Column]) -> Column:
    return F.explode(F.array(*items))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type, non-null (and non-NaN) count,
    table rows and column count; a single pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_present(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    items = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                      F.lit(type_name(f.dataType)).alias("data_type"),
                      F.col(f"_nn{i}").cast("long").alias("non_null"))
             for i, f in enumerate(fields)]
    return agg.select(_rows_of(items).alias("r"), F.col("_rows").cast("long").alias("rows")).select(
        "r.column", "r.position", "r.data_type", "r.non_null", "rows",
        F.lit(len(fields)).alias("columns"))


def column_sizes(df: DataFrame) -> DataFrame:
    """Logical bytes per column: fixed width per non-null value, UTF-8 bytes for text."""
    exprs = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if isinstance(f.dataType, T.StringType):
            e = F.coalesce(F.sum(F.octet_length(_q(f.name))), F.lit(0))
        elif isinstance(f.dataType, T.BinaryType):
            e = F.coalesce(F.sum(F.length(_q(f.name))), F.lit(0))
        else:
            e = F.count(_q(f.name)) * F.lit(TYPE_WIDTH.get(t, 8))
        exprs.append(e.cast("long").alias(f"_b{len(exprs)}"))
    agg = df.agg(*exprs)
    items = [F.struct(F.lit(f.name).alias("column"), F.col(f"_b{i}").alias("bytes"))
             for i, f in enumerate(df.schema.fields)]
    return agg.select(_rows_of(items).alias("r")).select("r.column", "r.bytes")


def classify_columns(df: DataFrame) -> DataFrame:
    """Numeric or categorical per column, distinct non-null values, and a binary flag.

    Distinct counts come from an unpivoted (column, value) table aggregated
    twice, so repeated values collapse map-side.
    """
    fields = df.schema.fields
    kinds = {f.name: column_kind(f) for f in fields}
    long = unpivot_values(df, [f.name for f in fields], value_type="string")
    distinct = long.select("column", "value").distinct().groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    meta = df.sparkSession.createDataFrame([(f.name, kinds[f.name], i) for i, f in enumerate(fields)],
                                           "column string, kind string, _pos int")
    out = meta.join(distinct, "column", "left").select(
        "column", "kind", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "_pos")
    return out.withColumn("binary", F.col("distinct_values") == 2).orderBy("_pos").drop("_pos")


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) count and share per column, plus a '*' row for all cells."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~_present(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)])
    total = sum((F.col(f"_m{i}") for i in range(len(fields))), F.lit(0))
    items = [F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").cast("long").alias("missing"),
                      F.try_divide(F.col(f"_m{i}").cast("double"), F.nullif(F.col("_rows"), F.lit(0)))
                      .alias("share"))
             for i, f in enumerate(fields)]
    items.append(F.struct(F.lit("*").alias("column"), total.cast("long").alias("missing"),
                          F.try_divide(total.cast("double"),
                                       F.nullif(F.col("_rows") * F.lit(len(fields)), F.lit(0))).alias("share")))
    return agg.select(_rows_of(items).alias("r")).select("r.column", "r.missing", "r.share")


PROFILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table of per-column moments from one unpivoted aggregate."""
    long = unpivot_values(df, cols, keep_nulls=True)
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("count"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"), F.stddev_samp("value").alias("std"))


def _quantiles_wide(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    q = exact_quantiles(df, cols, probs)
    return q.groupBy("column").agg(*[F.max(F.when(F.abs(F.col("prob") - p) < 1e-12, F.col("value"))).alias(n)
                                     for p, n in zip(probs, names)])


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing share, range, mean, median, sample variance and four interpolated quantiles."""
    m = _moments(df, cols)
    q = _quantiles_wide(df, cols, PROFILE_PROBS, ["q10", "q25", "median", "q75", "q90"])
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_pos int, column string")
    out = order.join(m, "column", "left").join(q, "column", "left")
    return out.orderBy("_pos").select(
        "column",
        F.try_divide((F.col("rows") - F.col("count")).cast("double"), F.nullif(F.col("rows"), F.lit(0))).alias("missing_share"),
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"),
        F.col("mean").cast("double").alias("mean"), F.col("median").cast("double").alias("median"),
        F.col("variance").cast("double").alias("variance"),
        *[F.col(n).cast("double").alias(n) for n in ("q10", "q25", "q75", "q90")])


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    m = _moments(df, cols)
    q = _quantiles_wide(df, cols, (0.25, 0.5, 0.75), ["q25", "q50", "q75"])
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_pos int, column string")
    out = order.join(m, "column", "left").join(q, "column", "left")
    return out.orderBy("_pos").select(
        "column", F.col("count").cast("long").alias("count"), F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"), F.col("min").cast("double").alias("min"),
        F.col("q25").cast("double").alias("q25"), F.col("q50").cast("double").alias("q50"),
        F.col("q75").cast("double").alias("q75"), F.col("max").cast("double").alias("max"))


def categorical_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, missing share, distinct count, mode (smallest on a tie) and its frequency.

    Values are counted per (column, value) with a map-side partial step; the
    mode is the minimum of (−count, value), so no group is gathered whole.
    """
    long = unpivot_values(df, cols, value_type="string", keep_nulls=True)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    per = counts.groupBy("column").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("c"))).alias("count"),
        F.count("value").alias("distinct"),
        F.min(F.when(F.col("value").isNotNull(),
                     F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))).alias("_m"))
    order = df.sparkSession.createDataFrame(list(enumerate(cols)), "_pos int, column string")
    return order.join(per, "column", "left").orderBy("_pos").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.try_divide((F.col("rows") - F.coalesce("count", F.lit(0))).cast("double"),
                     F.nullif(F.col("rows"), F.lit(0))).alias("missing_share"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.col("_m.v").alias("mode"), (-F.col("_m.neg")).cast("long").alias("mode_freq"))


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Count and share of every value (NULL included) of one column."""
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())  # over the per-value table only
    return counts.select("value", "count", (F.col("count") / total).alias("share")).orderBy(
        F.col("value").asc_nulls_last())


def _range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(F.col(col).cast("double")).alias("a"), F.max(F.col(col).cast("double")).alias("b")).first()
    return r["a"], r["b"]


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin is closed; empty bins kept."""
    spark = df.sparkSession
    values = df.select(F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double")).alias("x")).filter(
        F.col("x").isNotNull())
    a, b = _range(values, "x")
    schema = "bin int, lower double, upper double, count bigint"
    if a is None:
        return spark.createDataFrame([], schema)
    if a == b:
        a, b = a - 0.5, b + 0.5
    w = (b - a) / bins
    idx = F.least(F.floor((F.col("x") - F.lit(a)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(a) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(a) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy("bin")


def boxplot_stats(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside k·IQR, and the outlier count."""
    values = df.select(F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double")).alias("x")).filter(
        F.col("x").isNotNull())
    q = quantile_map(values, ["x"], (0.25, 0.5, 0.75))["x"]
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    if q1 is None:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None, None, None, 0)],
            "n bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint")
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    # A value lies beyond a whisker exactly when it lies beyond its fence.
    return values.agg(
        F.count(F.lit(1)).alias("n"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).cast("long").alias("outliers"))


def scatter_bins(df: DataFrame, x: str, y: str, hue: str | None = None, size: str | None = None,
                 cells: int = 50) -> DataFrame:
    """Counts and mean size per 2-D equal-width cell and hue."""
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = data.agg(F.min(F.col(x).cast("double")).alias("x0"), F.max(F.col(x).cast("double")).alias("x1"),
                 F.min(F.col(y).cast("double")).alias("y0"), F.max(F.col(y).cast("double")).alias("y1")).first()

    def cell(c: str, lo, hi) -> Column:
        if lo is None or hi == lo:
            return F.lit(0)
        w = (hi - lo) / cells
        return F.least(F.floor((F.col(c).cast("double") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(cells - 1))

    keys = [cell(x, r["x0"], r["x1"]).alias("x_cell"), cell(y, r["y0"], r["y1"]).alias("y_cell"),
            (F.col(hue) if hue else F.lit(None).cast("int")).alias("hue")]
    size_col = F.col(size) if size else F.lit(None).cast("double")
    return data.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"),
                                   F.avg(size_col).cast("double").alias("mean_size"))


def contingency_table(df: DataFrame, a: str, b: str, max_levels: int = 10000) -> DataFrame:
    """Counts for every pair of seen values (NULL left out), zero cells included.

    The pairs come from a pivot on ``b`` (its levels are checked against
    ``max_levels``), so no cross product of the margins is planned.
    """
    levels_b = [r[0] for r in df.filter(F.col(b).isNotNull()).select(b).distinct().orderBy(b).limit(max_levels + 1).collect()]
    if len(levels_b) > max_levels:
        raise ValueError(f"{b} has more than {max_levels} levels")
    base = df.filter(F.col(a).isNotNull())
    if not levels_b:
        return df.sparkSession.createDataFrame([], f"a {dict(df.dtypes)[a]}, b {dict(df.dtypes)[b]}, count bigint")
    wide = base.groupBy(F.col(a).alias("a")).pivot(b, levels_b).count().na.fill(0)
    names = [str(v) for v in levels_b]
    bt = dict(df.dtypes)[b]
    items = [F.struct(F.lit(v).cast(bt).alias("b"), F.col(f"`{n}`").cast("long").alias("count"))
             for v, n in zip(levels_b, names)]
    return wide.select("a", F.explode(F.array(*items)).alias("r")).select("a", "r.b", "r.count")
