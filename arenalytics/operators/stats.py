"""Correlation and hypothesis tests; each is one aggregate plus a tail probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import chi2_p_value, t_p_value

ALPHA = 0.05


def _num(c: str) -> Column:
    v = F.col(f"`{c}`").cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def pearson_expr(a: str, b: str) -> Column:
    """Pearson r over rows where both are present; NULL for a constant column or n < 2."""
    x, y = _num(a), _num(b)
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    return F.when((sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r for every ordered pair (diagonal included) in one aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    agg = df.agg(*[pearson_expr(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    items = []
    for i, (a, b) in enumerate(pairs):
        items.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_r{i}").alias("r")))
    return agg.select(F.explode(F.array(*items)).alias("x")).select("x.col_a", "x.col_b", "x.r")


def target_correlation(df: DataFrame, target: str, features: Sequence[str], top: int | None = None) -> DataFrame:
    """Signed r of each feature with the target, ranked (NULL last, ties by name)."""
    agg = df.agg(*[pearson_expr(f, target).alias(f"_r{i}") for i, f in enumerate(features)])
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r")) for i, f in enumerate(features)]
    long = agg.select(F.explode(F.array(*items)).alias("x")).select("x.feature", "x.r")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))  # over one row per feature
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")
    return ranked.filter(F.col("rank") <= top) if top else ranked


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """r, its t statistic and two-sided p-value on rows where both are present."""
    both = df.filter(_num(x).isNotNull() & _num(y).isNotNull())
    agg = both.agg(F.count(F.lit(1)).alias("n"), pearson_expr(x, y).alias("r0"))
    r = F.when(F.col("n") >= 3, F.col("r0"))
    t = F.when(F.abs(r) >= 1.0, F.signum(r) * F.lit(float("inf"))).otherwise(
        r * F.sqrt((F.col("n") - 2) / (1 - r * r)))
    out = agg.select(F.col("n").cast("long").alias("n"), r.alias("r"), t.alias("t"),
                     (F.col("n") - 2).cast("long").alias("df"))
    p = F.when(F.col("r").isNull(), F.lit(None).cast("double")).when(
        F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(t_p_value(F.col("t"), F.col("df")))
    out = out.withColumn("p_value", p)
    return out.select("n", "r", F.when(F.col("r").isNotNull(), F.col("t")).alias("t"), "df", "p_value",
                      (F.col("p_value") < ALPHA).alias("reject"))


def t_test(df: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """Two-sample pooled-variance t-test of ``value`` between groups ``a`` and ``b``."""
    v = _num(value)
    d = df.filter(v.isNotNull() & F.col(group).isNotNull())
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    agg = d.agg(F.count_if(ga).alias("n_a"), F.count_if(gb).alias("n_b"),
                F.avg(F.when(ga, v)).alias("mean_a"), F.avg(F.when(gb, v)).alias("mean_b"),
                F.var_samp(F.when(ga, v)).alias("var_a"), F.var_samp(F.when(gb, v)).alias("var_b"))
    dfree = F.col("n_a") + F.col("n_b") - 2
    s2 = F.try_divide((F.col("n_a") - 1) * F.coalesce("var_a", F.lit(0.0)) +
                      (F.col("n_b") - 1) * F.coalesce("var_b", F.lit(0.0)), dfree.cast("double"))
    t = F.when((dfree >= 1) & (s2 > 0),
               (F.col("mean_a") - F.col("mean_b")) / F.sqrt(s2 * (F.try_divide(F.lit(1.0), "n_a") + F.try_divide(F.lit(1.0), "n_b"))))
    out = agg.select(F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
                     "mean_a", "mean_b", t.alias("t"), dfree.cast("long").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_p_value(F.col("t"), F.col("df"))))
    return out.withColumn("reject", F.col("p_value") < ALPHA)


def chi_square_test(df: DataFrame, a: str, b: str, yates: bool = True) -> DataFrame:
    """Independence test over the observed table (zero cells included)."""
    from .profile import contingency_table
    both = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = contingency_table(both, a, b)
    row_t = F.sum("count").over(Window.partitionBy("a"))
    col_t = F.sum("count").over(Window.partitionBy("b"))
    n_t = F.sum("count").over(Window.partitionBy())  # over the small table of cells
    e = cells.select("a", "b", "count", (row_t * col_t / n_t).alias("e"), n_t.alias("n"))
    gap = F.abs(F.col("count") - F.col("e"))
    agg = e.agg(F.max("n").alias("n"), F.count_distinct("a").alias("ra"), F.count_distinct("b").alias("cb"),
                F.sum(F.pow(gap, 2) / F.col("e")).alias("_plain"),
                F.sum(F.pow(F.greatest(gap - 0.5, F.lit(0.0)), 2) / F.col("e")).alias("_yates"))
    dfree = (F.col("ra") - 1) * (F.col("cb") - 1)
    stat = F.when((dfree == 1) & F.lit(yates), F.col("_yates")).otherwise(F.col("_plain"))
    out = agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                     F.when(dfree > 0, stat).alias("statistic"),
                     F.coalesce(dfree, F.lit(0)).cast("long").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                           chi2_p_value(F.col("statistic"), F.col("df"))))
    return out.withColumn("reject", F.col("p_value") < ALPHA)
