"""Feature preparation: shard merging, outlier fences, scaling and indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import quantile_map


def merge_shards(primary: DataFrame, secondary: DataFrame, key: str = "id") -> DataFrame:
    """One row per key found in either shard; a key in both takes the primary's row.

    Each shard drops its repeated rows, and the secondary one also the keys of the
    primary. Columns that a caller doesn't use are pruned down to the scans.
    """
    first = primary.dropDuplicates([key])
    more = secondary.select(primary.columns).dropDuplicates([key]).join(primary.select(key), key, "left_anti")
    return first.unionByName(more)


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float] | None]:
    """(Q1 − k·IQR, Q3 + k·IQR) per column from exact interpolated quartiles."""
    q = quantile_map(df, cols, (0.25, 0.75))
    out = {}
    for c in cols:
        q1, q3 = q[c][0.25], q[c][0.75]
        out[c] = None if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def iqr_filter_joint(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Drop a row when any column is strictly outside its fences; NULL never drops."""
    fences = iqr_fences(df, cols, k)
    cond = F.lit(True)
    for c, f in fences.items():
        if f is None:
            continue
        v = F.col(f"`{c}`").cast("double")
        cond = cond & ~F.coalesce((v < F.lit(f[0])) | (v > F.lit(f[1])), F.lit(False))
    return df.filter(cond)


def iqr_filter_sequential(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Column by column, keep present values within fences recomputed on the survivors.

    The fences are inlined as literals, so the final plan is one flat filter
    over the (cached) input rather than a chain of dependent sub-plans.
    """
    base = df.persist()
    cond = F.lit(True)
    for c in cols:
        current = base.filter(cond)
        f = iqr_fences(current, [c], k)[c]
        v = F.col(f"`{c}`").cast("double")
        if f is None:
            cond = cond & F.lit(False)
        else:
            cond = cond & v.isNotNull() & ~F.isnan(v) & v.between(F.lit(f[0]), F.lit(f[1]))
    return base.filter(cond)


def standardize(fit_df: DataFrame, apply_df: DataFrame, cols: Sequence[str], suffix: str = "",
                keep: Sequence[str] = ()) -> DataFrame:
    """z-scores from the fitting rows' mean and population deviation (0 becomes 1)."""
    stats = fit_df.agg(*[F.avg(_present(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(_present(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        s = 1.0 if (s is None or s == 0) else s
        m = 0.0 if m is None else m
        out.append(((_present(c) - F.lit(m)) / F.lit(s)).alias(c + suffix))
    return apply_df.select(*[F.col(f"`{k_}`") for k_ in keep], *out)


def scaler_params(fit_df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """{column: (mean, population deviation or 1)} gathered to the driver (model-sized)."""
    stats = fit_df.agg(*[F.avg(_present(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(_present(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (stats[f"m{i}"] or 0.0, stats[f"s{i}"] if stats[f"s{i}"] else 1.0) for i, c in enumerate(cols)}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    return df.withColumns({c + suffix: (_present(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def _present(c: str) -> Column:
    v = F.col(f"`{c}`").cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def one_hot(df: DataFrame, cols: Sequence[str], key: str | None = None, drop_first: bool = True,
            max_levels: int = 1000) -> DataFrame:
    """An int indicator ``col_level`` per sorted level (the first dropped); NULL gives zeros.

    Levels are the distinct non-null values in code-point order, gathered to
    the driver and checked against ``max_levels``.
    """
    out = [F.col(key)] if key else []
    for c in cols:
        levels = [r[0] for r in df.filter(F.col(c).isNotNull()).select(F.col(c).cast("string"))
                  .distinct().orderBy(F.col(c).cast("string")).limit(max_levels + 1).collect()]
        if len(levels) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels")
        for lv in (levels[1:] if drop_first else levels):
            out.append(F.when(F.col(c).cast("string") == F.lit(lv), 1).otherwise(0).cast("int").alias(f"{c}_{lv}"))
    return df.select(*out)
