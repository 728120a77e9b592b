"""Gradient descent for a one-feature line, from aggregated moments.

Full-batch descent needs only four moments of the z-scored feature, so the
epochs run as a loop over scalars after one Spark aggregate. Mini-batch
descent needs the same moments per hashed batch: one grouped aggregate gives
a table bounded by the batch count, folded over epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import row_hash


def _scaled(df: DataFrame, x: str, y: str) -> tuple[DataFrame, int, float, float]:
    d = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = d.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(x).cast("double")).alias("mu"),
              F.stddev_samp(F.col(x).cast("double")).alias("sd")).first()
    n, mu, sd = s["n"], s["mu"] or 0.0, s["sd"]
    sd = sd if sd else 1.0
    z = (F.col(x).cast("double") - F.lit(mu)) / F.lit(sd)
    return d.withColumn("_z", z).withColumn("_y", F.col(y).cast("double")), n, mu, sd


def _step(w0: float, w1: float, lr: float, mz: float, mzz: float, my: float, mzy: float) -> tuple[float, float]:
    # mean(e) and mean(e*z) for e = w0 + w1*z - y, from the same weights
    ge = w0 + w1 * mz - my
    gz = w0 * mz + w1 * mzz - mzy
    return w0 - lr * ge, w1 - lr * gz


def linear_gd(df: DataFrame, x: str, y: str, lr: float = 0.01, epochs: int = 1000) -> DataFrame:
    """Intercept and slope after full-batch descent from zero on z-scored x (sample deviation)."""
    d, n, _, _ = _scaled(df, x, y)
    m = d.agg(F.avg("_z").alias("mz"), F.avg(F.col("_z") * F.col("_z")).alias("mzz"),
              F.avg("_y").alias("my"), F.avg(F.col("_z") * F.col("_y")).alias("mzy")).first()
    w0 = w1 = 0.0
    if n:
        for _ in range(epochs):
            w0, w1 = _step(w0, w1, lr, m["mz"], m["mzz"], m["my"], m["mzy"])
    return df.sparkSession.createDataFrame([(int(n), float(w0), float(w1))], "n bigint, w0 double, w1 double")


def linear_minibatch_sgd(df: DataFrame, key: str, x: str, y: str, batches: int = 100, lr: float = 0.01,
                         epochs: int = 1000, seed: int = 42) -> DataFrame:
    """The same line with one update per non-empty hashed batch, batches in order."""
    d, n, _, _ = _scaled(df, x, y)
    per = (d.withColumn("_batch", F.pmod(row_hash(F.col(key), seed), F.lit(batches)))
             .groupBy("_batch").agg(F.avg("_z").alias("mz"), F.avg(F.col("_z") * F.col("_z")).alias("mzz"),
                                    F.avg("_y").alias("my"), F.avg(F.col("_z") * F.col("_y")).alias("mzy"))
             .orderBy("_batch").collect())  # at most ``batches`` rows
    w0 = w1 = 0.0
    moments = [(r["mz"], r["mzz"], r["my"], r["mzy"]) for r in per]
    for _ in range(epochs):
        for mz, mzz, my, mzy in moments:
            w0, w1 = _step(w0, w1, lr, mz, mzz, my, mzy)
    return df.sparkSession.createDataFrame([(int(n), float(w0), float(w1))], "n bigint, w0 double, w1 double")
