"""Supervised models: MLlib estimators configured to the stated objectives, plus
a squared-hinge linear SVM, Platt calibration and Nyström RBF features.

Fitting gathers only model-sized values (coefficients, Hessians of feature
size, landmark matrices) to the driver; scoring stays a column expression or
an Arrow-batched map over partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import HASH_SPACE, row_hash
from .extra_trees import fit_extra_trees
from .boxes import squared_distances

NYSTROM_ROWS = 1000  # rows mapped at a time


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def logistic_regression(train: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                        max_iter: int = 1000, tol: float = 1e-12):
    """Binary logistic model minimising Σ log-loss + ||w||²/(2C), intercept unpenalised.

    MLlib minimises the mean loss plus regParam·||w||²/2, so regParam = 1/(C·n).
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (C * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, probabilityCol="probability")
    return lr.fit(assemble(train, features).select("features", F.col(label).cast("double").alias(label)))


def coefficient_table(spark, names: Sequence[str], coefficients: Sequence[float], intercept: float) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(c)) for n, c in zip(names, coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def positive_probability(scored: DataFrame, prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


def split_exact(df: DataFrame, key: str, test: float = 0.2, seed: int = 42, side_col: str = "side",
                at_least_one: bool = False) -> DataFrame:
    """'test' for the first round(test·n) rows by (hash(key), key), else 'train'.

    Exactly repeatable for any row order or partitioning; ranks come from
    bucketed prefix sums, never a single-task sort.
    """
    from .relational import prefix_rank
    n = df.count()
    quota = int(np.floor(n * test + 0.5))
    if at_least_one and n >= 2:
        quota = min(max(quota, 1), n - 1)
    hashed = df.withColumn("_h", row_hash(F.col(key), seed)).withColumn("_g", F.lit(0))
    ranked = prefix_rank(hashed, group="_g", order=["_h", key])
    return (ranked.withColumn(side_col, F.when(F.col("_rank") <= F.lit(quota), F.lit("test"))
                              .otherwise(F.lit("train")))
                  .drop("_h", "_g", "_rank"))


def fold_of(key: str, folds: int, seed: int = 42) -> Column:
    """A repeatable fold number in [0, folds) from the key's hash."""
    return F.pmod(row_hash(F.col(key), seed + 1), F.lit(folds)).cast("int")


# ---- squared-hinge linear SVM by Newton's method on aggregated sums ----

def _margin(features: Sequence[str], w: np.ndarray, b: float) -> Column:
    out = F.lit(float(b))
    for f, wi in zip(features, w):
        out = out + F.col(f"`{f}`").cast("double") * F.lit(float(wi))
    return out


def squared_hinge_svm(df: DataFrame, features: Sequence[str], label_pm1: str, C: float = 1.0,
                      max_iter: int = 50, tol: float = 1e-15) -> tuple[np.ndarray, float]:
    """Minimise ½|w|² + C Σ max(0, 1 − y(w·x + b))², b unpenalised; y in {−1, +1}.

    Each Newton iteration is one aggregate of the gradient and generalised
    Hessian over rows inside the margin (size (d+1)², independent of n), plus
    one aggregate per line-search step.
    """
    d = len(features)
    data = df.select(*[F.col(f"`{f}`").cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                     F.col(label_pm1).cast("double").alias("y")).persist()
    xs = [F.col(f"x{i}") for i in range(d)] + [F.lit(1.0)]
    cols = [f"x{i}" for i in range(d)]

    def objective(w: np.ndarray, b: float) -> float:
        o = _margin(cols, w, b)
        slack = F.greatest(F.lit(0.0), 1.0 - F.col("y") * o)
        s = data.agg(F.sum(slack * slack).alias("s")).first()["s"] or 0.0
        return 0.5 * float(w @ w) + C * s

    w, b = np.zeros(d), 0.0
    f_cur = objective(w, b)
    for _ in range(max_iter):
        o = _margin(cols, w, b)
        active = (F.col("y") * o) < 1.0
        r = o - F.col("y")
        aggs = [F.sum(F.when(active, r * xs[i])).alias(f"g{i}") for i in range(d + 1)]
        aggs += [F.sum(F.when(active, xs[i] * xs[j])).alias(f"h{i}_{j}") for i in range(d + 1) for j in range(i, d + 1)]
        row = data.agg(*aggs).first()
        g = np.array([row[f"g{i}"] or 0.0 for i in range(d + 1)]) * 2 * C
        g[:d] += w
        H = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                H[i, j] = H[j, i] = 2 * C * (row[f"h{i}_{j}"] or 0.0)
        H[np.arange(d), np.arange(d)] += 1.0
        H[d, d] += 1e-12
        step = np.linalg.solve(H, g)
        decrease = float(g @ step)
        if decrease < tol * max(1.0, abs(f_cur)):
            break
        t = 1.0
        while True:
            nw, nb = w - t * step[:d], b - t * step[d]
            f_new = objective(nw, nb)
            if f_new <= f_cur - 1e-4 * t * decrease or t < 1e-10:
                break
            t *= 0.5
        w, b, f_cur = nw, nb, f_new
    data.unpersist()
    return w, b


def platt_fit(margins: DataFrame, margin: str, label: str, max_iter: int = 100) -> tuple[float, float]:
    """A, B maximising the likelihood of P(y=1) = 1 / (1 + exp(A·m + B)).

    Newton's method on the two parameters; each step is one aggregate.
    """
    m, y = F.col(margin).cast("double"), F.col(label).cast("double")
    data = margins.select(m.alias("m"), y.alias("y")).persist()
    a, bb = 0.0, 0.0
    prior = data.agg(F.avg("y")).first()[0] or 0.5
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bb = float(np.log((1 - prior) / prior))
    for _ in range(max_iter):
        z = F.col("m") * F.lit(a) + F.lit(bb)
        p = 1.0 / (1.0 + F.exp(z))                   # P(y = 1)
        r = F.col("y") - p                           # d(-loglik)/dz = y − p
        wgt = p * (1.0 - p)
        row = data.agg(F.sum(r * F.col("m")).alias("ga"), F.sum(r).alias("gb"),
                       F.sum(wgt * F.col("m") * F.col("m")).alias("haa"), F.sum(wgt * F.col("m")).alias("hab"),
                       F.sum(wgt).alias("hbb")).first()
        g = np.array([row["ga"], row["gb"]])
        H = np.array([[row["haa"], row["hab"]], [row["hab"], row["hbb"]]]) + 1e-12 * np.eye(2)
        step = np.linalg.solve(H, g)
        a, bb = a - step[0], bb - step[1]
        if np.max(np.abs(step)) < 1e-10:
            break
    data.unpersist()
    return float(a), float(bb)


def platt_probability(margin: Column, a: float, b: float) -> Column:
    return 1.0 / (1.0 + F.exp(margin * F.lit(a) + F.lit(b)))


# ---- Nyström features for the RBF kernel ----

def nystrom_map(landmarks: np.ndarray, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks and the projection K_LL^(-1/2) (non-positive eigenvalues dropped)."""
    d2 = ((landmarks[:, None, :] - landmarks[None, :, :]) ** 2).sum(-1)
    K = np.exp(-gamma * d2)
    vals, vecs = np.linalg.eigh(K)
    keep = vals > 1e-10 * vals.max()
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    return landmarks, proj


def rbf_features(points: np.ndarray, landmarks: np.ndarray, proj: np.ndarray, gamma: float) -> np.ndarray:
    """Nyström features of a batch of rows, computed for ``NYSTROM_ROWS`` of them at a time."""
    found = np.zeros((len(points), proj.shape[1]))
    for low in range(0, len(points), NYSTROM_ROWS):
        squares = squared_distances(points[low:low + NYSTROM_ROWS], landmarks)
        found[low:low + NYSTROM_ROWS] = np.exp(-gamma * squares) @ proj
    return found


def nystrom_features(df: DataFrame, features: Sequence[str], landmarks: np.ndarray, proj: np.ndarray,
                     gamma: float, keep: Sequence[str], out: str = "nys") -> DataFrame:
    """Append an array column of Nyström RBF features, computed per Arrow batch."""
    feats = list(features)
    keep = list(keep)
    schema = df.select(*keep).schema.add(out, T.ArrayType(T.DoubleType()))

    def run(batches):
        for pdf in batches:
            res = pdf[keep].copy()
            res[out] = list(rbf_features(pdf[feats].to_numpy(dtype=float), landmarks, proj, gamma))
            yield res
    return df.select(*keep, *[c for c in feats if c not in keep]).mapInPandas(run, schema)


def hashed_landmarks(df: DataFrame, key: str, features: Sequence[str], m: int, seed: int = 7) -> np.ndarray:
    """Up to m rows picked by key hash (a bounded top-m), as a matrix."""
    rows = (df.withColumn("_h", row_hash(F.col(key), seed)).orderBy("_h", key).limit(m)
              .select(*features).collect())
    return np.array([[float(v) for v in r] for r in rows]) if rows else np.zeros((0, len(features)))


# ---- tree ensembles ----

def random_forest_classifier(train: DataFrame, features: Sequence[str], label: str, trees: int = 100,
                             features_per_split: str = "sqrt", seed: int = 42, max_depth: int = 12):
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                                featureSubsetStrategy=features_per_split, seed=seed, maxDepth=max_depth,
                                probabilityCol="probability")
    return rf.fit(assemble(train, features).select("features", F.col(label).cast("double").alias(label)))


def regressor(kind: str, label: str, seed: int = 42, trees: int = 200):
    """MLlib's tree ensembles: 'random_forest' (bootstrapped trees) and 'boosted_trees'."""
    if kind == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, seed=seed,
                                     featureSubsetStrategy="all", maxDepth=10, bootstrap=True)
    if kind == "boosted_trees":
        return GBTRegressor(featuresCol="features", labelCol=label, maxIter=50, maxDepth=3, stepSize=0.1,
                            seed=seed, subsamplingRate=0.8)
    raise ValueError(f"unknown regressor {kind!r}")


def fit_regressor(kind: str, train: DataFrame, features: Sequence[str], label: str, seed: int = 42,
                  trees: int = 200):
    """Fit a 'random_forest', 'boosted_trees' or 'extra_trees' (random thresholds, no bootstrap)."""
    if kind == "extra_trees":
        return fit_extra_trees(train, features, label, trees, seed=seed)
    data = assemble(train, features).select("features", F.col(label).cast("double").alias(label))
    return regressor(kind, label, seed, trees).fit(data)


def hash_threshold(share: float) -> int:
    return int(share * HASH_SPACE)
