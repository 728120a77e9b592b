"""Jobs over the health-screening file: summaries and the stratified split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector

from ..operators import models, prepare, profile, relational
from ..sources.tables import read_table

MEASURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
            "DiabetesPedigreeFunction", "Age"]
DESCRIBED = MEASURES + ["Outcome"]


def checkups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkups")


def complete_checkups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with every measure present (NaN counts as missing)."""
    return relational.drop_missing(checkups(spark, folder), MEASURES)


def scaled_checkups(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with each measure z-scored by its mean and population deviation."""
    rows = complete_checkups(spark, folder)
    params = prepare.scaler_params(rows, MEASURES)
    return prepare.apply_scaler(rows, params).withColumn(
        "y", F.when(F.col("Outcome") == 1, 1).otherwise(-1)).select("line_no", "Outcome", "y", *MEASURES)


def linear_svm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the squared-hinge linear SVM (C = 1) of screening outcome."""
    w, b = models.squared_hinge_svm(scaled_checkups(spark, folder), MEASURES, "y", C=1.0)
    return models.coefficient_table(spark, MEASURES, w, b)


def out_of_fold_margins(rows: DataFrame, key: str, folds: int = 5) -> DataFrame:
    """Each row's margin from a linear SVM fitted without its fold."""
    rows = rows.withColumn("_fold", models.fold_of(key, folds)).persist()
    parts = []
    for k in range(folds):
        fit_rows = rows.filter(F.col("_fold") != k)
        w, b = models.squared_hinge_svm(fit_rows, MEASURES, "y", C=1.0)
        margin = F.lit(float(b))
        for f, wi in zip(MEASURES, w):
            margin = margin + F.col(f) * F.lit(float(wi))
        parts.append(rows.filter(F.col("_fold") == k).select(key, "Outcome", margin.alias("margin")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calibrate_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    margins = out_of_fold_margins(scaled_checkups(spark, folder), "line_no", 5).persist()
    a, b = models.platt_fit(margins, "margin", "Outcome")
    return margins.select("line_no", "margin", models.platt_probability(F.col("margin"), a, b).alias("probability"))


def sided_scaled_checkups(spark: SparkSession, folder: str) -> DataFrame:
    sides = split_checkups_stratified_job(spark, folder)
    return scaled_checkups(spark, folder).join(sides, "line_no", "inner")


def rbf_svm_job(spark: SparkSession, folder: str, landmarks: int = 256) -> DataFrame:
    """RBF-kernel SVM (C = 1) through Nyström features of hashed training landmarks."""
    rows = sided_scaled_checkups(spark, folder).persist()
    train = rows.filter(F.col("side") == "train")
    var = train.select(F.explode(F.array(*[F.col(c) for c in MEASURES])).alias("v")).agg(
        F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (len(MEASURES) * var)
    marks, proj = models.nystrom_map(models.hashed_landmarks(train, "line_no", MEASURES, landmarks), gamma)
    mapped = models.nystrom_features(rows, MEASURES, marks, proj, gamma, keep=["line_no", "Outcome", "side"])
    mapped = mapped.withColumn("features", array_to_vector("nys")).persist()
    fit_rows = mapped.filter(F.col("side") == "train")
    n = fit_rows.count()
    svc = LinearSVC(featuresCol="features", labelCol="Outcome", regParam=1.0 / max(n, 1), maxIter=100,
                    standardization=False, tol=1e-6)
    model = svc.fit(fit_rows.withColumn("Outcome", F.col("Outcome").cast("double")))
    scored = model.transform(mapped.filter(F.col("side") == "test"))
    return scored.select("line_no", F.col("prediction").cast("int").alias("prediction"))


def forest_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree forest, floor(sqrt(8)) = 2 features per split, on unscaled measures."""
    rows = complete_checkups(spark, folder).join(split_checkups_stratified_job(spark, folder), "line_no")
    train = rows.filter(F.col("side") == "train")
    k = str(int(np.floor(np.sqrt(len(MEASURES)))))
    model = models.random_forest_classifier(train, MEASURES, "Outcome", trees=100, features_per_split=k)
    scored = model.transform(models.assemble(rows.filter(F.col("side") == "test"), MEASURES))
    p1 = models.positive_probability("probability")
    return scored.select("line_no", F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
                         p1.alias("prob_1"))


def knn_neighbours_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest other rows of every complete, scaled screening row."""
    from ..operators.neighbors import knn_join
    rows = scaled_checkups(spark, folder)
    neigh = knn_join(rows, rows.withColumnRenamed("line_no", "neighbour"), MEASURES, k, "line_no", "neighbour",
                     exclude_self=True)
    return neigh.select("line_no", "rank", "neighbour", "distance")


def tsne_embedding_job(spark: SparkSession, folder: str, perplexity: float = 30.0, iters: int = 60) -> DataFrame:
    """Two-dimensional t-SNE layout ``(line_no, x, y)`` of the standardized screening rows."""
    from ..operators.layout import tsne_embedding
    return tsne_embedding(scaled_checkups(spark, folder), MEASURES, "line_no", perplexity=perplexity, iters=iters)


def umap_embedding_job(spark: SparkSession, folder: str, neighbors: int = 15, iters: int = 40) -> DataFrame:
    """Two-dimensional UMAP layout ``(line_no, x, y)`` of the standardized screening rows
    from their fuzzy nearest-neighbour graph."""
    from ..operators.layout import umap_embedding
    return umap_embedding(scaled_checkups(spark, folder), MEASURES, "line_no", neighbors=neighbors, iters=iters)


def pca_project_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.reduce import pca_project
    return pca_project(scaled_checkups(spark, folder), MEASURES, "line_no", 2)


def explained_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.reduce import explained_variance
    return explained_variance(scaled_checkups(spark, folder), MEASURES, 2)


def kernel_pca_job(spark: SparkSession, folder: str, kernels=("linear", "poly", "rbf", "sigmoid", "cosine")) -> DataFrame:
    """Two-dimensional kernel PCA of the scaled rows under each kernel."""
    from ..operators.reduce import kernel_pca
    rows = scaled_checkups(spark, folder).persist()
    out = None
    for kind in kernels:
        part = kernel_pca(rows, MEASURES, "line_no", kind, 2).select(
            F.lit(kind).alias("kernel"), "line_no", "x1", "x2")
        out = part if out is None else out.unionByName(part)
    return out


def kmeans_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    from ..operators.cluster import assign, kmeans
    rows = scaled_checkups(spark, folder).persist()
    centers, _ = kmeans(rows, MEASURES, k=k, seed=42)
    return assign(rows, MEASURES, centers).select("line_no", "cluster", "distance")


def choose_k_job(spark: SparkSession, folder: str, ks=tuple(range(2, 11))) -> DataFrame:
    """Inertia and silhouette per k; ``best`` marks the smallest k with the top silhouette."""
    from ..operators.cluster import assign, kmeans, silhouette
    rows = scaled_checkups(spark, folder).persist()
    out = []
    for k in ks:
        centers, inertia = kmeans(rows, MEASURES, k=k, seed=42, starts=1)
        labelled = assign(rows, MEASURES, centers, dist=None).persist()
        sil = silhouette(labelled, MEASURES, "cluster", "line_no").first()["silhouette"]
        out.append((int(k), inertia, sil))
        labelled.unpersist()
    top = max((s for _, _, s in out if s is not None), default=None)
    best_k = min((k for k, _, s in out if s is not None and s == top), default=None)
    return spark.createDataFrame([(k, i, s, k == best_k) for k, i, s in out],
                                 "k int, inertia double, silhouette double, best boolean")


def silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cluster import silhouette
    return silhouette(scaled_checkups(spark, folder), MEASURES, "Outcome", "line_no")


def calinski_harabasz_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cluster import calinski_harabasz
    return calinski_harabasz(scaled_checkups(spark, folder), MEASURES, "Outcome")


def davies_bouldin_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cluster import davies_bouldin
    return davies_bouldin(scaled_checkups(spark, folder), MEASURES, "Outcome")


def describe_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(checkups(spark, folder), DESCRIBED)


def split_checkups_stratified_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = checkups(spark, folder).select("line_no", "Outcome")
    return relational.split_stratified(rows, "line_no", "Outcome", 0.2, 42).select("line_no", "side")


def _describe_sql() -> str:
    parts = []
    for c in DESCRIBED:
        v = f"(CASE WHEN lower({c}::VARCHAR) <> 'nan' THEN {c}::DOUBLE END)"
        parts.append(f"""SELECT '{c}' AS "column", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
  min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50,
  quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM checkups""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()

SPLIT_CHECKUPS_STRATIFIED_SQL = """
WITH h AS (SELECT line_no, Outcome, ('0x' || substr(md5('42:' || line_no::VARCHAR), 1, 8))::BIGINT AS h FROM checkups),
r AS (SELECT *, row_number() OVER (PARTITION BY Outcome ORDER BY h, line_no) AS rk,
             count(*) OVER (PARTITION BY Outcome) AS n FROM h)
SELECT line_no, CASE WHEN rk <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS side FROM r
"""


SCREENING_MODELS = ("knn", "logreg", "svm")


def classify_checkups(spark: SparkSession, folder: str, side_folder: str | None = None) -> DataFrame:
    """k-NN, logistic and calibrated linear SVM after fences, a stratified split and scaling.

    ROC points and confusion matrices per model are written under ``side_folder``.
    """
    from ..operators import evaluate
    from ..operators.neighbors import knn_join, majority_vote
    rows = prepare.iqr_filter_joint(complete_checkups(spark, folder), MEASURES, 1.5)
    sides = relational.split_stratified(rows.select("line_no", "Outcome"), "line_no", "Outcome", 0.2, 42)
    rows = rows.join(sides.select("line_no", "side"), "line_no")
    train = rows.filter(F.col("side") == "train")
    params = prepare.scaler_params(train, MEASURES)
    scaled = prepare.apply_scaler(rows, params).withColumn(
        "y", F.when(F.col("Outcome") == 1, 1).otherwise(-1)).persist()
    tr, te = scaled.filter(F.col("side") == "train"), scaled.filter(F.col("side") == "test")
    scored = {}
    neigh = knn_join(te, tr.withColumnRenamed("line_no", "_n"), MEASURES, 5, "line_no", "_n", payload=["Outcome"])
    votes = neigh.groupBy("line_no").agg(F.avg(F.col("Outcome").cast("double")).alias("score"))
    knn_pred = majority_vote(neigh, "line_no", "Outcome").select("line_no", "prediction")
    scored["knn"] = knn_pred.join(votes, "line_no")
    lr = models.logistic_regression(tr, MEASURES, "Outcome", C=1.0)
    s = lr.transform(models.assemble(te, MEASURES))
    scored["logreg"] = s.select("line_no", F.col("prediction").cast("int").alias("prediction"),
                                models.positive_probability("probability").alias("score"))
    w, b = models.squared_hinge_svm(tr, MEASURES, "y", C=1.0)
    margins = out_of_fold_margins(tr, "line_no", 5)
    a_, b_ = models.platt_fit(margins, "margin", "Outcome")
    m = F.lit(float(b))
    for f, wi in zip(MEASURES, w):
        m = m + F.col(f) * F.lit(float(wi))
    scored["svm"] = te.select("line_no", F.when(m > 0, 1).otherwise(0).alias("prediction"),
                              models.platt_probability(m, a_, b_).alias("score"))
    truth = te.select("line_no", F.col("Outcome").alias("label"))
    out = []
    for name in SCREENING_MODELS:
        j = scored[name].join(truth, "line_no").persist()
        bm = evaluate.binary_metrics(j).first()
        auc = evaluate.roc_auc(j, "label", "score").first()["auc"]
        out.append((name, bm["rows"], bm["accuracy"], bm["precision"], bm["recall"], bm["f1"], auc))
        if side_folder:
            evaluate.roc_curve(j, "label", "score").write.parquet(f"{side_folder}/roc/{name}")
            evaluate.confusion_matrix(j).write.parquet(f"{side_folder}/confusion/{name}")
    return spark.createDataFrame(out, "model string, test_rows bigint, accuracy double, precision double, "
                                      "recall double, f1 double, roc_auc double")


def classify_checkups_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..session import fresh_folder
    return classify_checkups(spark, folder, fresh_folder(spark, "classify-checkups"))


def project_screenings(spark: SparkSession, folder: str, store_root: str | None = None,
                       layouts: bool = True) -> DataFrame:
    """Fenced, scaled rows projected four ways: linearly (PCA), by RBF kernel PCA,
    and by the t-SNE and UMAP layouts; the linear projector (scaler, axes and
    means) is stored as a table, since only it maps new rows."""
    from ..operators.layout import neighbour_lists, tsne_embedding, umap_embedding
    from ..operators.reduce import kernel_pca, pca_fit, project
    rows = prepare.iqr_filter_sequential(complete_checkups(spark, folder), MEASURES, 1.5)
    params = prepare.scaler_params(rows, MEASURES)
    scaled = prepare.apply_scaler(rows, params).select("line_no", *MEASURES).persist()
    V, _, means = pca_fit(scaled, MEASURES, k=2)
    lin = project(scaled, MEASURES, V, means, ["x", "y"], ["line_no"]).withColumn("method", F.lit("pca"))
    ker = kernel_pca(scaled, MEASURES, "line_no", "rbf", 2).select(
        "line_no", F.col("x1").alias("x"), F.col("x2").alias("y")).withColumn("method", F.lit("kernel_pca"))
    views = [lin, ker]
    if layouts:
        lists = neighbour_lists(scaled, MEASURES, "line_no", 90)  # t-SNE takes three times its perplexity
        views.append(tsne_embedding(scaled, MEASURES, "line_no", perplexity=30.0, lists=lists).withColumn("method", F.lit("tsne")))
        views.append(umap_embedding(scaled, MEASURES, "line_no", neighbors=15, lists=lists).withColumn("method", F.lit("umap")))
    if store_root:
        spark.createDataFrame([(f, float(params[f][0]), float(params[f][1]), float(means[i]),
                                float(V[i, 0]), float(V[i, 1])) for i, f in enumerate(MEASURES)],
                              "feature string, scale_mean double, scale_sd double, centre double, "
                              "axis1 double, axis2 double").write.parquet(store_root)
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v.select("line_no", "x", "y", "method"))
    return out.select("method", "line_no", "x", "y")


def project_screenings_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..session import fresh_folder
    return project_screenings(spark, folder, fresh_folder(spark, "projector"))


def compare_projections_job(spark: SparkSession, folder: str, k: int = 3, layouts: bool = True) -> DataFrame:
    """k-means silhouette on the raw scaled rows and on each two-dimensional view:
    PCA, RBF kernel PCA, t-SNE (perplexity 30) and UMAP (15 neighbours)."""
    from ..operators.cluster import assign, kmeans, silhouette
    from ..operators.layout import neighbour_lists, tsne_embedding, umap_embedding
    from ..operators.reduce import kernel_pca, pca_project
    rows = scaled_checkups(spark, folder).persist()
    views = {
        "raw": (rows, MEASURES),
        "pca": (pca_project(rows, MEASURES, "line_no", 2), ["pc1", "pc2"]),
        "kernel_pca": (kernel_pca(rows, MEASURES, "line_no", "rbf", 2), ["x1", "x2"]),
    }
    if layouts:
        lists = neighbour_lists(rows, MEASURES, "line_no", 90)  # t-SNE takes three times its perplexity
        views["tsne"] = (tsne_embedding(rows, MEASURES, "line_no", perplexity=30.0, lists=lists), ["x", "y"])
        views["umap"] = (umap_embedding(rows, MEASURES, "line_no", neighbors=15, lists=lists), ["x", "y"])
    out = []
    for name, (df, feats) in views.items():
        df = df.persist()
        centers, inertia = kmeans(df, feats, k=k, seed=42, starts=1)
        lab = assign(df, feats, centers, dist=None)
        out.append((name, inertia, silhouette(lab, feats, "cluster", "line_no").first()["silhouette"]))
    return spark.createDataFrame(out, "projection string, inertia double, silhouette double")
