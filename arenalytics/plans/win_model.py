"""The win model: a logistic model of a participant's win from kills, deaths,
assists and gold, trained on a repeatable 80/20 split, stored with its metrics."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate, models
from ..operators.reports import distinct_by_key
from ..session import output_root
from ..sources.store import ModelStore
from ..sources.tables import read_table

WIN_FEATURES = ["kills", "deaths", "assists", "goldearned"]


def model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, output_root(spark) + "/models")


def model_name(base: str, folder: str) -> str:
    """Models are stored per input folder, so tables of different sizes never share one."""
    return f"{base}-{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:10]}"


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stats1 rows whose four features are present."""
    rows = distinct_by_key(read_table(spark, folder, "stats1").select("id", "win", *WIN_FEATURES), "id")
    cond = F.lit(True)
    for c in WIN_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def eligible_rows(spark: SparkSession, folder: str) -> DataFrame:
    return scoring_rows(spark, folder).filter(F.col("win").isNotNull())


def fit_win_model(spark: SparkSession, folder: str):
    """Fit on the training side; returns (model, metrics row DataFrame)."""
    rows = models.split_exact(eligible_rows(spark, folder), "id", 0.2, 42).persist()
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    model = models.logistic_regression(train, WIN_FEATURES, "win", C=1.0)
    scored = model.transform(models.assemble(test, WIN_FEATURES)).select(
        F.col("win").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
        models.positive_probability("probability").alias("score"))
    m = evaluate.binary_metrics(scored).first()
    auc = evaluate.roc_auc(scored, "label", "score").first()["auc"]
    n_train = train.count()
    metrics = spark.createDataFrame(
        [(n_train, m["rows"], m["accuracy"], m["precision"], m["recall"], m["f1"], auc)],
        "train_rows bigint, test_rows bigint, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double")
    rows.unpersist()
    return model, metrics


def train_win_model_job(spark: SparkSession, folder: str) -> DataFrame:
    model, metrics = fit_win_model(spark, folder)
    metrics = metrics.persist()
    model_store(spark).save(model_name("win_model", folder), model, metrics)
    return metrics


def _stored_win_model(spark: SparkSession, folder: str):
    store, name = model_store(spark), model_name("win_model", folder)
    if not store.exists(name):
        train_win_model_job(spark, folder).collect()
    return store.load(name)


def score_rows(model, rows: DataFrame, key: str = "id") -> DataFrame:
    """``key, prediction, prob_win, prob_lose`` for every row (threshold 0.5)."""
    scored = model.transform(models.assemble(rows, WIN_FEATURES))
    p = models.positive_probability("probability")
    return scored.select(key, F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
                         p.alias("prob_win"), (1.0 - p).alias("prob_lose"))


def score_win_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_rows(_stored_win_model(spark, folder), scoring_rows(spark, folder))


def save_and_reload_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save with metrics, load back, and score every row with both copies."""
    model, metrics = fit_win_model(spark, folder)
    store, name = model_store(spark), model_name("win_model_copy", folder)
    store.save(name, model, metrics)
    reloaded = store.load(name)
    rows = scoring_rows(spark, folder).persist()
    before = score_rows(model, rows).select("id", F.col("prob_win").alias("prob_before"))
    after = score_rows(reloaded, rows).select("id", F.col("prob_win").alias("prob_after"))
    return before.join(after, "id", "inner")


def logistic_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 (C = 1) logistic model of win on all eligible rows."""
    model = models.logistic_regression(eligible_rows(spark, folder), WIN_FEATURES, "win", C=1.0)
    return models.coefficient_table(spark, WIN_FEATURES, model.coefficients.toArray(), model.intercept)
