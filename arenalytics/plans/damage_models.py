"""Champion damage regressors: a baseline forest, a cross-validated leaderboard of
three tree ensembles, a refit of the winner, and batch prediction from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_half_up
from ..operators import evaluate, models
from ..operators.extra_trees import fit_extra_trees
from ..operators.prepare import merge_shards
from ..operators.relational import align_columns, drop_missing, split_random
from ..session import fresh_folder
from ..sources.tables import read_tables
from . import match_reports
from .win_model import model_name, model_store

DAMAGE_FEATURES = ["avg_kills", "avg_deaths", "avg_assists", "avg_gold"]
TARGET = "avg_damage"
CANDIDATES = ("random_forest", "extra_trees", "boosted_trees")
MODEL_LABELS = {"random_forest": "RandomForestRegressor"}


def champion_rows(spark: SparkSession, folder: str) -> DataFrame:
    return match_reports.champion_features_table(spark, folder).persist()


def _metrics(model, rows: DataFrame) -> dict:
    scored = model.transform(models.assemble(rows, DAMAGE_FEATURES))
    return evaluate.regression_metrics(scored, TARGET, "prediction").first().asDict()


def train_damage_model_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = models.split_exact(champion_rows(spark, folder), "champion", 0.2, 42, at_least_one=True).persist()
    train, test = rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "test")
    model = models.fit_regressor("random_forest", train, DAMAGE_FEATURES, TARGET, seed=42, trees=200)
    m = _metrics(model, test)
    out = spark.createDataFrame([("RandomForestRegressor", train.count(), m["n"], m["r2"], m["rmse"])],
                                "model string, train_rows bigint, test_rows bigint, r2 double, rmse double")
    out = out.select("model", "train_rows", "test_rows", round_half_up("r2", 4).alias("r2"),
                     round_half_up("rmse", 4).alias("rmse")).persist()
    model_store(spark).save(model_name("baseline", folder), model, out)
    return out


def cv_leaderboard(rows: DataFrame, key: str, features, target: str, candidates=CANDIDATES, folds: int = 3,
                   train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Mean R², RMSE and MAE over ``folds`` folds of a repeatable training part, ranked by R²."""
    spark = rows.sparkSession
    part = models.split_exact(rows, key, 1.0 - train_share, seed).filter(F.col("side") == "train")
    part = part.withColumn("_fold", models.fold_of(key, folds, seed)).persist()
    results = []
    for kind in candidates:
        for k in range(folds):
            fit_rows = part.filter(F.col("_fold") != k)
            eval_rows = part.filter(F.col("_fold") == k)
            if fit_rows.isEmpty() or eval_rows.isEmpty():
                continue
            model = models.fit_regressor(kind, fit_rows, features, target, seed=seed)
            scored = model.transform(models.assemble(eval_rows, features))
            m = evaluate.regression_metrics(scored, target, "prediction").first()
            results.append((kind, k, m["r2"], m["rmse"], m["mae"]))
    per_fold = spark.createDataFrame(results, "model string, fold int, r2 double, rmse double, mae double")
    board = per_fold.groupBy("model").agg(round_half_up(F.avg("r2"), 4).alias("r2"),
                                          round_half_up(F.avg("rmse"), 4).alias("rmse"),
                                          round_half_up(F.avg("mae"), 4).alias("mae"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model"))  # one row per candidate
    return board.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def automl_damage_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return cv_leaderboard(champion_rows(spark, folder), "champion", DAMAGE_FEATURES, TARGET).persist()


def refit_best_damage_model_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = champion_rows(spark, folder)
    best = automl_damage_leaderboard_job(spark, folder).filter(F.col("rank") == 1).first()
    kind = best["model"]
    model = models.fit_regressor(kind, rows, DAMAGE_FEATURES, TARGET, seed=42)
    m = _metrics(model, rows)
    out = spark.createDataFrame([(kind, rows.count(), m["r2"])], "model string, rows bigint, r2_train double")
    model_store(spark).save(model_name("automl", folder), model, out.persist(), extra={"candidate": kind})
    return out


def predict_damage(spark: SparkSession, store, model_key: str, model_type: str, features: DataFrame,
                   key: str = "champion") -> DataFrame:
    """Predict with a stored model; absent or NULL features count as 0. Fails if not stored."""
    if not store.exists(model_key):
        raise FileNotFoundError(f"the {model_type!r} damage model has not been trained")
    model = store.load(model_key)
    aligned = align_columns(features, DAMAGE_FEATURES, fill=0, keep=[key])
    scored = model.transform(models.assemble(aligned, DAMAGE_FEATURES))
    return scored.select(key, F.lit(model_type).alias("model_used"),
                         round_half_up("prediction", 4).alias("prediction"))


def predict_damage_job(spark: SparkSession, folder: str, model_type: str = "baseline") -> DataFrame:
    """Predict every champion's damage with a stored model; fails if it has not been trained."""
    return predict_damage(spark, model_store(spark), model_name(model_type, folder), model_type,
                          champion_rows(spark, folder))


def train_and_predict_damage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the baseline model, then predict with the stored copy."""
    train_damage_model_job(spark, folder).collect()
    return predict_damage_job(spark, folder)


PLAYER_FEATURES = ["kills", "deaths", "assists", "goldearned"]


def extra_trees_damage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Damage of every participant as extremely randomised trees predict it; a fifth of the rows is held out.

    The fitted model is stored, and its splits are written as a table.
    """
    t = read_tables(spark, folder, ["stats1", "stats2"])
    columns = ["id", *PLAYER_FEATURES, "totdmgtochamp"]
    rows = drop_missing(merge_shards(t["stats1"].select(columns), t["stats2"].select(columns)), columns[1:])
    rows = split_random(rows, "id", 0.2).withColumn("held_out", F.col("side") == "test").persist()
    train = rows.where(~F.col("held_out"))
    if train.isEmpty():
        return rows.select("id", "held_out", F.lit(None).cast("double").alias("prediction"))
    model = fit_extra_trees(train, PLAYER_FEATURES, "totdmgtochamp")
    model_store(spark).save(model_name("extra_trees", folder), model)
    model.splits(spark).write.parquet(fresh_folder(spark, "extra-trees-splits"))
    return model.transform(rows).select("id", "held_out", "prediction")
