"""Jobs against numpy computations of the same results, or against the laws they must keep."""

import numpy as np
import pandas as pd
import pytest

from arenalytics.operators import relational, stats
from arenalytics.plans import ad_views, damage_models, match_stats, screenings, streams, win_model
from arenalytics.sources.store import ModelStore

MEASURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI", "DiabetesPedigreeFunction", "Age"]


@pytest.fixture(scope="module")
def screened(sf001):
    """Line numbers, outcomes and z-scored measures of the complete screening rows."""
    rows = pd.read_parquet(f"{sf001}/checkups.parquet").dropna(subset=MEASURES).sort_values("line_no")
    matrix = rows[MEASURES].to_numpy(float)
    spread = matrix.std(axis=0)
    return rows["line_no"].to_numpy(), rows["Outcome"].to_numpy(), (matrix - matrix.mean(axis=0)) / np.where(spread == 0, 1, spread)


def test_principal_components(spark, sf001, screened):
    lines, _, z = screened
    values, vectors = np.linalg.eigh(z.T @ z)
    got = screenings.pca_project_job(spark, sf001).toPandas().sort_values("line_no")
    assert got["line_no"].tolist() == lines.tolist()
    for name, vector in (("pc1", vectors[:, -1]), ("pc2", vectors[:, -2])):
        assert np.allclose(np.abs(got[name]), np.abs(z @ vector), atol=1e-6)
    shares = screenings.explained_variance_job(spark, sf001).toPandas().sort_values("component")
    assert np.allclose(shares["ratio"], values[::-1] / values.sum()) and shares["cumulative"].iloc[-1] == pytest.approx(1)


def test_kmeans_is_settled(spark, sf001, screened):
    lines, _, z = screened
    got = screenings.kmeans_job(spark, sf001).toPandas().sort_values("line_no")
    assert got["line_no"].tolist() == lines.tolist()
    cluster = got["cluster"].to_numpy()
    centres = np.stack([z[cluster == c].mean(axis=0) for c in range(3)])
    away = np.linalg.norm(z[:, None] - centres, axis=2)
    assert np.allclose(away[np.arange(len(z)), cluster], got["distance"], atol=1e-6)
    assert (away.min(axis=1) >= got["distance"] - 1e-6).all()


def test_calibrated_scores_rise_with_the_margin(spark, sf001, screened):
    got = screenings.calibrate_scores_job(spark, sf001).toPandas().sort_values("margin")
    assert len(got) == len(screened[0]) and got["probability"].is_monotonic_increasing
    outcome = dict(zip(screened[0], screened[1]))
    assert got["probability"].mean() == pytest.approx(np.mean([outcome[i] for i in got["line_no"]]), abs=0.01)


def test_forest_beats_the_commoner_class(spark, sf001):
    truth = pd.read_parquet(f"{sf001}/checkups.parquet").set_index("line_no")["Outcome"]
    got = screenings.forest_classifier_job(spark, sf001).toPandas().set_index("line_no")
    label = truth[got.index]
    assert (got["prediction"] == label).mean() > max(label.mean(), 1 - label.mean())


def test_votes_of_the_nearest_visitors(spark, sf001):
    train, test = (d.toPandas() for d in ad_views.knn_sides(spark, sf001))
    if len(train) < len(test):
        train, test = test, train
    got = ad_views.knn_classify_job(spark, sf001).toPandas().set_index("line_no")
    errors = ad_views.knn_error_sweep_job(spark, sf001).toPandas().set_index("k")
    label = pd.read_parquet(f"{sf001}/ad_views.parquet").set_index("line_no")["clicked_on_ad"]
    assert set(got["prediction"]) <= {0, 1} and (got["vote_share"] >= 0.5).all()
    assert errors.loc[5, "error"] == pytest.approx((got["prediction"] != label[got.index]).mean())
    assert errors.loc[5, "test_rows"] == len(got) and sorted(errors.index) == list(range(1, 30))
    weighted = ad_views.knn_classify_weighted_job(spark, sf001).toPandas().set_index("line_no")
    assert (weighted["prediction"] == label[weighted.index]).mean() > 0.9


def test_logistic_model_is_at_its_optimum(spark, sf001):
    rows = win_model.eligible_rows(spark, sf001).toPandas()
    found = {r.term: r.coefficient for r in win_model.logistic_regression_job(spark, sf001).collect()}
    x, weights = rows[win_model.WIN_FEATURES].to_numpy(float), np.array([found[f] for f in win_model.WIN_FEATURES])
    wrong = 1 / (1 + np.exp(-(x @ weights + found["intercept"]))) - rows["win"].to_numpy(float)
    scale = np.abs(x).sum(axis=0)
    assert abs(wrong.sum()) < 1e-4 * len(x) and (np.abs(x.T @ wrong + weights) < 1e-4 * scale).all()


def test_stored_win_model_scores_as_before(spark, sf001):
    metrics = win_model.train_win_model_job(spark, sf001).first()
    assert metrics.roc_auc > 0.7 and metrics.test_rows == pytest.approx(0.2 * (metrics.test_rows + metrics.train_rows), abs=1)
    scored = win_model.score_win_probability_job(spark, sf001).toPandas()
    assert np.allclose(scored["prob_win"] + scored["prob_lose"], 1)
    assert (scored["prediction"] == (scored["prob_win"] > 0.5)).all() and scored["id"].is_unique
    again = win_model.save_and_reload_model_job(spark, sf001).toPandas()
    assert len(again) and (again["prob_before"] == again["prob_after"]).all()


def test_descent_ends_near_the_least_squares_line(spark, sf001):
    rows = match_stats.merged_stats(spark, sf001).select("goldearned", "win").dropna().toPandas().astype(float)
    slope = rows["goldearned"].corr(rows["win"]) * rows["win"].std(ddof=0)
    for job, near in ((match_stats.linear_gd_job, 1e-3), (match_stats.linear_minibatch_sgd_job, 0.03)):
        got = job(spark, sf001).first()
        assert got.n == len(rows) and got.w0 == pytest.approx(rows["win"].mean(), abs=near) and got.w1 == pytest.approx(slope, abs=near)


def test_classification_report_follows_the_confusion_matrix(spark, sf001):
    cells = match_stats.confusion_matrix_job(spark, sf001).toPandas()
    actual, predicted, count = cells.columns[:3]
    report = match_stats.classification_report_job(spark, sf001).toPandas().set_index("class")
    for c in (0, 1):
        hit = cells[(cells[actual] == c) & (cells[predicted] == c)][count].sum()
        assert report.loc[str(c), "support"] == cells[cells[actual] == c][count].sum()
        assert report.loc[str(c), "recall"] == pytest.approx(hit / cells[cells[actual] == c][count].sum())
        assert report.loc[str(c), "precision"] == pytest.approx(hit / cells[cells[predicted] == c][count].sum())


def test_missing_damage_model_is_an_error(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1.0)], "champion string, avg_kills double")
    with pytest.raises(FileNotFoundError):
        damage_models.predict_damage(spark, ModelStore(spark, str(tmp_path)), "none", "automl", rows)


def test_match_stream_reads_a_file_and_a_folder(spark, sf001, tmp_path):
    matches = spark.read.parquet(f"{sf001}/matches.parquet")
    matches.repartition(3).write.parquet(f"{tmp_path}/matches.parquet")
    want = matches.select("id").distinct().count()
    for folder in (sf001, str(tmp_path)):
        got = streams.stream_match_ingest_job(spark, folder)
        assert got.count() == got.select("id").distinct().count() == want


def test_null_keys_and_groups_stay(spark):
    rows = spark.createDataFrame([(None, "a"), ("k", None), ("z", "a"), ("y", None)], "k string, g string")
    got = relational.split_stratified(rows, "k", "g", test=0.5)
    assert got.count() == 4 and got.where("side = 'test'").count() == 2


def test_t_test_with_an_empty_group(spark):
    got = stats.t_test(spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 1)], "v double, g int"), "v", "g", 1, 0).first()
    assert (got.n_a, got.n_b, got.t, got.p_value) == (3, 0, None, None)
