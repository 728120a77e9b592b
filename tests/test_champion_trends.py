import pytest

from arenalytics.plans import champion_trends as trends

CASES = [(trends.champion_meta_by_patch_job, trends.CHAMPION_META_BY_PATCH_SQL),
         (trends.champion_matchups_job, trends.CHAMPION_MATCHUPS_SQL),
         (trends.champion_builds_job, trends.CHAMPION_BUILDS_SQL)]


def test_backtest_covers_the_later_season(spark, sf001):
    rows = trends.backtest_win_model_job(spark, sf001).collect()
    assert sum(r.test_rows for r in rows) > 0
    assert all(0 <= r.accuracy <= 1 for r in rows)
    assert sum(r.test_rows * r.roc_auc for r in rows if r.roc_auc) / sum(r.test_rows for r in rows if r.roc_auc) > 0.6


def test_auc_counts_ties_half(spark):
    scored = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.9), ("a", 1, 0.2), ("a", 0, 0.1), (None, 1, 0.4)], "patch string, win int, score double")
    got = {r.patch: tuple(r)[1:] for r in trends.accuracy_and_auc(scored, "patch").collect()}
    assert got == {"a": (4, 0.5, pytest.approx(2.5 / 4)), None: (1, 0.0, None)}
