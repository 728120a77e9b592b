"""End-to-end studies that chain the operators, each reporting (step, metric, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate, linear, profile, relational, stats
from ..session import fresh_folder
from ..sources.csv import write_csv
from ..sources.tables import read_tables
from . import ad_views, match_stats


def _rows(spark: SparkSession, items) -> DataFrame:
    return spark.createDataFrame([(s, m, None if v is None else float(v)) for s, m, v in items],
                                 "step string, metric string, value double")


def ad_click_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, correlate, split, scale, sweep k, weighted k-NN, evaluate, two tests."""
    views = ad_views.ad_views(spark, folder)
    items = []
    ov = profile.table_overview(views).first()
    items += [("profile", "rows", ov["rows"]), ("profile", "columns", ov["columns"])]
    for r in profile.missing_profile(views).filter(F.col("column") == "*").collect():
        items.append(("profile", "missing_share", r["share"]))
    for r in stats.target_correlation(views, "clicked_on_ad", ad_views.KNN_FEATURES).collect():
        items.append(("correlate", f"r_{r['feature']}", r["r"]))
    sweep = ad_views.knn_error_sweep_job(spark, folder).collect()
    best = min(sweep, key=lambda r: (r["error"], r["k"]))
    items += [("sweep", "best_k", best["k"]), ("sweep", "best_error", best["error"])]
    pred = ad_views.knn_classify_weighted_job(spark, folder)
    truth = views.select("line_no", F.col("clicked_on_ad").alias("label"))
    m = evaluate.binary_metrics(pred.join(truth, "line_no")).first()
    items += [("evaluate", n, m[n]) for n in ("accuracy", "precision", "recall", "f1")]
    tt = ad_views.t_test_job(spark, folder).first()
    cs = ad_views.chi_square_test_job(spark, folder).first()
    items += [("t_test", "t", tt["t"]), ("t_test", "p_value", tt["p_value"]),
              ("chi_square", "statistic", cs["statistic"]), ("chi_square", "p_value", cs["p_value"])]
    return _rows(spark, items)


def match_stats_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles, a group t-test, a correlation test, ranked correlations and descent weights."""
    merged = match_stats.merged_stats(spark, folder).persist()
    items = []
    for r in profile.numeric_profile(merged, match_stats.PROFILE_COLUMNS).collect():
        items += [("profile", f"mean_{r['column']}", r["mean"]), ("profile", f"median_{r['column']}", r["median"])]
    tt = stats.t_test(merged, "kills", "win", 1, 0).first()
    items += [("t_test_kills_by_win", "t", tt["t"]), ("t_test_kills_by_win", "p_value", tt["p_value"])]
    pt = stats.pearson_test(merged, "goldearned", "win").first()
    items += [("pearson_gold_win", "r", pt["r"]), ("pearson_gold_win", "p_value", pt["p_value"])]
    for r in match_stats.target_correlation_job(spark, folder).filter(F.col("rank") <= 5).collect():
        items.append(("target_correlation", f"rank{r['rank']}_{r['feature']}", r["r"]))
    gd = linear.linear_gd(merged, "goldearned", "win").first()
    items += [("linear_gd", "w0", gd["w0"]), ("linear_gd", "w1", gd["w1"])]
    return _rows(spark, items)


def explore_stats_sample_job(spark: SparkSession, folder: str, per_shard: int = 1000) -> DataFrame:
    """A hashed sample of each shard (the cap is the point of this exploration), unioned,
    typed, exported as CSV and binned for histograms and a scatter plot."""
    t = read_tables(spark, folder, ["stats1", "stats2"])
    parts = [relational.sample_n(df, "id", per_shard) for df in (t["stats1"], t["stats2"])]
    sample = relational.union_shards(parts).persist()
    kinds = profile.classify_columns(sample)
    write_csv(sample, fresh_folder(spark, "explore-sample"))
    out = None
    for c in ("kills", "goldearned", "totdmgtochamp"):
        h = profile.histogram(sample, c, 30).select(F.lit("histogram").alias("chart"), F.lit(c).alias("column"),
                                                     F.col("bin").cast("string").alias("cell"), "count")
        out = h if out is None else out.unionByName(h)
    sc = profile.scatter_bins(sample, "kills", "goldearned", hue="win", cells=20).select(
        F.lit("scatter").alias("chart"), F.lit("kills_vs_goldearned").alias("column"),
        F.concat_ws(",", "x_cell", "y_cell", F.coalesce(F.col("hue").cast("string"), F.lit("null"))).alias("cell"),
        "count")
    binary = kinds.filter("binary").select(F.lit("binary_columns").alias("chart"), "column",
                                           F.lit("").alias("cell"), "distinct_values")
    return out.unionByName(sc).unionByName(binary.withColumnRenamed("distinct_values", "count"))
