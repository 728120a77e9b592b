"""Jobs over the ad-view log: profiles, tests, splits and scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, profile, relational, stats
from ..operators.neighbors import knn_join, majority_vote, vote_sweep, weighted_vote
from ..sources.tables import read_table

CORRELATION_COLUMNS = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "male",
                       "clicked_on_ad"]
SCALED_COLUMNS = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage"]


def ad_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_views")


def table_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_overview(ad_views(spark, folder))


def column_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_sizes(ad_views(spark, folder))


def missing_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(ad_views(spark, folder))


def class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(ad_views(spark, folder), "clicked_on_ad")


def boxplot_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.boxplot_stats(ad_views(spark, folder), "area_income")


def contingency_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.contingency_table(ad_views(spark, folder), "male", "clicked_on_ad")


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(ad_views(spark, folder), CORRELATION_COLUMNS)


def t_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.t_test(ad_views(spark, folder), "daily_time_spent_on_site", "clicked_on_ad", 1, 0)


def chi_square_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi_square_test(ad_views(spark, folder), "male", "clicked_on_ad", yates=True)


def split_ad_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return relational.split_random(ad_views(spark, folder).select("line_no"), "line_no", 0.2, 42)


def sided_ad_views(spark: SparkSession, folder: str) -> DataFrame:
    return relational.split_random(ad_views(spark, folder), "line_no", 0.2, 42)


def standardize_ad_views_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = sided_ad_views(spark, folder)
    train = rows.filter(F.col("side") == "train")
    return prepare.standardize(train, rows, SCALED_COLUMNS, suffix="_z", keep=["line_no"])


_AD_COLS = ["line_no", "daily_time_spent_on_site", "age", "area_income", "daily_internet_usage",
            "ad_topic_line", "city", "male", "country", "viewed_at", "clicked_on_ad"]
_DOUBLES = {"daily_time_spent_on_site", "area_income", "daily_internet_usage"}


def _missing(c: str) -> str:
    return (f"count_if({c} IS NULL OR lower({c}::VARCHAR) = 'nan')" if c in _DOUBLES
            else f"count_if({c} IS NULL)")


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", {_missing(c)} AS missing, {_missing(c)}::DOUBLE / count(*) AS share FROM ad_views"
     for c in _AD_COLS]
    + ["SELECT '*', " + " + ".join(_missing(c) for c in _AD_COLS) + ", ("
       + " + ".join(_missing(c) for c in _AD_COLS) + f")::DOUBLE / (count(*) * {len(_AD_COLS)}) FROM ad_views"])

_WIDTH = {"line_no": 8, "daily_time_spent_on_site": 8, "age": 4, "area_income": 8, "daily_internet_usage": 8,
          "male": 4, "viewed_at": 8, "clicked_on_ad": 4}
COLUMN_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", "
    + (f"count({c}) * {_WIDTH[c]}" if c in _WIDTH else f"coalesce(sum(strlen({c})), 0)")
    + " AS bytes FROM ad_views" for c in _AD_COLS)

_AD_TYPES = {"line_no": "bigint", "daily_time_spent_on_site": "double", "age": "int", "area_income": "double",
             "daily_internet_usage": "double", "ad_topic_line": "string", "city": "string", "male": "int",
             "country": "string", "viewed_at": "timestamp", "clicked_on_ad": "int"}
KNN_FEATURES = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "male"]


def knn_sides(spark: SparkSession, folder: str, features=KNN_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Training and test visitors with all features present, z-scored by the training side."""
    rows = relational.drop_missing(sided_ad_views(spark, folder), features)
    train = rows.filter(F.col("side") == "train")
    params = prepare.scaler_params(train, features)
    scaled = prepare.apply_scaler(rows, params).select("line_no", "side", "clicked_on_ad", *features).persist()
    return scaled.filter(F.col("side") == "train"), scaled.filter(F.col("side") == "test")


def _neighbours(spark, folder, k):
    train, test = knn_sides(spark, folder)
    neigh = knn_join(test.withColumnRenamed("line_no", "q"), train.withColumnRenamed("line_no", "neighbour"),
                     KNN_FEATURES, k, "q", "neighbour", payload=["clicked_on_ad"])
    return neigh, test


def knn_classify_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    neigh, _ = _neighbours(spark, folder, k)
    return majority_vote(neigh, "q", "clicked_on_ad").select(
        F.col("q").alias("line_no"), F.col("prediction").cast("int").alias("prediction"), "vote_share")


def knn_classify_weighted_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    neigh, _ = _neighbours(spark, folder, k)
    return weighted_vote(neigh, "q", "clicked_on_ad", 1).select(
        F.col("q").alias("line_no"), F.col("prediction").cast("int").alias("prediction"),
        F.col("prob_positive").alias("prob_click"))


def knn_error_sweep_job(spark: SparkSession, folder: str, ks=tuple(range(1, 30))) -> DataFrame:
    neigh, test = _neighbours(spark, folder, max(ks))
    preds = vote_sweep(neigh, "q", "clicked_on_ad", ks)
    truth = test.select(F.col("line_no").alias("q"), F.col("clicked_on_ad").alias("_y"))
    return (preds.join(truth, "q", "inner").groupBy("k")
            .agg(F.avg(F.when(F.col("prediction") != F.col("_y"), 1.0).otherwise(0.0)).alias("error"),
                 F.count(F.lit(1)).alias("test_rows"))
            .select(F.col("k").cast("int").alias("k"), "error", "test_rows").orderBy("k"))


GRID_AXES = ["daily_time_spent_on_site", "daily_internet_usage"]


def _mesh_size(start: float, stop: float, step: float) -> int:
    """How many of start, start + step, ... lie below stop."""
    n = max(0, math.ceil((stop - start) / step))
    while n > 0 and start + step * (n - 1) >= stop:
        n -= 1
    while start + step * n < stop:
        n += 1
    return n


def decision_grid(spark: SparkSession, train: DataFrame, x: str, y: str, label: str, key: str,
                  step: float = 0.02, k: int = 5) -> DataFrame:
    """Majority-vote class of the k nearest training rows at every mesh point.

    The mesh spans min − 1 to max + 1 on both (already scaled) axes; points are
    generated by ``range`` on the executors, never on the driver.
    """
    r = train.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    nx, ny = _mesh_size(r["x0"] - 1, r["x1"] + 1, step), _mesh_size(r["y0"] - 1, r["y1"] + 1, step)
    points = spark.range(nx * ny).select(
        (F.col("id") / F.lit(ny)).cast("long").cast("int").alias("i"), F.pmod(F.col("id"), F.lit(ny)).cast("int").alias("j"),
        F.col("id").alias("_pid"))
    points = points.select("i", "j", "_pid", (F.lit(r["x0"] - 1) + F.lit(step) * F.col("i")).alias(x),
                           (F.lit(r["y0"] - 1) + F.lit(step) * F.col("j")).alias(y))
    neigh = knn_join(points, train.withColumnRenamed(key, "_n"), [x, y], k, "_pid", "_n", payload=[label])
    votes = majority_vote(neigh, "_pid", label)
    return points.join(votes, "_pid", "inner").select(
        "i", "j", F.col(x).alias("x"), F.col(y).alias("y"), F.col("prediction").cast("int").alias("prediction"))


def decision_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = relational.drop_missing(sided_ad_views(spark, folder), GRID_AXES)
    train = rows.filter(F.col("side") == "train")
    params = prepare.scaler_params(train, GRID_AXES)
    scaled = prepare.apply_scaler(train, params).select("line_no", "clicked_on_ad", *GRID_AXES)
    return decision_grid(spark, scaled, GRID_AXES[0], GRID_AXES[1], "clicked_on_ad", "line_no")


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{_AD_TYPES[c]}' AS data_type, "
    f"count(*) - {_missing(c)} AS non_null, count(*) AS rows, {len(_AD_COLS)} AS columns FROM ad_views"
    for i, c in enumerate(_AD_COLS))

CLASS_BALANCE_SQL = """
SELECT clicked_on_ad AS value, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ad_views GROUP BY 1 ORDER BY 1 NULLS LAST
"""

BOXPLOT_STATS_SQL = """
WITH v AS (SELECT area_income AS x FROM ad_views WHERE lower(area_income::VARCHAR) <> 'nan'),
q AS (SELECT count(*) n, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) med, quantile_cont(x, 0.75) q3 FROM v)
SELECT n, q1, med AS median, q3,
  (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q
"""

CONTINGENCY_TABLE_SQL = """
WITH a AS (SELECT DISTINCT male AS a FROM ad_views WHERE male IS NOT NULL),
b AS (SELECT DISTINCT clicked_on_ad AS b FROM ad_views WHERE clicked_on_ad IS NOT NULL)
SELECT a.a, b.b, (SELECT count(*) FROM ad_views v WHERE v.male = a.a AND v.clicked_on_ad = b.b) AS count
FROM a CROSS JOIN b
"""


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            xa = f"(CASE WHEN lower({a}::VARCHAR) <> 'nan' THEN {a}::DOUBLE END)"
            xb = f"(CASE WHEN lower({b}::VARCHAR) <> 'nan' THEN {b}::DOUBLE END)"
            if a == b:
                r = f"CASE WHEN regr_sxx({xa}, {xa}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN regr_sxx({xb}, {xa}) > 0 AND regr_syy({xb}, {xa}) > 0 THEN greatest(-1.0, least(1.0, "
                     f"regr_sxy({xb}, {xa}) / sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})))) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM ad_views")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

T_TEST_SQL = """
WITH v AS (SELECT daily_time_spent_on_site x, clicked_on_ad g FROM ad_views
           WHERE lower(daily_time_spent_on_site::VARCHAR) <> 'nan' AND clicked_on_ad IS NOT NULL),
a AS (SELECT count_if(g = 1) n_a, count_if(g = 0) n_b, avg(x) FILTER (WHERE g = 1) mean_a,
             avg(x) FILTER (WHERE g = 0) mean_b, var_samp(x) FILTER (WHERE g = 1) va,
             var_samp(x) FILTER (WHERE g = 0) vb FROM v),
s AS (SELECT *, ((n_a - 1) * coalesce(va, 0) + (n_b - 1) * coalesce(vb, 0)) / nullif(n_a + n_b - 2, 0) AS s2 FROM a)
SELECT n_a, n_b, mean_a, mean_b,
       CASE WHEN n_a + n_b - 2 >= 1 AND s2 > 0 THEN (mean_a - mean_b) / sqrt(s2 * (1.0 / n_a + 1.0 / n_b)) END AS t,
       n_a + n_b - 2 AS df FROM s
"""

CHI_SQUARE_TEST_SQL = """
WITH v AS (SELECT male a, clicked_on_ad b FROM ad_views WHERE male IS NOT NULL AND clicked_on_ad IS NOT NULL),
ca AS (SELECT DISTINCT a FROM v), cb AS (SELECT DISTINCT b FROM v),
o AS (SELECT ca.a, cb.b, (SELECT count(*) FROM v WHERE v.a = ca.a AND v.b = cb.b) AS o FROM ca CROSS JOIN cb),
e AS (SELECT o, sum(o) OVER (PARTITION BY a) * sum(o) OVER (PARTITION BY b) / sum(o) OVER () AS e FROM o),
k AS (SELECT (SELECT count(*) FROM ca) AS ra, (SELECT count(*) FROM cb) AS rb)
SELECT (SELECT count(*) FROM v) AS n,
  CASE WHEN (ra - 1) * (rb - 1) > 0 THEN (SELECT sum(pow(greatest(abs(o - e) - CASE WHEN (ra - 1) * (rb - 1) = 1 THEN 0.5 ELSE 0 END, 0), 2) / e) FROM e) END AS statistic,
  (ra - 1) * (rb - 1) AS df FROM k
"""

SPLIT_AD_VIEWS_SQL = """
SELECT line_no, CASE WHEN ('0x' || substr(md5('42:' || line_no::VARCHAR), 1, 8))::BIGINT < 858993459.2
  THEN 'test' ELSE 'train' END AS side FROM ad_views
"""

STANDARDIZE_AD_VIEWS_SQL = """
WITH s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || line_no::VARCHAR), 1, 8))::BIGINT < 858993459.2
  THEN 'test' ELSE 'train' END AS side FROM ad_views),
p AS (SELECT """ + ", ".join(
    f"avg({c}) FILTER (WHERE side = 'train') m_{c}, "
    f"coalesce(nullif(stddev_pop({c}) FILTER (WHERE side = 'train'), 0), 1) s_{c}" for c in SCALED_COLUMNS) + """ FROM s)
SELECT line_no, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_z" for c in SCALED_COLUMNS) + " FROM s, p"
