"""Jobs over the per-participant statistics shards: merging, profiles, tests,
fences, samples, gradient descent, a fixed outcome rule and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import explain_rules
from ..operators import evaluate, linear, prepare, profile, relational, stats
from ..operators.reports import distinct_by_key
from ..sources.tables import STATS_COLUMNS, read_table, read_tables

PROFILE_COLUMNS = ["kills", "deaths", "assists", "goldearned", "totdmgtochamp", "visionscore", "wardsbought"]
FENCE_COLUMNS = ["kills", "deaths", "assists", "goldearned", "totdmgtochamp"]
CATEGORICAL_COLUMNS = ["player", "role", "position"]


def merged_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Both shards as one table, one row per participant id (stats1 wins)."""
    t = read_tables(spark, folder, ["stats1", "stats2"])
    return prepare.merge_shards(t["stats1"], t["stats2"], "id")


def distinct_stats1(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by_key(read_table(spark, folder, "stats1"), "id")


def numeric_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_profile(merged_stats(spark, folder), PROFILE_COLUMNS)


def classify_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.classify_columns(read_table(spark, folder, "stats1"))


def categorical_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.categorical_profile(read_table(spark, folder, "participants"), CATEGORICAL_COLUMNS)


def one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.one_hot(read_table(spark, folder, "participants"), ["position", "role"], key="id")


def histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(distinct_stats1(spark, folder), "goldearned", 30)


def scatter_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.scatter_bins(distinct_stats1(spark, folder), "kills", "goldearned", hue="win",
                                size="totdmgtochamp", cells=50)


def target_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    features = [c for c in STATS_COLUMNS if c not in ("id", "win")]
    return stats.target_correlation(merged_stats(spark, folder), "win", features)


def pearson_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.pearson_test(merged_stats(spark, folder), "goldearned", "win")


def linear_gd_job(spark: SparkSession, folder: str) -> DataFrame:
    return linear.linear_gd(merged_stats(spark, folder), "goldearned", "win", lr=0.01, epochs=1000)


def linear_minibatch_sgd_job(spark: SparkSession, folder: str) -> DataFrame:
    return linear.linear_minibatch_sgd(merged_stats(spark, folder), "id", "goldearned", "win",
                                       batches=100, lr=0.01, epochs=1000, seed=42)


def iqr_filter_joint_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_stats1(spark, folder).select("id", *FENCE_COLUMNS)
    return prepare.iqr_filter_joint(rows, FENCE_COLUMNS, 1.5)


def iqr_filter_sequential_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_stats1(spark, folder).select("id", *FENCE_COLUMNS)
    return prepare.iqr_filter_sequential(rows, FENCE_COLUMNS, 1.5)


def sample_stats_rows_job(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    ids = read_table(spark, folder, "stats1").select("id").distinct()
    return relational.sample_n(ids, "id", n, seed=42)


def outcome_rules():
    """The fixed notes on a statistics row, in order."""
    return (
        ("high_kills_assists", F.col("kills") + F.col("assists") > 10),
        ("many_deaths", F.col("deaths") > 7),
        ("good_gold", F.col("goldearned") > 12000),
    )


def explain_outcome_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_stats1(spark, folder)
    return rows.select("id", explain_rules(outcome_rules(), "average").alias("notes"))


def rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed win rule: score = kills + assists − deaths, predict a win when score > 5."""
    rows = distinct_stats1(spark, folder).filter(
        F.col("win").isNotNull() & F.col("kills").isNotNull() & F.col("assists").isNotNull()
        & F.col("deaths").isNotNull())
    score = F.col("kills") + F.col("assists") - F.col("deaths")
    return rows.select(F.col("win").alias("label"), score.alias("score"),
                       F.when(score > 5, 1).otherwise(0).alias("prediction"))


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.confusion_matrix(rule_predictions(spark, folder))


def binary_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.binary_metrics(rule_predictions(spark, folder))


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.classification_report(rule_predictions(spark, folder))


def roc_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.roc_curve(rule_predictions(spark, folder))


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.roc_auc(rule_predictions(spark, folder))


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_stats1(spark, folder).filter(
        F.col("totdmgtochamp").isNotNull() & F.col("kills").isNotNull() & F.col("assists").isNotNull())
    pred = 4000 + 1200 * F.col("kills") + 200 * F.col("assists")
    return evaluate.regression_metrics(rows.select(F.col("totdmgtochamp").alias("label"), pred.alias("prediction")))


# ---- SQL statements of the same results (DuckDB over views named like the tables) ----

MERGED_STATS_SQL = """
WITH tagged AS (SELECT *, 0 AS _p FROM stats1 UNION ALL SELECT *, 1 AS _p FROM stats2),
merged AS (SELECT * EXCLUDE (_p) FROM tagged QUALIFY row_number() OVER (PARTITION BY id ORDER BY _p) = 1)
"""


def _profile_sql() -> str:
    parts = []
    for c in PROFILE_COLUMNS:
        parts.append(f"""SELECT '{c}' AS "column", (count(*) - count({c}))::DOUBLE / count(*) AS missing_share,
  min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean,
  quantile_cont({c}, 0.5) AS median, var_samp({c}) AS variance,
  quantile_cont({c}, 0.1) AS q10, quantile_cont({c}, 0.25) AS q25,
  quantile_cont({c}, 0.75) AS q75, quantile_cont({c}, 0.9) AS q90 FROM merged""")
    return MERGED_STATS_SQL + "\nUNION ALL\n".join(parts)


NUMERIC_PROFILE_SQL = _profile_sql()


def _target_corr_sql() -> str:
    feats = [c for c in STATS_COLUMNS if c not in ("id", "win")]
    parts = [f"""SELECT '{c}' AS feature, CASE WHEN regr_sxx(win, {c}) > 0 AND regr_syy(win, {c}) > 0
  THEN greatest(-1.0, least(1.0, regr_sxy(win, {c}) / sqrt(regr_sxx(win, {c}) * regr_syy(win, {c})))) END AS r
  FROM merged""" for c in feats]
    return (MERGED_STATS_SQL + ", feats AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT feature, r, (row_number() OVER (ORDER BY r DESC NULLS LAST, feature))::INT AS rank "
            "FROM feats ORDER BY rank")


TARGET_CORRELATION_SQL = _target_corr_sql()

CLASSIFY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", 'numeric' AS kind, count(DISTINCT {c}) AS distinct_values, "
    f"count(DISTINCT {c}) = 2 AS \"binary\" FROM stats1" for c in STATS_COLUMNS)

CATEGORICAL_PROFILE_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (SELECT '{c}' AS "column", count({c}) AS count,
  (count(*) - count({c}))::DOUBLE / count(*) AS missing_share, count(DISTINCT {c}) AS "distinct",
  (SELECT {c} FROM participants WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "binary" ASC LIMIT 1) AS mode,
  (SELECT count(*) FROM participants WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS mode_freq
  FROM participants)""" for c in CATEGORICAL_COLUMNS)

HISTOGRAM_SQL = """
WITH v AS (SELECT goldearned::DOUBLE AS x FROM (SELECT DISTINCT * FROM stats1) WHERE goldearned IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b FROM v HAVING count(*) > 0),
g AS (SELECT range::INT AS bin FROM range(30)),
c AS (SELECT least(floor((x - a) / ((b - a) / 30))::INT, 29) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT g.bin, a + g.bin * ((b - a) / 30) AS lower, a + (g.bin + 1) * ((b - a) / 30) AS upper,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN r LEFT JOIN c ON g.bin = c.bin ORDER BY g.bin
"""

SCATTER_BINS_SQL = """
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM stats1) WHERE kills IS NOT NULL AND goldearned IS NOT NULL),
r AS (SELECT min(kills)::DOUBLE x0, max(kills)::DOUBLE x1, min(goldearned)::DOUBLE y0, max(goldearned)::DOUBLE y1 FROM v)
SELECT CASE WHEN x1 = x0 THEN 0 ELSE least(floor((kills - x0) / ((x1 - x0) / 50))::INT, 49) END AS x_cell,
       CASE WHEN y1 = y0 THEN 0 ELSE least(floor((goldearned - y0) / ((y1 - y0) / 50))::INT, 49) END AS y_cell,
       win AS hue, count(*) AS count, avg(totdmgtochamp)::DOUBLE AS mean_size
FROM v, r GROUP BY ALL
"""

PEARSON_TEST_SQL = MERGED_STATS_SQL + """, b AS (SELECT goldearned::DOUBLE x, win::DOUBLE y FROM merged
  WHERE goldearned IS NOT NULL AND win IS NOT NULL),
a AS (SELECT count(*) AS n, CASE WHEN count(*) >= 3 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
  THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r FROM b)
SELECT n, r, r * sqrt((n - 2) / (1 - r * r)) AS t, n - 2 AS df FROM a
"""


IQR_FILTER_JOINT_SQL = """
WITH s AS (SELECT DISTINCT id, kills, deaths, assists, goldearned, totdmgtochamp FROM stats1),
q AS (SELECT """ + ",\n".join(
    f"quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3" for c in FENCE_COLUMNS) + """ FROM s)
SELECT s.* FROM s, q WHERE """ + " AND ".join(
    f"NOT coalesce({c} < {c}_1 - 1.5 * ({c}_3 - {c}_1) OR {c} > {c}_3 + 1.5 * ({c}_3 - {c}_1), false)"
    for c in FENCE_COLUMNS)


def _sequential_sql() -> str:
    sql = "WITH s0 AS (SELECT DISTINCT id, kills, deaths, assists, goldearned, totdmgtochamp FROM stats1)"
    for i, c in enumerate(FENCE_COLUMNS):
        sql += (f",\nq{i} AS (SELECT quantile_cont({c}, 0.25) a, quantile_cont({c}, 0.75) b FROM s{i}),"
                f"\ns{i + 1} AS (SELECT s{i}.* FROM s{i}, q{i} WHERE {c} IS NOT NULL AND "
                f"{c} BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))")
    return sql + f"\nSELECT * FROM s{len(FENCE_COLUMNS)}"


IQR_FILTER_SEQUENTIAL_SQL = _sequential_sql()

SAMPLE_STATS_ROWS_SQL = """
SELECT id FROM (SELECT DISTINCT id FROM stats1)
ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT, id LIMIT 5000
"""

EXPLAIN_OUTCOME_RULES_SQL = """
WITH s AS (SELECT DISTINCT id, kills, deaths, assists, goldearned FROM stats1),
n AS (SELECT id, list_filter([CASE WHEN kills + assists > 10 THEN 'high_kills_assists' END,
                             CASE WHEN deaths > 7 THEN 'many_deaths' END,
                             CASE WHEN goldearned > 12000 THEN 'good_gold' END], lambda x: x IS NOT NULL) AS l FROM s)
SELECT id, CASE WHEN len(l) > 0 THEN l ELSE ['average'] END AS notes FROM n
"""

_RULE_SQL = """
WITH r AS (SELECT win AS label, kills + assists - deaths AS score,
                  CASE WHEN kills + assists - deaths > 5 THEN 1 ELSE 0 END AS prediction
           FROM (SELECT DISTINCT * FROM stats1)
           WHERE win IS NOT NULL AND kills IS NOT NULL AND assists IS NOT NULL AND deaths IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = _RULE_SQL + """, v AS (SELECT label AS x FROM r UNION SELECT prediction FROM r)
SELECT a.x AS label, b.x AS prediction, count(r.label) AS count
FROM v a CROSS JOIN v b LEFT JOIN r ON r.label = a.x AND r.prediction = b.x
GROUP BY a.x, b.x ORDER BY 1, 2
"""

BINARY_METRICS_SQL = _RULE_SQL + """, c AS (SELECT count(*) n, count_if(label = prediction) ok,
  count_if(label = 1 AND prediction = 1) tp, count_if(prediction = 1) pp, count_if(label = 1) ap FROM r),
m AS (SELECT n, ok::DOUBLE / n AS accuracy, coalesce(tp::DOUBLE / nullif(pp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(ap, 0), 0) AS recall FROM c)
SELECT n AS rows, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
"""

ROC_AUC_SQL = _RULE_SQL + """, s AS (SELECT score, count_if(label = 1) pos, count_if(label <> 1) neg FROM r GROUP BY score),
c AS (SELECT *, coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM s)
SELECT sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc FROM c
"""

ROC_CURVE_SQL = _RULE_SQL + """, s AS (SELECT score, count_if(label = 1) pos, count_if(label <> 1) neg FROM r GROUP BY score),
t AS (SELECT sum(pos) P, sum(neg) N FROM s),
c AS (SELECT (row_number() OVER (ORDER BY score DESC))::INT AS step, score::DOUBLE AS threshold,
        sum(neg) OVER (ORDER BY score DESC) AS fp, sum(pos) OVER (ORDER BY score DESC) AS tp FROM s)
SELECT 0 AS step, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL SELECT step, threshold, fp::DOUBLE / nullif(N, 0), tp::DOUBLE / nullif(P, 0) FROM c, t
ORDER BY step
"""

REGRESSION_METRICS_SQL = """
WITH r AS (SELECT totdmgtochamp::DOUBLE AS y, (4000 + 1200 * kills + 200 * assists)::DOUBLE AS p
           FROM (SELECT DISTINCT * FROM stats1)
           WHERE totdmgtochamp IS NOT NULL AND kills IS NOT NULL AND assists IS NOT NULL)
SELECT count(*) AS n, CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       sqrt(sum((y - p) * (y - p)) / count(*)) AS rmse, avg(abs(y - p)) AS mae FROM r
"""

ONE_HOT_SQL = """
SELECT id, coalesce(position = 'JUNGLE', false)::INT AS position_JUNGLE,
       coalesce(position = 'MID', false)::INT AS position_MID,
       coalesce(position = 'TOP', false)::INT AS position_TOP,
       coalesce(role = 'DUO_CARRY', false)::INT AS role_DUO_CARRY,
       coalesce(role = 'DUO_SUPPORT', false)::INT AS role_DUO_SUPPORT,
       coalesce(role = 'NONE', false)::INT AS role_NONE, coalesce(role = 'SOLO', false)::INT AS role_SOLO
FROM participants
"""
