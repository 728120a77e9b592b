"""Classifier and regressor evaluation from label, prediction and score columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import cumulative_counts


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))), F.lit(0.0))


def _classes(df: DataFrame, label: str, pred: str, max_classes: int = 1000) -> list:
    vals = (df.select(F.col(label).alias("v")).union(df.select(F.col(pred).alias("v")))
              .filter(F.col("v").isNotNull()).distinct().orderBy("v").limit(max_classes + 1).collect())
    if len(vals) > max_classes:
        raise ValueError(f"more than {max_classes} classes")
    return [r[0] for r in vals]


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Counts for every (true, predicted) pair over the union of both value sets, zeros included."""
    classes = _classes(df, label, pred)
    t = dict(df.dtypes)[label]
    counts = df.groupBy(F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    pairs = df.sparkSession.createDataFrame([(a, b) for a in classes for b in classes],
                                            f"label {t}, prediction {t}")
    return pairs.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy(
        "label", "prediction")


def binary_metrics(df: DataFrame, label: str = "label", pred: str = "prediction", positive=1,
                   by: str | None = None) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class (0 when undefined)."""
    y, p = F.col(label) == F.lit(positive), F.col(pred) == F.lit(positive)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.col(pred)).alias("_ok"),
            F.count_if(y & p).alias("_tp"), F.count_if(p).alias("_pp"), F.count_if(y).alias("_ap")]
    g = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    prec, rec = _ratio(F.col("_tp"), F.col("_pp")), _ratio(F.col("_tp"), F.col("_ap"))
    out = g.select(*([by] if by else []), F.col("rows").cast("long").alias("rows"),
                   _ratio(F.col("_ok"), F.col("rows")).alias("accuracy"), prec.alias("precision"),
                   rec.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def classification_report(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    classes = _classes(df, label, pred)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(pred)).alias("ok")]
    for i, c in enumerate(classes):
        y, p = F.col(label) == F.lit(c), F.col(pred) == F.lit(c)
        aggs += [F.count_if(y & p).alias(f"tp{i}"), F.count_if(p).alias(f"pp{i}"), F.count_if(y).alias(f"ap{i}")]
    g = df.agg(*aggs)
    rows = []
    for i, c in enumerate(classes):
        prec, rec = _ratio(F.col(f"tp{i}"), F.col(f"pp{i}")), _ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f1 = _ratio(2 * prec * rec, prec + rec)
        rows.append((str(c), prec, rec, f1, F.col(f"ap{i}").cast("long")))
    acc = _ratio(F.col("ok"), F.col("n"))
    k = float(len(classes)) if classes else 1.0
    items = [F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                      s.alias("support")) for name, p, r, f, s in rows]
    items.append(F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                          acc.alias("f1"), F.col("n").cast("long").alias("support")))
    for name, weight in (("macro avg", None), ("weighted avg", "support")):
        def mean(j: int) -> Column:
            if weight is None:
                return sum((r[j] for r in rows), F.lit(0.0)) / F.lit(k)
            return _ratio(sum((r[j] * r[4] for r in rows), F.lit(0.0)), F.col("n"))
        items.append(F.struct(F.lit(name).alias("class"), mean(1).alias("precision"), mean(2).alias("recall"),
                              mean(3).alias("f1"), F.col("n").cast("long").alias("support")))
    return g.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def _score_table(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """One row per distinct score with positive and negative counts and the
    counts at strictly higher scores (bucketed prefix sums, descending)."""
    per = (df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
             .groupBy(F.lit("s").alias("column"), F.col(score).cast("double").alias("value"))
             .agg(F.count_if(F.col(label) == F.lit(positive)).alias("pos"),
                  F.count_if(F.col(label) != F.lit(positive)).alias("neg"),
                  F.lit(1).alias("one")))
    return cumulative_counts(per, sum_cols=("pos", "neg", "one"), descending=True)


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """(0, 0), then false- and true-positive rates at each distinct threshold, descending."""
    t = _score_table(df, label, score, positive)
    totals = t.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0

    fpr = ((F.col("neg_before") + F.col("neg")) / F.lit(float(N))) if N else F.lit(None).cast("double")
    tpr = ((F.col("pos_before") + F.col("pos")) / F.lit(float(P))) if P else F.lit(None).cast("double")
    pts = t.select((F.col("one_before") + 1).cast("int").alias("step"), F.col("value").alias("threshold"),
                   fpr.alias("fpr"), tpr.alias("tpr"))
    origin = df.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "step int, threshold double, fpr double, tpr double")
    return origin.unionByName(pts).orderBy("step")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """Exact trapezoid area: Σ neg_t·(pos above t + pos_t/2) / (P·N); ties count half."""
    t = _score_table(df, label, score, positive)
    agg = t.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                F.sum(F.col("neg") * (F.col("pos_before") + 0.5 * F.col("pos"))).alias("_area"))
    return agg.select(F.coalesce("P", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("N", F.lit(0)).cast("long").alias("negatives"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_area") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """R² (NULL when the label is constant), RMSE and MAE in one aggregate."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    d = df.filter(y.isNotNull() & p.isNotNull())
    agg = d.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                F.var_pop(y).alias("vp"), F.avg(F.abs(y - p)).alias("mae"))
    sst = F.col("vp") * F.col("n")
    return agg.select(F.col("n").cast("long").alias("n"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), F.col("mae").cast("double").alias("mae"))
