"""Small cases with known answers, brute-force checks and round trips."""

import math
import os
import tempfile
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalytics.operators import evaluate, linear, models, prepare, profile, stats
from arenalytics.operators.boxes import Block, Cuts, Packet
from arenalytics.operators.ordered import exact_quantiles


def test_quantiles_and_variance(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = {round(r.prob, 2): r.value for r in exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.75, 0.9]).collect()}
    assert q == pytest.approx({0.1: 1.3, 0.25: 1.75, 0.5: 2.5, 0.75: 4.75, 0.9: 7.9})
    p = profile.numeric_profile(df, ["x"]).first()
    assert p.variance == pytest.approx(16.6667, abs=1e-4)


def test_mode_ties_and_missing(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = profile.categorical_profile(df, ["c"]).first()
    assert (r.mode, r.mode_freq, r.distinct, r.missing_share) == ("a", 2, 2, 0.2)


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r["count"] for r in profile.histogram(df, "x", 2).collect()] == [1, 2]


def test_iqr_filters(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 9), (5, 100, 10)], "id int, x int, y int")
    assert prepare.iqr_filter_joint(df, ["x", "y"]).count() == 4
    assert prepare.iqr_filter_sequential(df, ["x", "y"]).count() == 3


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = prepare.standardize(df, df, ["a", "b"]).collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] == 1.0


def test_t_test_known_value(spark):
    df = spark.createDataFrame([(v, 1) for v in (1.0, 2.0, 3.0)] + [(v, 0) for v in (4.0, 5.0, 6.0)], "v double, g int")
    r = stats.t_test(df, "v", "g", 1, 0).first()
    assert r.t == pytest.approx(-3.6742, abs=1e-4) and r.df == 4 and r.p_value == pytest.approx(0.0213, abs=1e-4)


def test_chi_square_with_and_without_yates(spark):
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 20 + [(1, 1)] * 10
    df = spark.createDataFrame(rows, "a int, b int")
    y = stats.chi_square_test(df, "a", "b", True).first()
    n = stats.chi_square_test(df, "a", "b", False).first()
    assert y.statistic == pytest.approx(5.4) and y.p_value == pytest.approx(0.0201, abs=1e-4)
    assert n.statistic == pytest.approx(6.6667, abs=1e-4)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert evaluate.roc_auc(df).first().auc == pytest.approx(0.875)
    curve = evaluate.roc_curve(df).collect()
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)


def test_kernel_features_take_little_memory():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(10_000, 100))
    marks, proj = models.nystrom_map(points[:256], 0.01)
    tracemalloc.start()
    got = models.rbf_features(points, marks, proj, 0.01)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000
    squares = ((points[:20, None] - marks) ** 2).sum(axis=2)
    assert got[:20] == pytest.approx(np.exp(-0.01 * squares) @ proj)


def _brute_knn(X, qkeys, ckeys, Y, k, exclude_self):
    D = np.sqrt(((X[:, None, :] - Y[None, :, :]) ** 2).sum(-1))
    if exclude_self:
        D = np.where(qkeys[:, None] == ckeys[None, :], np.inf, D)
    order = np.lexsort((np.broadcast_to(ckeys, D.shape), D), axis=-1)
    out = {}
    for i, q in enumerate(qkeys):
        picks = [j for j in order[i] if np.isfinite(D[i, j])][:k]
        out[int(q)] = [int(ckeys[j]) for j in picks]
    return out


def test_linear_gd_matches_loop(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(50, 10, 200)
    y = (x + rng.normal(0, 10, 200) > 50).astype(float)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    z = (x - x.mean()) / x.std(ddof=1)
    w0 = w1 = 0.0
    for _ in range(1000):
        e = w0 + w1 * z - y
        w0, w1 = w0 - 0.01 * e.mean(), w1 - 0.01 * (e * z).mean()
    r = linear.linear_gd(df, "x", "y").first()
    assert (r.w0, r.w1) == pytest.approx((w0, w1), rel=1e-9)


def test_squared_hinge_svm_matches_newton(spark):
    from arenalytics.operators.models import squared_hinge_svm
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 3))
    y = np.where(X @ [1.0, -2.0, 0.5] + rng.normal(0, 1, 300) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(X, y)], "a double, b double, c double, y double")
    w, b = squared_hinge_svm(df, ["a", "b", "c"], "y")
    Xt = np.c_[X, np.ones(len(X))]
    v = np.zeros(4)
    for _ in range(100):
        o = Xt @ v
        act = y * o < 1
        g = 2 * Xt[act].T @ (o[act] - y[act])
        g[:3] += v[:3]
        H = 2 * Xt[act].T @ Xt[act] + np.diag([1, 1, 1, 1e-12])
        v -= np.linalg.solve(H, g)
    assert np.allclose(np.r_[w, b], v, rtol=1e-5, atol=1e-7)


def plain_ward(points):
    """Heights and sizes of merges, joining the nearest pair of all every time."""
    means, sizes, merges = list(points.astype(float)), [1.0] * len(points), []
    while len(means) > 1:
        m, w = np.array(means), np.array(sizes)
        cost = 2 * w[:, None] * w / (w[:, None] + w) * ((m[:, None] - m) ** 2).sum(-1)
        np.fill_diagonal(cost, np.inf)
        one, other = sorted(np.unravel_index(cost.argmin(), cost.shape))
        merges.append((math.sqrt(cost[one, other]), w[one] + w[other]))
        means[one] = (m[one] * w[one] + m[other] * w[other]) / (w[one] + w[other])
        sizes[one] += sizes[other]
        del means[other], sizes[other]
    return merges


def test_weighted_search_of_a_block_whose_leaves_are_all_too_far():
    points, ones = np.array([[0.0, 9.0], [0.0, 8.0], [9.0, 0.0], [8.0, 0.0]]), np.ones(4)
    row = SimpleNamespace(key=np.arange(4).tobytes(), weight=ones.tobytes(), point=points.tobytes(), leaves=np.array([2, 2]).tobytes())
    packet = Packet(np.array([[1.5, 1.5]]), np.array([9]), ones[:1], np.array([1.0]))
    assert packet.reached(points.min(axis=0, keepdims=True), points.max(axis=0, keepdims=True), ones[:1], True).all()
    assert [len(found) for found in Block(row, True, True).search(packet, 1)] == [0, 0, 0]


def test_queries_reach_only_boxes_near_them():
    points = np.random.default_rng(6).normal(size=(20_000, 3))
    cells = Cuts(points[:4000], 6).cells(points)
    boxes = [points[cells == n] for n in range(64)]
    low, high = (np.array([edge(box, axis=0) for box in boxes]) for edge in (np.min, np.max))
    away = np.sqrt(((points[:64, None] - points) ** 2).sum(-1))
    limits = np.sort(away, axis=1)[:, 5]
    reached = Packet(points[:64], np.arange(64), np.ones(64), limits).reached(low, high, np.ones(64), False)
    query, near = np.nonzero(away <= limits[:, None])
    assert reached[query, cells[near]].all()
    assert reached.mean() < 0.1


def test_csv_round_trip_keeps_awkward_text(spark):
    from arenalytics.sources.csv import read_csv_typed, write_csv
    # made-up rows with separators, quotes, line breaks, blanks, Unicode and NULLs
    rows = [(1, 'a, "quoted" text', 1.5), (2, "line\nbreak", None), (3, "  padded  ", float("nan")),
            (4, None, -0.0), (5, "Ünïcödé ёж", 1e-300), (6, "", 2.0)]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    back = read_csv_typed(spark, path, df.schema)
    assert back.count() == 6 and back.exceptAll(df).count() == 0


def test_model_store_replaces_copy(spark):
    from pyspark.ml.feature import StandardScaler
    from arenalytics.operators.models import assemble
    from arenalytics.sources.store import ModelStore
    df = assemble(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    store = ModelStore(spark, tempfile.mkdtemp(prefix="models-"))
    with pytest.raises(FileNotFoundError):
        store.load("m")
    m1 = StandardScaler(inputCol="features", outputCol="z").fit(df)
    store.save("m", m1, spark.createDataFrame([(1,)], "v int"))
    store.save("m", m1, spark.createDataFrame([(2,)], "v int"))
    assert store.metrics("m").first().v == 2
    assert store.load("m").transform(df).count() == 2


def test_stream_ingest_survives_restart(spark, sf001):
    from arenalytics.streaming.ingest import ingest_available
    matches = spark.read.parquet(os.path.join(sf001, "matches.parquet"))
    src = tempfile.mkdtemp(prefix="src-")
    run = tempfile.mkdtemp(prefix="ingest-")
    matches.filter("id % 2 = 0").write.parquet(src + "/part-a")
    first = ingest_available(spark, src + "/*", matches.schema, run + "/t", run + "/cp")
    n_first = first.count()
    matches.write.parquet(src + "/part-b")       # re-delivers every even id
    out = ingest_available(spark, src + "/*", matches.schema, run + "/t", run + "/cp")
    assert n_first > 0
    assert out.count() == out.select("id").distinct().count() == matches.select("id").distinct().count()
    assert matches.distinct().exceptAll(out).count() == 0


def test_reports_survive_repartition(spark, sf001):
    from arenalytics.operators import reports
    t = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("participants", "stats1", "champs")}
    a = reports.top_kda(t["participants"], t["stats1"], t["champs"]).collect()
    b = reports.top_kda(t["participants"].repartition(13), t["stats1"].repartition(7), t["champs"]).collect()
    assert a == b


def test_splits_do_not_depend_on_partitioning(spark, sf001):
    from arenalytics.operators.relational import split_random, split_stratified
    df = spark.read.parquet(os.path.join(sf001, "checkups.parquet"))
    a = sorted(split_stratified(df, "line_no", "Outcome").select("line_no", "side").collect())
    b = sorted(split_stratified(df.repartition(5), "line_no", "Outcome").select("line_no", "side").collect())
    assert a == b
    c = sorted(split_random(df.repartition(3), "line_no").select("line_no", "side").collect())
    d = sorted(split_random(df, "line_no").select("line_no", "side").collect())
    assert c == d
