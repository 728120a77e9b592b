"""Extremely randomised regression trees, grown over a distributed table.

All trees grow together, one level at a time, on all rows. For each node one pass over the rows finds
the range of every feature; a threshold is drawn at random within each range; a second pass sums the
target on both sides of every threshold, and the split that lowers squared error most is kept. Only
figures per node, which the number and depth of trees bound, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = 2048  # rows whose nodes in all trees are held at a time


class ExtraTreesModel:
    """Trees as arrays: node ``n`` of a tree has the children ``2 n + 1`` (at most the threshold) and ``2 n + 2``.

    ``feature`` is -1 at leaves; ``value`` is the mean target of the node's training rows.
    """

    def __init__(self, features: Sequence[str], feature: np.ndarray, threshold: np.ndarray, value: np.ndarray):
        self.features, self.feature, self.threshold, self.value = list(features), feature, threshold, value

    def nodes(self, points: np.ndarray, levels: int) -> np.ndarray:
        """Node of each row in each tree, after going down so many levels at most."""
        trees = np.arange(len(self.feature))
        found = np.zeros((len(points), len(trees)), np.int64)
        for _ in range(levels):
            split = self.feature[trees, found]
            right = np.take_along_axis(points, np.maximum(split, 0), axis=1) > self.threshold[trees, found]
            found = np.where(split >= 0, 2 * found + 1 + right, found)
        return found

    def predict(self, points: np.ndarray) -> np.ndarray:
        leaves = self.nodes(points, int(np.log2(self.feature.shape[1] + 1)) - 1)
        return self.value[np.arange(len(self.feature)), leaves].mean(axis=1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over all trees; rows need every feature."""
        @F.pandas_udf("double")
        def predicted(points: pd.Series) -> pd.Series:
            matrix = np.stack(points.to_numpy()) if len(points) else np.zeros((0, len(self.features)))
            parts = [self.predict(matrix[low:low + CHUNK]) for low in range(0, len(matrix), CHUNK)]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        return df.withColumn("prediction", predicted(F.array(*[F.col(f"`{f}`").cast("double") for f in self.features])))

    def splits(self, spark: SparkSession) -> DataFrame:
        """``tree``, ``node``, ``feature`` and ``threshold`` of every split."""
        rows = [(int(t), int(n), self.features[self.feature[t, n]], float(self.threshold[t, n]))
                for t, n in zip(*np.nonzero(self.feature >= 0))]
        return spark.createDataFrame(rows, "tree int, node int, feature string, threshold double")

    def write(self) -> ExtraTreesModel:
        return self

    def save(self, path: str) -> None:
        """Write one row for each tree to a new folder."""
        rows = [(n, self.features, *(a.tolist() for a in arrays))
                for n, arrays in enumerate(zip(self.feature, self.threshold, self.value))]
        SparkSession.active().createDataFrame(rows, "tree int, features array<string>, feature array<int>, "
                                                    "threshold array<double>, value array<double>").write.parquet(path)

    @classmethod
    def load(cls, path: str) -> ExtraTreesModel:
        rows = SparkSession.active().read.parquet(path).orderBy("tree").collect()  # one row for each tree
        return cls(rows[0].features, *(np.array([row[name] for row in rows]) for name in ("feature", "threshold", "value")))


def fit_extra_trees(train: DataFrame, features: Sequence[str], label: str, trees: int = 100, depth: int = 8,
                    least_rows: int = 5, seed: int = 42) -> ExtraTreesModel:
    """Grow ``trees`` trees of at most ``depth`` splits from root to leaf on all rows, without resampling.

    A node with fewer than twice ``least_rows`` rows, or with one target value only, is a leaf.
    Rows need every feature and the label.
    """
    count, size = len(features), 2 ** (depth + 1) - 1
    model = ExtraTreesModel(features, np.full((trees, size), -1, np.int32), np.zeros((trees, size)), np.zeros((trees, size)))
    rows = train.select(F.array(*[F.col(f"`{f}`").cast("double") for f in features]).alias("point"),
                        F.col(f"`{label}`").cast("double").alias("label")).persist()
    center = rows.agg(F.avg("label")).first()[0]
    if center is None:
        raise ValueError("there are no rows to learn from")
    model.value[:, 0] = center
    random = np.random.default_rng(seed)

    def grouped(add, width: int, columns: list[str], combine) -> pd.DataFrame:
        """Figures of each ``slot`` (a node of a tree, or one of its sides), added up within a task and then over all."""
        schema = T.StructType([T.StructField("slot", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in columns)])

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            figures = np.full((len(columns), width), np.inf if combine is F.min else 0.0)
            for frame in frames:
                points, labels = (np.stack(frame["point"].to_numpy()) if len(frame) else np.zeros((0, count))), frame["label"].to_numpy() - center
                for low in range(0, len(frame), CHUNK):
                    add(figures, points[low:low + CHUNK], labels[low:low + CHUNK])
            used = np.flatnonzero(np.isfinite(figures[0]) if combine is F.min else figures[0])
            yield pd.DataFrame(figures[:, used].T, columns=columns).assign(slot=used)
        return rows.mapInPandas(run, schema).groupBy("slot").agg(*[combine(c).alias(c) for c in columns]).toPandas()

    lows = [f"low{n}" for n in range(count)] + [f"high{n}" for n in range(count)]
    for level in range(depth):
        first, width = 2 ** level - 1, 2 ** level

        def ranges(figures: np.ndarray, points: np.ndarray, _: np.ndarray) -> None:
            # Rows sorted by their node in each tree; those that ended above come first, as node 0.
            own = np.maximum(model.nodes(points, level).T - first + 1, 0).astype(np.min_scalar_type(width))
            row = np.argsort(own, axis=1, kind="stable")
            slot = (np.take_along_axis(own, row, axis=1) + np.arange(trees)[:, None] * (width + 1)).ravel()
            starts = np.flatnonzero(np.diff(slot, prepend=-1))
            tree, node = np.divmod(slot[starts], width + 1)
            going, at = node > 0, (tree * width + node - 1)[node > 0]
            for n in range(count):
                values = points[:, n][row.ravel()]
                figures[n, at] = np.minimum(figures[n, at], np.minimum.reduceat(values, starts)[going])
                figures[count + n, at] = np.minimum(figures[count + n, at], -np.maximum.reduceat(values, starts)[going])

        found = grouped(ranges, trees * width, lows, F.min)
        if found.empty:
            break
        low, high = np.full((2, trees * width, count), np.nan)
        low[found["slot"]], high[found["slot"]] = found[lows[:count]], -found[lows[count:]]
        drawn = low + random.random(low.shape) * (high - low)

        def sides(figures: np.ndarray, points: np.ndarray, labels: np.ndarray) -> None:
            nodes = model.nodes(points, level) - first
            row, tree = np.nonzero(nodes >= 0)
            own, label = nodes[row, tree] + tree * width, labels[row]
            by_side = figures.reshape(3, trees * width, count, 2)
            for n in range(count):
                side = own * 2 + (points[:, n][row] > drawn[:, n][own])
                for figure, weights in enumerate((None, label, label ** 2)):
                    by_side[figure, :, n] += np.bincount(side, weights, trees * width * 2).reshape(-1, 2)

        found = grouped(sides, trees * width * count * 2, ["rows", "sum", "squares"], F.sum)
        sums = np.zeros((3, trees * width * count * 2))
        sums[:, found["slot"]] = found[["rows", "sum", "squares"]].T
        held, total, squares = sums.reshape(3, trees * width, count, 2)
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.where((held > 0).all(axis=2), (total ** 2 / held).sum(axis=2), -np.inf)
            spread = squares[:, 0].sum(axis=1) - total[:, 0].sum(axis=1) ** 2 / held[:, 0].sum(axis=1)
        best = gain.argmax(axis=1)
        splits = np.flatnonzero(np.isfinite(gain.max(axis=1)) & (held[:, 0].sum(axis=1) >= 2 * least_rows) &
                                (spread > 1e-12 * squares[:, 0].sum(axis=1)))
        tree, node, chosen = splits // width, first + splits % width, best[splits]
        model.feature[tree, node], model.threshold[tree, node] = chosen, drawn[splits, chosen]
        for side in (0, 1):
            model.value[tree, 2 * node + 1 + side] = center + total[splits, chosen, side] / held[splits, chosen, side]
    rows.unpersist()
    return model
