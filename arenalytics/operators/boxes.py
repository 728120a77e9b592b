"""Exact search for the nearest rows, block by block.

Cuts along single columns, learnt from a sample, deal all candidates to blocks of rows that lie close
together. A block's box, the range of its rows in every column, bounds the distance from any query to
any of its rows. A query first searches the block around it. What it finds there limits the second
pass to blocks whose boxes are near enough, and within them to leaves, small groups of neighbours with
boxes of their own. Queries travel in packets of neighbours too, so a few array operations serve many.

Rows may have weights. Then the squared distance is twice the rise in squared error if the two rows,
seen as clusters of that many points at their means, became one; this is what Ward's method compares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import HASH_SPACE, row_hash

LEAF_ROWS = 64  # candidates in a leaf, and queries in a packet, at most
BLOCK_ROWS = 16_384  # candidates in a block, about
GROUP_ROWS = 65_536  # queries that meet a block in one task, about
SAMPLE_ROWS = 16_384  # rows from which cuts are learnt
MOST_LEVELS = 10  # cuts between the whole and a cell; fuller cells are dealt to several blocks
SLACK = 1e-12  # keeps rounding from turning a bound into a miss


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total, gap = np.zeros((2, len(a), len(b)))
    for column in range(a.shape[1]):
        np.subtract(a[:, column, None], b[None, :, column], out=gap)
        total += np.multiply(gap, gap, out=gap)
    return total


def joined_error(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What a squared distance between means counts for, given both weights."""
    return 2 * one * other / (one + other)


def _halves(points: np.ndarray) -> tuple[int, float]:
    """The column in which rows differ most, and a value that about half of them don't exceed."""
    column = int(points.var(axis=0).argmax())
    values = points[:, column]
    at = np.partition(values, (len(values) - 1) // 2)[(len(values) - 1) // 2]
    if at == values.max():
        at = values[values < at].max(initial=-np.inf)
    return column, float(at) if np.isfinite(at) else np.inf


class Cuts:
    """A tree of cuts; its ends are cells with about equally many rows. Node ``n`` leads to ``2 n + 1`` and ``2 n + 2``."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.column, self.at = levels, np.zeros(2 ** levels - 1, np.int64), np.full(2 ** levels - 1, np.inf)
        parts = [sample]
        for node in range(len(self.at)):
            own, parts[node] = parts[node], None
            if len(own):
                self.column[node], self.at[node] = _halves(own)
            beyond = own[:, self.column[node]] > self.at[node]
            parts += [own[~beyond], own[beyond]]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[rows, self.column[node]] > self.at[node])
        return node - len(self.at)

    def cell_of(self, point: Column) -> Column:
        @F.pandas_udf("int")
        def cell(points: pd.Series) -> pd.Series:
            return pd.Series(self.cells(np.stack(points.to_numpy())) if len(points) else [], dtype="int32")
        return cell(point)


def learn_cuts(rows: DataFrame, count: int, cell_rows: int) -> Cuts:
    """Cuts of ``count`` rows (``key``, ``point``) into cells of at most about ``cell_rows``."""
    levels = min(MOST_LEVELS, int(np.ceil(np.log2(max(count / cell_rows, 1)))))
    sample = rows.where(row_hash(F.col("key"), 7) < F.lit(min(SAMPLE_ROWS / count, 1.0) * HASH_SPACE)) if levels else rows.limit(1)
    points = [row.point for row in sample.select("point").collect()]  # about SAMPLE_ROWS rows
    return Cuts(np.array(points, float).reshape(len(points), -1) if points else np.zeros((0, 1)), levels)


def cell_sizes(rows: DataFrame, cuts: Cuts) -> np.ndarray:
    """How many of the rows, which have a ``point``, lie in each cell."""
    found = np.zeros(2 ** cuts.levels, np.int64)
    for row in rows.groupBy(cuts.cell_of(F.col("point")).alias("cell")).count().collect():  # at most 2**MOST_LEVELS rows
        found[row[0]] = row[1]
    return found


def cell_value(values: np.ndarray) -> Column:
    """The value for each row's ``cell``."""
    return F.element_at(F.lit([int(v) for v in values]), F.col("cell") + 1)


def block_number(parts: np.ndarray) -> Column:
    """Number of each row's block, given its ``cell``, its ``key`` and how many blocks each cell has."""
    return (cell_value(np.cumsum(parts) - parts) + F.pmod(row_hash(F.col("key"), 11), cell_value(parts))).cast("int")


def _leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of groups of at most ``most`` neighbours."""
    found, open_ = [], [np.arange(len(points))]
    while open_:
        own = open_.pop()
        if len(own) <= most:
            found.append(own)
            continue
        column = points[own].var(axis=0).argmax()
        own = own[np.argpartition(points[own, column], len(own) // 2)]
        open_ += [own[len(own) // 2:], own[:len(own) // 2]]
    return found


def _squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for column in range(points.shape[1]):
        own = points[:, column, None]
        gap = np.maximum(low[:, column] - own, own - high[:, column])
        np.maximum(gap, 0, out=gap)
        total += np.multiply(gap, gap, out=gap)
    return total


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["point"].to_numpy())


class Packet:
    """Queries that lie close together, and the distance up to which each still looks for rows."""

    def __init__(self, points: np.ndarray, keys: np.ndarray, weights: np.ndarray, limits: np.ndarray):
        self.points, self.keys, self.weights, self.limits = points, keys, weights, limits

    @classmethod
    def load(cls, row) -> Packet:
        keys = np.frombuffer(row.key, np.int64)
        return cls(np.frombuffer(row.point).reshape(len(keys), -1), keys, np.frombuffer(row.weight), np.frombuffer(row.limit))

    def packed(self, chosen=slice(None)) -> tuple[bytes, ...]:
        return tuple(a[chosen].tobytes() for a in (self.keys, self.points, self.weights, self.limits))

    def reached(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray, weighted: bool) -> np.ndarray:
        """Which boxes may hold a row within each query's limit, given the least weight in each box."""
        bound = _squared_gaps(self.points, low, high)
        if weighted:
            bound *= joined_error(self.weights[:, None], weights)
        return bound * (1 - SLACK) <= (self.limits * self.limits)[:, None]


class Block:
    """Candidates of one block, leaf by leaf."""

    def __init__(self, row, weighted: bool, exclude_self: bool):
        self.weighted, self.exclude_self = weighted, exclude_self
        self.keys, self.weights = np.frombuffer(row.key, np.int64), np.frombuffer(row.weight)
        self.points = np.frombuffer(row.point).reshape(len(self.keys), -1)
        self.sizes = np.frombuffer(row.leaves, np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        self.low, self.high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        self.least = np.minimum.reduceat(self.weights, starts)
        self.squares = (self.points ** 2).sum(axis=1)
        self.factors = np.column_stack([-2 * self.points, self.squares])

    def _rough(self, packet: Packet, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to some candidates by one product of matrices, and how far they may be off."""
        own = (packet.points ** 2).sum(axis=1)[:, None]
        away = np.column_stack([packet.points, np.ones(len(own))]) @ self.factors[at].T + own
        slack = SLACK * (own + self.squares.max())
        if self.weighted:
            error = joined_error(packet.weights[:, None], self.weights[at])
            return away * error, slack * error.max(axis=1, keepdims=True, initial=0)
        return away, slack

    def first_limits(self, packet: Packet, k: int) -> np.ndarray:
        """A distance within which each query surely has ``k`` candidates, from the leaves next to the packet."""
        near = np.argsort(_squared_gaps(packet.points.mean(axis=0, keepdims=True), self.low, self.high)[0], kind="stable")
        wanted = k + self.exclude_self
        chosen = np.zeros(len(near), bool)
        chosen[near[:1 + np.searchsorted(np.cumsum(self.sizes[near]), 4 * wanted + 256)]] = True
        at = np.flatnonzero(np.repeat(chosen, self.sizes))
        if len(at) < wanted:
            return np.full(len(packet.keys), np.inf)
        away, slack = self._rough(packet, at)
        return np.sqrt(np.maximum(np.partition(away, wanted - 1, axis=1)[:, wanted - 1], 0) + 2 * slack[:, 0])

    def search(self, packet: Packet, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest candidates within each query's limit: numbers of queries and candidates, distances."""
        leaves = packet.reached(self.low, self.high, self.least, self.weighted).any(axis=0)
        at = np.flatnonzero(np.repeat(leaves, self.sizes))
        away, slack = self._rough(packet, at)
        query, found = np.nonzero(away <= (packet.limits * packet.limits)[:, None] + slack)
        found = at[found]
        away = np.zeros(len(query))
        for column in range(self.points.shape[1]):
            away += (packet.points[query, column] - self.points[found, column]) ** 2
        if self.weighted:
            away *= joined_error(packet.weights[query], self.weights[found])
        away = np.sqrt(away)
        kept = away <= packet.limits[query]
        if self.exclude_self:
            kept &= packet.keys[query] != self.keys[found]
        query, found, away = query[kept], found[kept], away[kept]
        order = np.lexsort((self.keys[found], away, query))
        query = query[order]
        order, query = (a[np.arange(len(query)) - np.searchsorted(query, query) < k] for a in (order, query))
        return query, found[order], away[order]


_PACKET = "key binary, point binary, weight binary, limit binary"


def _packed_blocks(placed: DataFrame, leaf_rows: int, payload: Sequence[str]) -> DataFrame:
    """One row for each block: its candidates leaf by leaf, its box, and its least weight."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        points, weights = _matrix(frame), frame["weight"].to_numpy(float)
        leaves = _leaves(points, leaf_rows)
        order = np.concatenate(leaves)
        return pd.DataFrame({
            "block": frame["block"].iloc[:1], "low": [points.min(axis=0)], "high": [points.max(axis=0)], "least": weights.min(),
            "leaves": np.array([len(leaf) for leaf in leaves], np.int64).tobytes(), "key": frame["key"].to_numpy(np.int64)[order].tobytes(),
            "point": points[order].tobytes(), "weight": weights[order].tobytes(),
            **{name: [frame[name].iloc[order].tolist()] for name in payload}})

    schema = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("low", T.ArrayType(T.DoubleType())),
                           T.StructField("high", T.ArrayType(T.DoubleType())), T.StructField("least", T.DoubleType()),
                           *(T.StructField(name, T.BinaryType()) for name in ("leaves", "key", "point", "weight")),
                           *(T.StructField(name, T.ArrayType(placed.schema[name].dataType)) for name in payload)])
    return placed.groupBy("block").applyInPandas(pack, schema)


def nearest(queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = False,
            weighted: bool = False, payload: Sequence[str] = (), leaf_rows: int = LEAF_ROWS,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query``, ``rank``, ``key``, ``distance`` and ``payload``: the k nearest candidates of each query.

    Both tables have a long ``key``, a ``point`` (array of doubles without null or NaN) and a
    ``weight``. Ties go to the smaller key. ``exclude_self``
    leaves out candidates with the query's own key. ``leaf_rows`` and ``block_rows`` tune the size of
    leaves and of the blocks that meet queries in one task.
    """
    spark = candidates.sparkSession
    # Of equal rows only the smallest keys can be among the nearest, however many there are.
    equals = Window.partitionBy("point", "weight").orderBy("key")
    candidates = candidates.withColumn("_n", F.row_number().over(equals)).where(F.col("_n") <= k + exclude_self).drop("_n").persist()
    count = candidates.count()
    shape = [T.StructField("query", T.LongType()), T.StructField("key", T.LongType()), T.StructField("distance", T.DoubleType()),
             *(candidates.schema[name] for name in payload)]
    if not count:
        return spark.createDataFrame([], T.StructType([*shape, T.StructField("rank", T.IntegerType())]))
    # Few rows make smaller blocks, so that there is work for many tasks.
    cell_rows = min(block_rows, max(count // 64, 2048))
    cuts = learn_cuts(candidates, count, cell_rows)
    cell = cuts.cell_of(F.col("point"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    parts = np.maximum(1, np.round(cell_sizes(candidates, cuts) / cell_rows)).astype(np.int64)
    asking = np.maximum(1, -(-cell_sizes(queries, cuts) // (parts * min(GROUP_ROWS, 4 * cell_rows))))
    block = block_number(parts).alias("block")
    placed = candidates.withColumn("cell", cell).select(block, "key", "point", "weight", *payload)
    blocks = _packed_blocks(placed, leaf_rows, payload).persist()
    boxes = blocks.select("block", "low", "high", "least").orderBy("block").collect()
    low, high = np.array([row.low for row in boxes]), np.array([row.high for row in boxes])
    least, ids = np.array([row.least for row in boxes]), np.array([row.block for row in boxes])

    def around(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Packets of queries, limited by what the block around them holds."""
        found = []
        if len(asked):
            points, keys, weights = _matrix(asked), asked["key"].to_numpy(np.int64), asked["weight"].to_numpy(float)
            own = Block(next(held.itertuples()), weighted, exclude_self) if len(held) else None
            for leaf in _leaves(points, leaf_rows):
                packet = Packet(points[leaf], keys[leaf], weights[leaf], np.full(len(leaf), np.inf))
                if own:
                    packet.limits = own.first_limits(packet, k)
                    query, _, away = own.search(packet, k)
                    full = np.flatnonzero(np.bincount(query, minlength=len(leaf)) >= k)
                    packet.limits = np.full(len(leaf), np.inf)
                    packet.limits[full] = away[np.searchsorted(query, full, side="right") - 1]
                found.append(packet.packed())
        return pd.DataFrame(found, columns=["key", "point", "weight", "limit"])

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, Packet]]:
        for frame in frames:
            for row in frame.itertuples():
                packet = Packet.load(row)
                yield packet.reached(low, high, least, weighted), packet

    def visitors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), np.int64)
        for reached, _ in visits(frames):
            total += reached.sum(axis=0)
        yield pd.DataFrame({"at": np.arange(len(ids)), "queries": total})

    def together(left: DataFrame, groups: DataFrame, run, schema) -> DataFrame:
        """Let each group of queries meet its block; ``groups`` says how many each block has."""
        right = blocks.join(F.broadcast(groups), "block").withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        # Distances cost far more than the rows' size suggests, so the number of tasks is set, not derived from it.
        left, right = (side.repartition(tasks, "block", "_group").groupBy("block", "_group") for side in (left, right.drop("groups")))
        return left.cogroup(right).applyInPandas(run, schema)

    home = queries.withColumn("cell", cell).select(
        block, F.pmod(row_hash(F.col("key"), 13), cell_value(asking)).cast("int").alias("_group"), "key", "point", "weight")
    groups = spark.createDataFrame([(n, int(g)) for n, g in enumerate(np.repeat(asking, parts))], "block int, groups int")
    packets = together(home, groups, around, _PACKET).checkpoint()
    met = packets.mapInPandas(visitors, "at int, queries long").groupBy("at").agg(F.sum("queries")).collect()
    groups = np.ones(len(ids), np.int64)
    for at, number in met:
        groups[at] = max(1, -(-number // min(GROUP_ROWS, 4 * cell_rows)))

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for reached, packet in visits(frames):
            for at in np.flatnonzero(reached.any(axis=0)):
                found.append((ids[at], packet.keys[0] % groups[at], *packet.packed(reached[:, at])))
            if len(found) >= 2048:
                yield pd.DataFrame(found, columns=["block", "_group", "key", "point", "weight", "limit"])
                found = []
        yield pd.DataFrame(found, columns=["block", "_group", "key", "point", "weight", "limit"])

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            own = Block(next(held.itertuples()), weighted, exclude_self)
            for packet in map(Packet.load, asked.itertuples()):
                query, at, away = own.search(packet, k)
                found.append((packet.keys[query], at, away))
        query, at, away = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pd.DataFrame({"query": query, "key": own.keys[at] if found else at, "distance": away,
                             **{name: np.asarray(held[name].iloc[0], object)[at] if found else [] for name in payload}})

    table = spark.createDataFrame([(int(n), int(g)) for n, g in zip(ids, groups)], "block int, groups int")
    found = together(packets.mapInPandas(sent, f"block int, _group int, {_PACKET}"), table, search, T.StructType(shape))
    order = F.row_number().over(Window.partitionBy("query").orderBy("distance", "key"))
    return found.withColumn("rank", order).where(F.col("rank") <= k)
