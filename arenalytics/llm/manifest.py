"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves. Every eight neighbouring digests are hashed into one, level by level, until one is
left. The digests beside a row's path to the root prove that the row belongs to the dataset, so
that anyone who trusts the root can check a single row.

Digests move by time-forward processing. Nodes are labelled in the order in which their last leaf
comes; a priority queue ordered by these labels hands each digest to its parent by the time that
the parent's turn comes. A sweep in reverse order hands every node its path to the root. A task
holds the queue of one block of leaves; Spark's sorted shuffle carries digests between blocks.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ..operators.ordered import numbered
from .joins import sent_if_small

RUN = 8  # neighbouring digests that are hashed into one
LEVELS = 4
BLOCK = RUN ** LEVELS  # leaves whose digests meet within one task
_NODE = "grp long, size long, position long, digest string"
_PATH = {"before": T.ArrayType(T.StringType()), "after": T.ArrayType(T.StringType()), "top": T.StringType()}


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row, as hexadecimal text.

    Each value is written as its length in UTF-8 bytes, a colon and the value; null is ``-``. So
    no two different rows are written alike.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to by its path."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class _Block:
    """Hash tree over a run of leaves, up to ``levels`` above them."""

    def __init__(self, leaves: list[str], size: int):
        self.count, self.levels = len(leaves), 0
        while self.levels < LEVELS and RUN ** self.levels < size:
            self.levels += 1
        self.children: dict[tuple[int, int], list[str]] = {}
        queue: list[tuple] = []
        for position, digest in enumerate(leaves):
            if self.levels:
                heappush(queue, (self._label(1, position // RUN), position, digest))
            while queue and queue[0][0][0] == position:  # the turn of a node whose children are all here
                label, received = queue[0][0], []
                while queue and queue[0][0] == label:
                    received.append(heappop(queue)[2])
                level, index = label[1], position // RUN ** label[1]
                self.children[level, index] = received
                digest = _joined(received)
                if level < self.levels:
                    heappush(queue, (self._label(level + 1, index // RUN), index, digest))
        self.top = digest

    def _label(self, level: int, index: int) -> tuple[int, int]:
        """A node's turn comes with its last leaf, after all nodes below it."""
        return min((index + 1) * RUN ** level, self.count) - 1, level

    def paths(self, before: list[str], after: list[str]) -> list[tuple[list[str], list[str]]]:
        """For each leaf, the digests before and after its path on every level, given those above the top."""
        found: list = [None] * self.count
        queue = [((-self.count, -self.levels), 0, before, after)]
        while queue:
            (_, level), index, before, after = heappop(queue)
            if not level:
                found[index] = before, after
                continue
            digests = self.children[-level, index]
            for n in range(len(digests)):
                last, below = self._label(-level - 1, index * RUN + n)
                heappush(queue, ((-last, -below), index * RUN + n,
                                 ["".join(digests[:n]), *before], ["".join(digests[n + 1:]), *after]))
        return found


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Nodes, then the tops of their blocks, and so on to one top for each group."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        return pa.table({"grp": table["grp"][:1], "size": [-(-size // BLOCK)],
                         "position": [table["position"][0].as_py() // BLOCK],
                         "digest": [_Block(table["digest"].to_pylist(), size).top]})

    tiers, largest = [nodes], nodes.agg(F.max("size")).first()[0]
    while largest:
        blocks = tiers[-1].select("grp", "size", "position", "digest", F.floor(F.col("position") / BLOCK).alias("block"))
        tiers.append(blocks.groupBy("grp", "block").applyInArrow(top, _NODE).checkpoint())
        largest = -(-largest // BLOCK) if largest > BLOCK else 0
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The first tier's nodes with their paths, given the paths of the last tier's by ``grp`` and ``position``."""
    for nodes in reversed(tiers[:-1]):
        schema = T.StructType([*nodes.schema, *(T.StructField(name, kind) for name, kind in _PATH.items())])

        def deliver(table: pa.Table, above: pa.Table) -> pa.Table:
            table = table.sort_by("position").drop_columns("block")
            block = _Block(table["digest"].to_pylist(), table["size"][0].as_py())
            before, after = zip(*block.paths(above["before"][0].as_py(), above["after"][0].as_py()))
            columns = {"before": pa.array(before, pa.list_(pa.string())), "after": pa.array(after, pa.list_(pa.string())),
                       "top": pa.array([above["top"][0].as_py()] * len(before), pa.string())}
            for name, column in columns.items():
                table = table.append_column(name, column)
            return table

        blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("grp", "block")
        paths = blocks.cogroup(paths.select("grp", F.col("position").alias("block"), *_PATH)
                               .groupBy("grp", "block")).applyInArrow(deliver, schema)
    return paths


def build_manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``subroot``, ``root``, ``before`` and ``after`` to rows with a ``leaf`` digest.

    Leaves of a group ascend by ``key`` (null first; equal keys by digest) and form a tree whose top
    is ``subroot``. The subroots, ordered by group (null first), form the tree below ``root``.
    ``before`` and ``after`` hold, from the leaf's level to the root's, the digests beside its path,
    joined into one text for each level. A lone row is its own subroot, and a lone subroot the root.
    Other columns stay as they are, so pass few of them; an empty table gives none.
    """
    leaves = leaves.checkpoint()  # rows are hashed once, not again for sorting
    none = F.array().cast("array<string>")
    if leaves.isEmpty():
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), none.alias("before"), none.alias("after"))
    own = F.struct(*[F.col(f"`{name}`") for name in leaves.columns]).alias("row")
    ranked = numbered(leaves.select(F.col(f"`{group}`").alias("_group"), F.col(f"`{key}`").alias("_key"),
                                     F.col("leaf").alias("digest"), own), "_group", "_key", "digest")
    groups = ranked.groupBy(F.col("_group").alias("_of")).agg(F.min("n").alias("grp"), F.count("*").alias("size"))
    nodes = ranked.join(sent_if_small(groups), F.col("_group").eqNullSafe(F.col("_of"))).select(
        "grp", "size", (F.col("n") - F.col("grp")).alias("position"), "digest", "row")
    tiers = _climb(nodes)

    subroots = numbered(tiers[-1].select(F.col("grp").alias("of"), "digest"), "of")
    upper = _climb(subroots.select(F.lit(0).cast("long").alias("grp"), F.lit(subroots.count()).cast("long").alias("size"),
                                   F.col("n").alias("position"), "digest", "of"))
    top = upper[-1].select("grp", "position", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    below_root = _descend(upper, top)
    root = top.select("top").first()
    paths = below_root.select(F.col("of").alias("grp"), F.lit(0).cast("long").alias("position"),
                              "before", "after", F.col("digest").alias("top"))
    found = _descend(tiers, paths)
    return found.select("row.*", F.col("top").alias("subroot"), F.lit(root.top).alias("root"),
                        "before", "after")
