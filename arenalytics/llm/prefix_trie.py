"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by the digests of their turns and dealt to shards of neighbours. Each
shard packs its part of the tree into a double array over dense turn numbers. Only nodes at a
shard's edges can lie in several shards, so all figures are counted such that they add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.ordered import numbered
from .joins import sent_if_small

SHARD = 10_000  # distinct conversations in a shard
IDS = 65_536  # width of the id ranges whose ids are joined into one text before hashing
WIDTH = 16  # bytes of a turn's digest
_NODES = ("key binary, parent binary, depth long, first long, parent_first long, n_convs long, n_children long, "
          "n_leaves long, saved long")


class DoubleArray:
    """A tree in two arrays: the child of ``state`` by ``code`` is slot ``base[state] + code``,
    if ``check`` names ``state`` there. Slot 0 is the root."""

    TRIES = 64

    def __init__(self):
        self.base, self.check = [0], [-1]
        self.free = 1  # no slot before this one is free

    def _fits(self, base: int, codes: list[int]) -> bool:
        return all(base + c >= len(self.check) or base + c > 0 and self.check[base + c] is None for c in codes)

    def add(self, state: int, codes: list[int]) -> list[int]:
        """Give a state its children; returns their slots."""
        while self.free < len(self.check) and self.check[self.free] is not None:
            self.free += 1
        lowest, slot = min(codes), self.free
        for _ in range(self.TRIES):
            if self._fits(slot - lowest, codes):
                break
            slot += 1
        else:
            slot = len(self.check)
        self.base[state] = slot - lowest
        slots = [slot - lowest + c for c in codes]
        grown = max(slots) + 1 - len(self.check)
        self.base += [0] * grown
        self.check += [None] * grown
        for s in slots:
            self.check[s] = state
        return slots

    def child(self, state: int, code: int) -> int | None:
        slot = self.base[state] + code
        return slot if 0 < slot < len(self.check) and self.check[slot] == state else None


def _shared(one: bytes, other: bytes) -> int:
    """Number of turns that two conversations share at their beginning."""
    most = min(len(one), len(other)) // WIDTH
    return next((n for n in range(most) if one[n * WIDTH:(n + 1) * WIDTH] != other[n * WIDTH:(n + 1) * WIDTH]), most)


def _nodes(shard: int, size: int, table: pa.Table) -> pa.Table:
    """Figures of all nodes of one shard, from its conversations and one neighbour on each side."""
    rows = table.sort_by("n").to_pydict()
    own = [n // size for n in rows["n"]]
    low, high = own.index(shard), len(own) - own[::-1].index(shard)
    paths, chars, firsts, counts = (rows[name] for name in ("path", "chars", "first", "count"))
    old = _shared(paths[low - 1], paths[low]) if low else -1  # depth up to which the last shard has the first path
    goes_on = high < len(paths) and paths[high].startswith(paths[high - 1])

    trie, numbers = DoubleArray(), {}
    waiting, order, figures, keys = [(0, 0, low, high)], [], {}, {0: md5()}
    while waiting:
        state, depth, begin, end = waiting.pop()
        order.append(state)
        new = depth > old or begin > low
        length = chars[begin][depth - 1] if depth else 0
        count, at = sum(counts[begin:end]), depth * WIDTH
        figures[state] = [depth, min(firsts[begin:end]), count, 0, 0, (count - new) * length, new]
        starts, turns = [], []
        for n in range(begin + (len(paths[begin]) == at), end):
            turn = paths[n][at:at + WIDTH]
            if not turns or turn != turns[-1]:
                starts.append(n)
                turns.append(turn)
        if turns:
            slots = trie.add(state, [numbers.setdefault(turn, len(numbers)) for turn in turns])
            for slot, turn, first, last in zip(slots, turns, starts, [*starts[1:], end]):
                keys[slot] = keys[state].copy()
                keys[slot].update(turn)
                waiting.append((slot, depth + 1, first, last))
        else:
            figures[state][4] = int(not (goes_on and end == high))
    for state in reversed(order[1:]):  # children come after their parents
        above, own = figures[trie.check[state]], figures[state]
        above[3] += own[6]
        above[4] += own[4]
        above[5] += own[5]
    parents = [trie.check[state] if state else None for state in order]
    depths, first, n_convs, n_children, n_leaves, saved, _ = zip(*map(figures.__getitem__, order))
    return pa.table({"key": [keys[state].digest() for state in order],
                     "parent": pa.array([None if p is None else keys[p].digest() for p in parents], pa.binary()),
                     "depth": depths, "first": first,
                     "parent_first": pa.array([None if p is None else figures[p][1] for p in parents], pa.int64()),
                     "n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves, "saved": saved})


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` for each ``key``.

    Ids of one range are joined first, so that even a conversation that most others repeat sends
    few rows to the task that hashes them, one after the other.
    """
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for frame in frames:
            done = []
            for own, ids in zip(frame["key"], frame["ids"]):
                if own != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = own, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends"])

    ranges = ends.groupBy("key", F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInPandas(digests, "key binary, ends string")


def _turn_digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def prefix_nodes(conversations: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``conversations`` has a ``conv_id`` and its ``turns``, an array of ``role`` and ``text`` in
    order. Nulls count as empty; rows without ``conv_id`` take no part; a repeated ``conv_id``
    counts each time; an empty table has no nodes. The digests of one conversation's turns must
    fit in a task. ``shard_size`` is the number of distinct conversations in a shard, two at least.
    Columns:

    * ``conv_id``, ``depth``: smallest id that begins so, and the number of turns; together a key
    * ``parent_conv_id``: the same id of the beginning that is one turn shorter
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next nodes, and childless nodes below
    * ``saved_tokens``: characters that are stored once instead of many times, here and below
    * ``ends_sha256``: hash of the ids of conversations that end here
    """
    digests = F.array_join(F.transform("turns", _turn_digest), "")
    hashed = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.unhex(F.coalesce(digests, F.lit(""))).alias("path"),
        F.transform("turns", lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0))).alias("chars")).checkpoint()
    distinct = hashed.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("count"),
                                          F.first("chars").alias("chars"))
    shard, place = F.floor(F.col("n") / shard_size), F.col("n") % shard_size
    dealt = numbered(distinct, "path").withColumn("shard", F.explode(
        F.when(place == 0, F.array(shard, shard - 1)).when(place == shard_size - 1, F.array(shard, shard + 1))
        .otherwise(F.array(shard))))
    last = F.floor((F.lit(distinct.count()) - 1) / shard_size)
    parts = dealt.where(F.col("shard").between(F.lit(0), last)).groupBy("shard").applyInArrow(
        lambda key, table: _nodes(key[0].as_py(), shard_size, table), _NODES)
    nodes = parts.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("first"),
        F.min("parent_first").alias("parent_first"), F.count("*").alias("parts"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]).checkpoint()
    # A node in several shards may have its smallest id in one that lacks some of its children.
    split = nodes.where("parts > 1").select(F.col("key").alias("parent"), F.col("first").alias("whole_first"))
    ends = _hashed_ids(hashed.select(F.unhex(F.md5("path")).alias("key"), "conv_id"))
    return nodes.join(sent_if_small(split), "parent", "left").join(ends, "key", "left").select(
        F.col("first").alias("conv_id"), "depth", F.coalesce("whole_first", "parent_first").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
