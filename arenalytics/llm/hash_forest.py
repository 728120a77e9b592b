"""Approximate nearest neighbours with an LSH forest.

Every tree gives each vector a long string of sign bits against random directions. A query
takes the longest prefix that enough vectors share with it in any tree, over all trees at once.
Those vectors are its candidates, and the nearest of them are found exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

TREES, BITS = 48, 32
CANDIDATES = 0.5  # share of a shard that a query looks at, at least
SHARD, QUERIES = 10_000, 2_000  # vectors in a forest, and queries asked of it in one task
PRODUCTS = 1_000_000  # scalar products held at a time
SLACK = 1e-9  # more than rounding changes a cosine


def _unit_parts(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _bit_strings(matrix: np.ndarray, trees: int, bits: int) -> np.ndarray:
    """One bit string per tree and vector, as integers; equal vectors get equal strings."""
    planes = np.random.default_rng(7).standard_normal((trees * bits, matrix.shape[1]))
    rows, back = np.unique(matrix, axis=0, return_inverse=True)
    signs = (rows @ planes.T > 0).reshape(len(rows), trees, bits)
    return (signs @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64)))[back.ravel()]


def search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int, trees: int = TREES, bits: int = BITS,
                 share: float = CANDIDATES) -> pd.DataFrame:
    """The ``k`` nearest of a shard's vectors for each query, found through its forest."""
    vectors, norms = _unit_parts(shard["vector"])
    asked, asked_norms = _unit_parts(queries["vector"])
    strings = np.ascontiguousarray(_bit_strings(vectors, trees, bits).T.astype(np.uint32))
    wanted = _bit_strings(asked, trees, bits).astype(np.uint32)
    enough = int(np.ceil(share * len(shard))) + k + 1
    ids, query_ids, out = shard["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), []
    step = max(1, PRODUCTS // len(ids))
    for low in range(0, len(asked), step):
        with np.errstate(invalid="ignore", divide="ignore"):
            close = asked[low:low + step] @ vectors.T / norms / asked_norms[low:low + step, None]
        for row, rough in enumerate(close, low):
            # Strings that share their first d bits differ by less than 2 ** (bits - d).
            apart = (strings ^ wanted[row][:, None]).min(axis=0)
            if enough < len(ids):
                farthest = int(np.partition(apart, enough - 1)[enough - 1])
                near = apart < 1 << farthest.bit_length()
            else:
                near = np.ones(len(ids), bool)
            at = np.flatnonzero(near & (ids != query_ids[row]))
            if len(at) > k:  # only those that rounding could place among the nearest are compared in full
                at = at[~(rough[at] < -np.partition(-rough[at], k - 1)[k - 1] - SLACK)]
            score = (vectors[at] * asked[row]).sum(axis=1) / (norms[at] * asked_norms[row])
            best = np.lexsort([ids[at], -score])[:k]
            out.append((np.full(len(best), query_ids[row]), ids[at][best], score[best]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine).

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``asked`` holds are the
    queries, and all rows but the query itself are candidates. Every row is indexed. Vectors
    that are null, zero, or hold null, NaN or infinite parts take no part. Vectors of different
    lengths are never compared. Ties go to the smaller id; a query with fewer than ``k``
    candidates gets them all. Other columns are ignored.

    Rows are dealt by id into shards of about ``SHARD`` vectors, each with a forest of its
    own, and blocks of queries visit every shard. The result of a visit is ``k`` rows a query.
    """
    wide = F.col("embedding").cast("array<double>")
    sound = (vectors.select("vec_id", wide.alias("vector"), asked.alias("asked"))
             .where("vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                    " and exists(vector, x -> x != 0)").withColumn("width", F.size("vector")))
    counted = sound.agg(F.count("*").alias("rows"), F.count_if("asked").alias("queries")).first()
    shards = max(1, -(-counted["rows"] // SHARD))
    blocks = max(1, -(-counted["queries"] // QUERIES))

    def dealt_to(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))

    dealt = sound.select("width", "vec_id", "vector", dealt_to(shards).alias("shard"), every(blocks).alias("block"))
    queries = sound.where("asked").select("width", "vec_id", "vector", every(shards).alias("shard"),
                                          dealt_to(blocks).alias("block"))

    def visit(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(block, shard, k)

    keys = ["width", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        visit, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("near"))
    return (best.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id"), (-F.col("hit.away")).alias("score")))
