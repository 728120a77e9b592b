"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its five-word shingles. BagMinHash signatures estimate the
weighted Jaccard similarity of two multisets: each shingle owns Poisson processes over
dyadic ranges of its weight, a text keeps the points below its own weight, and each
signature slot takes the earliest point. Equal slots are as likely as the similarity.
Bands of slots propose links, and the true multiset overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from ..session import fresh_folder
from .components import connected_components
from .joins import sent_if_small, without
from .words import hashed_words, mix, owners, text_blocks

BANDS, ROWS = 40, 7  # a pair at similarity 0.8 shares no band with probability 0.00008
GROUP_TEXTS, GROUP_CHARS = 256, 2_000_000  # texts compared with each other in one task: two such blocks
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_CHARS = 500_000  # text whose signatures are computed together


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``width`` words; a shorter text is one run."""
    text = owners(bounds)
    place = np.arange(len(hashes))
    ends = bounds[1:][text]
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        total = total * STEP + np.where(place + k < ends, padded[k:k + len(hashes)], np.uint64(0))
    whole = (place + width <= ends) | (place == bounds[:-1][text])
    return mix(total[whole]), text[whole]


def counted(shingle: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts."""
    _, first, counts = np.unique(shingle ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return shingle[first], text[first], counts


def signatures(shingle: np.ndarray, text: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` slots per text.

    Weights are whole counts. Range 0 of a shingle covers weights 0 to 1, range k from
    2**(k-1) to 2**k; a point of a range lies at a random weight in it and counts for a text
    whose own weight reaches that far. Points come in order of time, so a shingle is done
    once its next point is later than every slot of its text.
    """
    parts = []
    for level in range(int(counts.max(initial=1) - 1).bit_length() + 1):
        low = 2 ** (level - 1) if level else 0
        own = counts > low
        parts.append((mix(shingle[own] + np.uint64(level)), text[own], counts[own],
                      np.full(own.sum(), low), np.full(own.sum(), max(low, 1))))
    key, text, counts, low, width = (np.concatenate(x) for x in zip(*parts))
    time = np.zeros(len(key))
    best = np.full(texts * size, np.inf)
    slots = np.zeros(texts * size, np.uint64)
    latest = np.full(texts, np.inf)
    turn = np.zeros(1, np.uint64)
    while len(key):
        turn += STEP
        point = mix(key + turn)
        time = time - np.log(((point >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (width * size)
        going = time < latest[text]
        key, text, counts, low, width, time, point = (x[going] for x in (key, text, counts, low, width, time, point))
        more = mix(point)
        slot = text * size + ((more >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        below = low + width * ((more & np.uint64(0xFFFFFFFF)) * 2.0 ** -32) < counts
        slot, hit, when = slot[below], point[below], time[below]
        np.minimum.at(best, slot, when)
        first = when == best[slot]
        slots[slot[first]] = hit[first]
        open_texts = np.unique(text)
        latest[open_texts] = best.reshape(texts, size)[open_texts].max(axis=1)
    return slots.reshape(texts, size)


def _signed(frames: Iterator[pd.DataFrame], width: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for block in text_blocks(frames, most=BLOCK_CHARS):
        texts = len(block)
        hashes, bounds = hashed_words(block["text"])
        lengths = np.diff(bounds)
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)
        exact = []
        for salt in (1, 2):  # 128 bits name the word sequence
            turned = mix(hashes + (place.astype(np.uint64) + np.uint64(1)) * STEP * np.uint64(salt))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(turned, dtype=np.uint64)])
            exact.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
        band = np.zeros((texts, bands), np.uint64)
        if len(hashes):
            slots = signatures(*counted(*shingles(hashes, bounds, width)), texts, bands * rows).reshape(texts, bands, rows)
            for k in range(rows):
                band = mix(band * STEP + slots[:, :, k])
            band = mix(band + np.arange(bands, dtype=np.uint64))
        for i in np.flatnonzero(lengths == 0):  # no words: the text itself, or for a null text its document
            text = block["text"].iat[i]
            key = text.encode() if isinstance(text, str) else b"\0null %d" % block["doc_id"].iat[i]
            exact[0][i], exact[1][i] = np.frombuffer(xxh3_128_digest(key), np.int64)
        yield pd.DataFrame({
            "doc_id": block["doc_id"].to_numpy(), "exact": exact[0], "exact2": exact[1],
            "n_chars": block["text"].str.len().fillna(0).to_numpy(dtype=np.int64),
            "bands": [b if n else b[:0] for b, n in zip(band.view(np.int64), lengths)]})


def _linked(rows: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Links that join the similar texts of one group: each text to the first of its set."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    texts = len(rows)
    shingle, text, counts = counted(*shingles(*hashed_words(rows["text"]), width))
    again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    member = mix(np.repeat(shingle, counts) + again.astype(np.uint64))  # the k-th copy of a shingle
    text = np.repeat(text, counts)
    size = np.bincount(text, minlength=texts).astype(float)
    _, column, times = np.unique(member, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    text = text[shared]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    overlap = np.zeros((texts, texts))
    step = max(1, 4_000_000 // texts)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((texts, step), np.float32)
        has[text[a:b], column[a:b] - low] = 1
        overlap += has @ has.T
    alike = overlap >= similarity * (size[:, None] + size[None, :] - overlap) - 1e-9
    root = np.full(texts, -1)
    for i in range(texts):
        front = np.array([i]) if root[i] < 0 else []
        while len(front):
            root[front] = i
            front = np.flatnonzero(alike[front].any(axis=0) & (root < 0))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(texts)]


def near_duplicate_classes(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Columns ``doc_id`` and ``class_id`` for every document.

    A class holds the documents joined by chains of links; a link is a weighted Jaccard
    similarity of at least ``similarity`` between shingle multisets. ``class_id`` is the
    smallest ``doc_id`` of the class. ASCII case and punctuation do not count. Texts under
    ``width`` words are one shingle. Texts without any word are alike only if identical, and
    a document with a null text forms its own class. Other columns of ``docs`` are ignored.

    Verbatim copies collapse to one representative before anything is compared. Inside a
    group of similar texts, blocks of bounded size meet in separate tasks that return one
    link per text, so neither a task nor the output grows with all pairs.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    folder = fresh_folder(spark, "near-duplicates")
    (texts.mapInPandas(lambda frames: _signed(frames, width, bands, rows),
                       "doc_id long, exact long, exact2 long, n_chars long, bands array<long>")
     .write.parquet(folder))
    signed = spark.read.parquet(folder)
    firsts = (signed.groupBy("exact", "exact2").agg(F.min(F.struct("doc_id", "n_chars", "bands")).alias("first"))
              .select("exact", "exact2", "first.*"))

    in_band = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = in_band.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(in_band.join(leaders, "band"), "doc_id", "leader")

    grouped = groups.join(firsts.select(F.col("doc_id").alias("node"), "n_chars"), "node")
    blocks = grouped.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_TEXTS, F.sum("n_chars") / GROUP_CHARS)).alias("blocks"))
    placed = (grouped.join(blocks, "component")
              .select(F.col("node").alias("doc_id"), "component", "blocks",
                      F.pmod(F.xxhash64("node"), "blocks").alias("own")))
    meeting = (texts.join(sent_if_small(placed), "doc_id")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("doc_id", "text", "component", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j")))
    links = (meeting.groupBy("component", "i", "j")
             .applyInPandas(lambda rows: _linked(rows, width, similarity), "a long, b long"))
    classes = connected_components(links, "a", "b")

    named = (firsts.join(classes, firsts["doc_id"] == classes["node"], "left")
             .select("exact", "exact2", F.coalesce("component", "doc_id").alias("class_id")))
    return signed.join(named, ["exact", "exact2"]).select("doc_id", "class_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with all its columns."""
    return without(docs, near_duplicate_classes(docs).where("doc_id != class_id"))
