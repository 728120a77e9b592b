"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle).

A profile lists the most frequent letter n-grams of a language in order. A text gets the
language whose profile its own ranking differs from least, counted in places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from .words import text_blocks

PROFILE = 300  # n-grams in a profile
PIECE = 500_000  # characters counted at a time
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three letters, a space marking word edges, with their counts."""
    found = []
    text = text.lower()
    for low in range(0, len(text), PIECE):
        codes = np.frombuffer(text[low:low + PIECE].encode("utf-32-le"), np.uint32)
        codes = np.concatenate([[32], np.where(_letters()[codes], codes, 32), [32]]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        pairs = codes[:-1] << np.uint64(21) | codes[1:]
        found.append(np.unique(np.concatenate([
            codes[codes != 32], pairs, pairs[:-1] << np.uint64(21) | codes[2:]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([np.empty(0, np.uint64), *(g for g, _ in found)]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([[], *(n for _, n in found)])).astype(np.int64)


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in text_blocks(frames, most=PIECE):
        for lang, texts in block.groupby("lang")["text"]:
            grams, counts = _grams(" ".join(texts))
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": counts})


def language_profiles(labelled: DataFrame, size: int = PROFILE) -> pd.DataFrame:
    """Columns ``lang``, ``gram`` and ``place`` (from 0): ``size`` rows per language at most.

    Counts cover every text of ``labelled`` (columns ``text`` and ``lang``) in which both are
    set. Equal counts go by the n-gram's code, so the profiles don't depend on partitions.
    """
    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInPandas(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place").toPandas())


def language_column(text: Column, profiles: pd.DataFrame, size: int = PROFILE) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""
    langs = sorted(profiles["lang"].unique())
    known, row = np.unique(profiles["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    places = np.full((len(known) + 1, len(langs)), -1)  # the last row stands for all other n-grams
    places[row, np.searchsorted(langs, profiles["lang"])] = profiles["place"]

    def predict(text: str | None) -> tuple[str, float]:
        grams, counts = _grams(text or "")
        if not langs or not len(grams) or grams[0] >= 2 ** 21:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        theirs = places[at]
        away = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        return langs[int(away.argmin())], float(1 - away.min() / (size * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    # Spark would run it again for every use of its result, in a Python worker of its own.
    return predicted.asNondeterministic()(text)


def identify_language(docs: DataFrame, training: Column, size: int = PROFILE) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every document.

    Profiles are learned from the documents where ``training`` holds and ``lang`` is set; a
    prediction reads the whole text and nothing else. A null text, one without letters, or a
    table without any labelled text gives ``und`` and 0. Equal distances go to the language
    first in the alphabet. Other columns are ignored.
    """
    profiles = language_profiles(docs.where(training), size)
    return docs.select("doc_id", language_column(F.col("text"), profiles, size).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, training: Column, size: int = PROFILE) -> DataFrame:
    """The documents whose text is in some language, with all their columns.

    Documents predicted ``und`` go. A missing ``lang`` is filled with the prediction.
    """
    profiles = language_profiles(docs.where(training), size)
    found = docs.select(F.struct("*").alias("doc"), language_column(F.col("text"), profiles, size).alias("found"))
    kept = found.where(F.col("found.lang_pred") != UNKNOWN)
    return kept.select(*(F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`")
                         for c in docs.columns))
