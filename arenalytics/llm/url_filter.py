"""URL filtering with a cascade of Bloom filters.

The first filter holds the keys to block. Each next one holds the keys of the corpus that the
filter before it lets through by mistake. As every key of the corpus is known when the cascade
is built, its answers are exact for them, at a few bits per key and without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..session import ensure_checkpoint_dir

SEGMENT_KEYS = 1_000_000  # keys of the corpus in one cascade
FILTER_BYTES = 64_000_000  # cascades sent to the executors at a time


@dataclass(frozen=True)
class Rule:
    """A verdict for the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://`` and for null."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _places(keys: np.ndarray, hashes: int, size: int, level: int) -> np.ndarray:
    """The bits of each key (two 64-bit hashes per row) in a filter, one column per hash."""
    step = keys[:, 1:] | np.uint64(1)
    return (keys[:, :1] + step * np.arange(1 + 31 * level, hashes + 1 + 31 * level, dtype=np.uint64)) % np.uint64(size)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Filters as (hashes, bits, packed bits), built until no key is answered wrongly."""
    cascade = []
    while len(listed):
        wrong = min(0.5, len(listed) / (1.5 * max(len(others), 1))) if not cascade else 0.5
        hashes = max(1, round(-np.log2(wrong)))
        size = int(np.ceil(hashes * len(listed) / np.log(2))) + 8
        bits = np.zeros(size, np.uint8)
        bits[_places(listed, hashes, size, len(cascade))] = 1
        passed = bits[_places(others, hashes, size, len(cascade))].all(axis=1)
        cascade.append((hashes, size, np.packbits(bits).tobytes()))
        listed, others = others[passed], listed
    return cascade


def in_cascade(keys: np.ndarray, cascade: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Whether each key is listed: the first filter that stops it decides."""
    answer = np.full(len(keys), len(cascade) % 2 == 1)
    left = np.arange(len(keys))
    for level, (hashes, size, packed) in enumerate(cascade):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        passed = bits[_places(keys[left], hashes, size, level)].all(axis=1)
        answer[left[~passed]] = level % 2 == 1
        left = left[passed]
    return answer


def _pairs(first: pd.Series, second: pd.Series) -> np.ndarray:
    return np.column_stack([first.to_numpy(np.int64), second.to_numpy(np.int64)]).view(np.uint64)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rule`` is the longest fitting rule, or null. The verdict ``block`` or ``allow`` comes from
    the cascade, which lists the keys that a block rule decides; a url that no rule fits is
    allowed. A key is the host with as much of the path as rules can tell apart, so it stands
    for all urls that get the same verdict by it. Other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    longest = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fitting = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.text)) for r in longest), F.lit(None).cast("string"))
    key = F.concat_ws("\n", "host", F.substring("path", 1, max([len(r.path) for r in rules], default=0)))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting)
              .withColumn("h1", F.xxhash64(key)).withColumn("h2", F.xxhash64(key, F.lit("second"))))
    blocked = F.coalesce(F.col("rule").isin([r.text for r in rules if r.verdict == "block"]), F.lit(False))

    keys = judged.select("h1", "h2", blocked.alias("listed")).distinct()
    segments = keys.count() // SEGMENT_KEYS + 1
    segment = F.pmod("h1", F.lit(segments))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, listed = _pairs(rows["h1"], rows["h2"]), rows["listed"].to_numpy(bool)
        cascade = build_cascade(pairs[listed], pairs[~listed])
        return pd.DataFrame(cascade, columns=["hashes", "size", "bits"]).assign(
            segment=rows["segment"].iat[0], level=range(len(cascade)))

    filters = (keys.withColumn("segment", segment).groupBy("segment")
               .applyInPandas(build, "segment long, level int, hashes int, size long, bits binary").checkpoint())
    per_pass = max(1, int(FILTER_BYTES * segments // max(filters.agg(F.sum(F.length("bits"))).first()[0] or 1, 1)))

    answers = []
    for low in range(0, segments, per_pass):  # one pass, unless the filters outgrow an executor's memory
        cascades: dict[int, list[tuple[int, int, bytes]]] = {}
        for r in filters.where(F.col("segment").between(low, low + per_pass - 1)).orderBy("segment", "level").collect():
            cascades.setdefault(r["segment"], []).append((r["hashes"], r["size"], bytes(r["bits"])))
        answers.append(_answered(judged.where(segment.between(low, low + per_pass - 1)), segment, cascades))
    out = answers[0]
    for more in answers[1:]:
        out = out.union(more)
    return out


def _answered(judged: DataFrame, segment: Column, cascades: dict[int, list[tuple[int, int, bytes]]]) -> DataFrame:
    @F.pandas_udf("boolean")
    def listed(first: pd.Series, second: pd.Series, part: pd.Series) -> pd.Series:
        pairs, answer = _pairs(first, second), np.zeros(len(first), bool)
        for number in part.unique():
            own = (part == number).to_numpy()
            answer[own] = in_cascade(pairs[own], cascades.get(number, []))
        return pd.Series(answer)

    verdict = F.when(listed("h1", "h2", segment), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
