"""Toxicity scores by weak supervision.

Voters (one per lexicon term, and text patterns) fire on a text or abstain. A generative
label model estimates from how voters fire together, without labels, how often each fires on
toxic and on clean texts and which voters repeat each other. Its posterior labels then train
a linear classifier over the whole text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..session import ensure_checkpoint_dir
from .words import mix, owners, text_blocks, word_heads

TERMS = 256  # lexicon voters taken from labelled texts at most
LABELLED = 10_000  # labelled texts read to find terms and to fit the classifier, at most
STEMS = range(3, 9)  # bytes of a word's beginning that may form a term
# Widely known English insults: voters whether or not labelled texts show them.
INSULTS = ["bastard", "clown", "cretin", "disgusting", "dumb", "filth", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless"]
PATTERNS = ["exclamation marks in a row", "capitals only", "letters masked by stars"]


def _votes(texts: pd.Series, terms: np.ndarray) -> np.ndarray:
    """One row per text: whether each term begins a word of it, then whether each pattern fits."""
    words, bounds = word_heads(texts)
    text = owners(bounds)
    fired = np.zeros((len(texts), len(terms) + len(PATTERNS)), np.int8)
    sizes = _stem_bytes(terms)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        stems = words & _mask(size)
        at = np.minimum(np.searchsorted(terms[own], stems), len(own) - 1)
        hit = terms[own][at] == stems
        fired[text[hit], own[at[hit]]] = 1
    known = texts.fillna("")
    fired[:, -3] = known.str.contains("!!", regex=False)
    fired[:, -2] = [t.isupper() for t in known]
    fired[:, -1] = known.str.contains(r"[a-z]\*+[a-z]")
    return fired


def _mask(size: int) -> np.uint64:
    return np.uint64(256 ** int(size) - 1)


def _stem_bytes(terms: np.ndarray) -> np.ndarray:
    return sum(((terms >> np.uint64(8 * k)) > 0).astype(int) for k in range(8))


def _sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in text_blocks(frames):
        words, bounds = word_heads(block["text"])
        least = [int(mix(words[a:b]).min()) >> 1 if a < b else 0 for a, b in zip(bounds, bounds[1:])]
        yield block.assign(sketch=least)


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in text_blocks(frames):
        words, bounds = word_heads(block["text"])
        toxic = block["toxic"].to_numpy(np.int64)
        for size in STEMS:
            stems = words & _mask(size)
            full = (stems >> np.uint64(8 * (size - 1))) > 0  # a shorter word has its own stem size
            pairs = np.unique(np.stack([stems[full], owners(bounds)[full].astype(np.uint64)]), axis=1) if full.any() else np.empty((2, 0), np.uint64)
            found, at = np.unique(pairs[0], return_inverse=True)
            held = toxic[pairs[1].astype(np.int64)]
            yield pd.DataFrame({"term": found.view(np.int64), "t": np.bincount(at, held, len(found)).astype(int),
                                "c": np.bincount(at, 1 - held, len(found)).astype(int)})


def find_terms(labelled: DataFrame, most: int = TERMS) -> np.ndarray:
    """Word stems that mark toxic texts, with the known insults, in order.

    A stem counts if most of the texts holding it are toxic and chance makes that unlikely:
    texts times relative entropy against the toxic share is 16 or more. A stem that only
    lengthens another is left out.
    """
    total = labelled.agg(F.avg("toxic")).first()[0]
    share = F.col("t") / (F.col("t") + F.col("c"))
    prior = min(max(total or 0.0, 0.001), 0.5)
    proof = F.col("t") * F.log(share / prior) + F.col("c") * F.log((1 - share + 1e-12) / (1 - prior))
    found = (labelled.select("text", "toxic").mapInPandas(_term_counts, "term long, t long, c long").groupBy("term")
             .agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where("t > 2 * c").withColumn("proof", proof)
             .where("proof >= 16").orderBy(F.desc("proof"), "term").limit(8 * most).toPandas())
    values = found["term"].to_numpy(np.int64).view(np.uint64)
    sizes = _stem_bytes(values)
    kept: list[int] = []
    for at in np.lexsort([values, sizes]):
        if not any(int(values[at]) & (256 ** k - 1) in kept for k in range(3, sizes[at])):
            kept.append(int(values[at]))
    strength = dict(zip(values.tolist(), found["proof"]))
    kept = sorted(kept, key=lambda v: (-strength[v], v))[:most]
    return np.unique(np.concatenate([np.array(kept, np.uint64), word_heads(INSULTS)[0]]))


def _moments(frames: Iterator[pd.DataFrame], terms: np.ndarray) -> Iterator[pd.DataFrame]:
    size = len(terms) + len(PATTERNS)
    both, texts = np.zeros((size, size)), 0
    for block in text_blocks(frames):
        fired = _votes(block["text"], terms).astype(float)
        both += fired.T @ fired
        texts += len(block)
    i, j = np.nonzero(both)
    yield pd.DataFrame({"i": [-1, *i], "j": [-1, *j], "n": [float(texts), *both[i, j]]})


def label_model(both: np.ndarray, texts: float, prior: float, lexicon: int) -> tuple[np.ndarray, float]:
    """Weight of each voter's vote and the offset, for the log-odds of a toxic text.

    ``both`` counts the texts on which two voters fire (one voter, on the diagonal). If voters
    were independent within a class, the covariance of two would be
    prior * (1 - prior) * d_i * d_j, where d is how much more often a voter fires on toxic
    texts. The d are fitted to the pairs with the first ``lexicon`` voters; the patterns after
    them may fire together for other reasons than toxicity. Pairs far above the fit repeat
    each other and share their weight.
    """
    rate = np.diag(both) / max(texts, 1)
    size = len(rate)
    cov = both / max(texts, 1) - np.outer(rate, rate)
    spread = prior * (1 - prior)
    apart = ~np.eye(size, dtype=bool)
    fitted = apart & (np.arange(size) < lexicon)
    fitted[:lexicon] &= cov[:lexicon] > 0  # terms of two languages never meet
    d = np.sqrt(np.maximum(np.where(fitted, cov, 0).max(axis=1), 0) / spread)
    for _ in range(100):
        other = np.where(fitted, d[None, :], 0)
        fit = (cov * other).sum(axis=1) / np.maximum(spread * (other ** 2).sum(axis=1), 1e-12)
        d = 0.5 * d + 0.5 * np.clip(fit, 0, np.minimum(rate / prior, 1))
    on_clean = np.clip(rate - prior * d, 1e-6, 1 - 1e-6)
    on_toxic = np.clip(rate + (1 - prior) * d, 1e-6, 1 - 1e-6)
    unit = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    repeated = np.where(apart, np.maximum((cov - spread * np.outer(d, d)) / np.outer(unit, unit), 0), 0)
    share = 1 / (1 + np.where(repeated > 0.3, repeated, 0).sum(axis=1))
    fires, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
    return (fires - silent) * share, float((silent * share).sum() + np.log(prior / (1 - prior)))


def _features(fired: np.ndarray) -> np.ndarray:
    return np.column_stack([fired, fired[:, :-len(PATTERNS)].sum(axis=1) > 0, np.ones(len(fired))]).astype(float)


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        bend = (features * (p * (1 - p))[:, None]).T @ features / len(p) + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, features.T @ (p - target) / len(p) + penalty * weights)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, labelled_rows: int = LABELLED) -> DataFrame:
    """Columns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows don't count); it names terms and
    the share of toxic texts on at most ``labelled_rows`` documents where ``training`` holds.
    The label model reads the votes on all documents. A score depends on the text alone. A
    null or empty text scores as one on which no voter fires. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    chosen = (labels.where(training).where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInPandas(
        _sketched, "text string, toxic long, sketch long").checkpoint()
    # One text of each group of copies: else every word of a much-copied toxic text is a term.
    terms = find_terms(labelled.dropDuplicates(["sketch"]))
    size = len(terms) + len(PATTERNS)
    sums = (texts.mapInPandas(lambda frames: _moments(frames, terms), "i int, j int, n double")
            .groupBy("i", "j").agg(F.sum("n").alias("n")).toPandas())
    both = np.zeros((size + 1, size + 1))
    both[sums["i"], sums["j"]] = sums["n"]
    count, both = both[-1, -1], both[:-1, :-1]

    patterns = (labelled.mapInPandas(
        lambda frames: (pd.DataFrame({"votes": [v.tobytes() for v in _votes(b["text"], terms)], "toxic": b["toxic"].to_numpy()})
                        for b in text_blocks(frames)), "votes binary, toxic long")
        .groupBy("votes").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    prior = float(np.clip(patterns["toxic"].sum() / max(patterns["n"].sum(), 1), 0.001, 0.5)) if len(patterns) else 0.01
    weights, offset = label_model(both, count, prior, len(terms))
    fired = (np.frombuffer(b"".join(map(bytes, patterns["votes"])), np.int8).reshape(-1, size) if len(patterns)
             else np.zeros((1, size), np.int8))
    times = patterns["n"].to_numpy() if len(patterns) else np.ones(1, int)
    posterior = 1 / (1 + np.exp(-np.clip(fired @ weights + offset, -30, 30)))
    linear = fit_linear(np.repeat(_features(fired), times, axis=0), np.repeat(posterior, times))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks(frames):
            score = 1 / (1 + np.exp(-np.clip(_features(_votes(block["text"], terms)) @ linear, -30, 30)))
            yield pd.DataFrame({"doc_id": block["doc_id"].to_numpy(), "score": score, "predicted": (score >= 0.5).astype(int)})

    return texts.mapInPandas(scored, "doc_id long, score double, predicted int")
