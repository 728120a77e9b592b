"""Token ids of a corpus as compact binary blocks.

A block holds the ids of documents in ascending order. Ids are replaced by their frequency rank
in the block, so that frequent tokens are small numbers, and stored in one to three bytes each.
The byte lengths stand apart in control bytes, two bits per token, so a reader finds all values
of a block with a table lookup and a few array operations. Blocks are rows of Parquet files.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from .byte_pairs import MergeRules, cut
from .words import text_blocks

KEPT_WORDS = 300_000  # encoded words that a task remembers
BLOCK_TOKENS = 1_000_000  # a block is closed once it holds so many
# For every control byte, the lengths of its four values.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_BLOCK = "first_doc long, docs binary, sizes binary, tokens long, ids binary, control binary, data binary"


# Words of these characters are cut here; the library, which takes far longer, encodes the others.
LATIN = re.compile(r"[\x00-\x7fÀ-ɏ]*")
# How byte-level tokenizers cut such words into pieces that never merge.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^ \t-\rA-Za-zÀ-ÖØ-öø-ɏ0-9]+"
                    r"|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")


@lru_cache(maxsize=1)
def _rules(vocabulary: str) -> MergeRules:
    """Kept between tasks; the library's own object takes four times the memory and is quickly made again."""
    return MergeRules(vocabulary)


class Encoder:
    """Encodes texts with a byte-level tokenizer; each distinct word is encoded once.

    Such a tokenizer never merges across a space between two words, so the ids of a text are
    those of its words, each with the space before it. Texts where a space touches other white
    space are encoded whole by the library, and so are texts that hold an added token such as an
    end mark, which gets a single id.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer, self.rules = Tokenizer.from_str(vocabulary), _rules(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        """Remember words with a space before them, unless white space at an end joins that space."""
        words = [word for word in words if word and word.strip() == word]
        latin = [word for word in words if word.isascii() or LATIN.fullmatch(word)]
        self.known.update(self.rules.encode_words(latin, *cut(latin, PIECES)))
        if len(latin) < len(words):
            self.known.update((word, self._whole(" " + word)) for word in set(words).difference(latin))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        split = [text.split(" ") for text in texts]
        words = set(chain.from_iterable(own[1:] for own in split))
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self._learn(words.difference(self.known))
        found = []
        for text, (first, *own) in zip(texts, split):
            ids = list(map(self.known.get, own))
            if None in ids or own and first[-1:].isspace() or any(token in text for token in self.added):
                found.append(self._whole(text))
            else:
                found.append(self._whole(first) + b"".join(ids))
        return found


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a run of numbers under 2**24."""
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    octets = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), octets[np.arange(4) < lengths[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack`` stored."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    octets = np.zeros((count, 4), np.uint8)
    octets[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return octets.view("<u4").ravel()


def _block(docs: list[int], encoded: list[bytes]) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    counts = np.bincount(ids)
    used = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[used] = np.arange(len(used))
    control, data = pack(ranks[ids])
    return pd.DataFrame({"first_doc": [docs[0]], "docs": [np.array(docs, "<i8").tobytes()],
                         "sizes": [np.array([len(e) // 4 for e in encoded], "<i8").tobytes()], "tokens": [len(ids)],
                         "ids": [used.astype("<u4").tobytes()], "control": [control], "data": [data]})


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``vocabulary`` is the content of a tokenizer file of the tokenizers library with byte-level
    splitting. ``end_id`` follows each document; a null text is empty. Other columns are ignored.
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        encoded: list[bytes] = []
        held = 0
        end = np.array([end_id], "<u4").tobytes()
        encoder = Encoder(vocabulary)
        for part in text_blocks(frames, most=1_000_000):
            for doc_id, own in zip(part["doc_id"], encoder.encode(part["text"].fillna("").tolist())):
                ids.append(doc_id)
                encoded.append(own + end)
                held += len(own) // 4 + 1
                if held >= block_tokens:
                    yield _block(ids, encoded)
                    ids, encoded, held = [], [], 0
        if ids:
            yield _block(ids, encoded)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Columns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` counts the ids of all documents before this one.
    """
    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples():
                ids = np.frombuffer(block.ids, "<u4")[unpack(block.control, block.data, block.tokens)]
                sizes = np.frombuffer(block.sizes, "<i8")
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"first_doc": block.first_doc, "doc_id": np.frombuffer(block.docs, "<i8"),
                                    "before": ends - sizes, "n_tokens": sizes,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, sizes)]})

    blocks = spark.read.schema(_BLOCK).parquet(path)
    order = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("first_doc", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("offset"))
    # The offsets take 16 bytes per BLOCK_TOKENS tokens, so even 10 trillion tokens can be sent.
    found = blocks.mapInPandas(documents, "first_doc long, doc_id long, before long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "first_doc").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
