"""Token ids of whole texts by byte-pair encoding, and the texts that ids stand for.

Both directions work on a stream. A run of letters gives its tokens as soon as no later letter can
change them, and ids give text as soon as their bytes form whole characters, so that working memory
doesn't grow with the length of a word or text.
"""

from __future__ import annotations

import json
import re
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from .byte_pairs import MergeRules, byte_letters, cut

BLOCK_BYTES = 1_000_000  # text encoded at a time; a longer text forms a block of its own
KEPT_WORDS = 300_000  # encoded words that a task remembers
READ_IDS = 65_536  # ids turned into text at a time


@lru_cache(maxsize=1)
def _rules(tokenizer: str) -> MergeRules:
    """Kept between tasks; the library's own object takes four times the memory and is quickly made again."""
    return MergeRules(tokenizer)


# Words of these characters are cut here; the library, which takes far longer, cuts the others.
LATIN = re.compile(r"[\x00-\x7fÀ-ɏ]*")
# How the file cuts lower-case words: endings, runs of letters, digits, and runs of anything else.
PIECES = re.compile(" ?(?:'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^ a-zß-öø-ɏ0-9]+)")


class TextEncoder:
    """Encodes texts as the tokenizers library does with the same file, adding no special tokens.

    The file must turn letters to lower case, drop white space and cut words like ``PIECES``, so
    that words never share a token. Each distinct word is encoded once and then looked up. An
    added token in a text, such as an end mark, gets its own id.
    """

    def __init__(self, tokenizer: str):
        self.library, self.rules = Tokenizer.from_str(tokenizer), _rules(tokenizer)
        self.to_bytes = str.maketrans({letter: chr(byte) for byte, letter in byte_letters().items()})
        probe = ["Don't", "12x,", "#a'REÉ×ß", "\x1f.\x00"]
        if any((own != other).any() for own, other in zip(self._cut_latin(probe), self._cut(probe))):
            raise ValueError("the tokenizer must turn letters to lower case, drop white space and cut words like PIECES")
        added = self.library.get_added_tokens_decoder()
        self.added = {token.content.encode(): np.array([n], "<i4").tobytes() for n, token in added.items()}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + b")")
        self.known = dict(self.added)

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the pieces of words as the library cuts them, their sizes, and how many each word has."""
        plain = list(map(self.library.normalizer.normalize_str, words))
        starts = np.cumsum([0, *(len(word) + 1 for word in plain)])
        found = self.library.pre_tokenizer.pre_tokenize_str(" ".join(plain))
        owners = np.searchsorted(starts, np.array([begin for _, (begin, _) in found], np.int64), side="right") - 1
        octets = "".join(piece for piece, _ in found).translate(self.to_bytes).encode("latin-1")
        return (np.frombuffer(octets, np.uint8), np.array([len(piece) for piece, _ in found], np.int64),
                np.bincount(owners, minlength=len(words)))

    @staticmethod
    def _cut_latin(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        octets, sizes, counts = cut([word.lower() for word in words], PIECES)
        sizes[np.cumsum(counts) - counts] -= 1  # the space before each word is no part of a piece
        return octets[octets != 0x20], sizes, counts

    def _words(self, text: bytes) -> list[bytes]:
        if any(mark in text for mark in self.added):
            parts = self.marks.split(text)  # every other part is an added token
            return [word for n, part in enumerate(parts) for word in ([part] if n % 2 else part.split())]
        return text.split()

    def _learn(self, words: Iterable[bytes]) -> None:
        latin, others = [], []
        for word in map(bytes.decode, words):
            (latin if word.isascii() or LATIN.fullmatch(word) else others).append(word)
        for own, pieces in (latin, self._cut_latin(latin)), (others, self._cut(others)):
            self.known.update(self.rules.encode_words(map(str.encode, own), *pieces))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        split = [self._words(text or b"") for text in texts]
        words = set(chain.from_iterable(split))
        if len(self.known) > KEPT_WORDS:
            self.known = dict(self.added)
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]


class TextDecoder:
    """Turns ids into the text that the tokenizers library gives for them, special tokens included."""

    def __init__(self, tokenizer: str):
        file = json.loads(tokenizer)
        kind = (file["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no way to decode by {kind!r}")
        self.between = b"" if kind else b" "  # without a decoder, tokens stand apart as the file spells them
        tokens = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
        octets = {letter: byte for byte, letter in byte_letters().items()}
        self.table = [b""] * (max(tokens.values()) + 1)
        for token, n in tokens.items():
            spelled = kind and all(letter in octets for letter in token)
            self.table[n] = bytes(octets[letter] for letter in token) if spelled else token.encode()

    def stream(self, runs: Iterable[list[int]]) -> Iterator[str]:
        """Text of consecutive runs of ids; bytes of a character not yet complete wait for the next run.

        Bytes that form no character give the replacement character.
        """
        characters, before = getincrementaldecoder("utf-8")("replace"), b""
        for run in runs:
            if run:
                yield characters.decode(before + self.between.join(map(self.table.__getitem__, run)))
                before = self.between
        yield characters.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids[low:low + READ_IDS].tolist() for low in range(0, len(ids), READ_IDS)))


def _blocks(batches: Iterable[pa.RecordBatch], column: str, length: Callable) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose values have a total length of about ``BLOCK_BYTES``."""
    for batch in batches:
        if batch.num_rows:
            sizes = length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
            block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                yield batch.slice(low, high - low)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Columns ``doc_id`` and ``ids`` (the token ids of the whole ``text``; none if it is null).

    ``tokenizer`` is the content of a file of the tokenizers library. Each row is encoded by
    itself: repeated ids stay apart, and other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for block in _blocks(batches, "text", pc.binary_length):
            encoded = encoder.encode(block.column("text").to_pylist())
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Columns ``doc_id``, ``ids`` and ``text``: what the ids stand for; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(tokenizer)
        for block in _blocks(batches, "ids", pc.list_value_length):
            lists = block.column("ids")
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts = [decoder.decode(values[low:high]) for low, high in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
