"""Hash the words of many texts, for operators that compare or count words.

Words become 64-bit hashes in numpy arrays, so that all later work on a block of texts is
done by array operations instead of Python code per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

BLOCK_CHARS = 2_000_000  # text held as arrays at a time; a longer text forms a block of its own

# Translation of UTF-8 bytes: A-Z become lower case; tokens are then split at ASCII white space.
TOKENS = bytes(range(256)).lower()
# The same, and every ASCII character but letters, digits and "_" separates words.
WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() or b == 0x5F else 0x20 for b in TOKENS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(frames: Iterable[pd.DataFrame], column: str = "text",
                most: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows whose texts hold about ``most`` characters."""
    for frame in frames:
        if len(frame):
            sizes = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64)
            block = (np.cumsum(sizes) - sizes) // most
            edges = np.flatnonzero(np.diff(block)) + 1
            for low, high in zip([0, *edges], [*edges, len(frame)]):
                yield frame.iloc[low:high]


def hashed_words(texts: Iterable[str | None], split: bytes = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text in them.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    """
    words: list[bytes] = []
    bounds = [0]
    for text in texts:
        if isinstance(text, str):
            words += text.encode().translate(split).split()
        bounds.append(len(words))
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.array(bounds)


def word_heads(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes of every word as an integer, and the bounds of each text in them.

    The first byte is the lowest one, so ``head & (256 ** k - 1)`` is the stem of k bytes. A
    shorter word is followed by a space and then by zeros.
    """
    parts = [text.encode().translate(WORDS) if isinstance(text, str) else b"" for text in texts]
    data = np.frombuffer(b" " + b" ".join([*parts, b" " * 8]), np.uint8)
    starts = np.flatnonzero((data[1:] != 0x20) & (data[:-1] == 0x20)) + 1
    heads = np.lib.stride_tricks.sliding_window_view(data, 8)[starts]
    after = np.cumsum(heads == 0x20, axis=1) - (heads == 0x20) > 0
    values = np.where(after, np.uint8(0), heads).view("<u8").ravel().astype(np.uint64)
    return values, np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring bounds; empty runs give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
