"""Merge rules of byte-pair tokenizers, applied to the pieces of many words at once.

A tokenizer of this kind turns each byte of a piece into a symbol, and then joins neighbouring
symbols by an ordered list of rules: always the earliest rule that fits anywhere, from the left.
Pieces lie one behind the other in one array, and each array operation takes a step in all of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np

NONE = np.int32(2**31 - 1)  # rank of a pair without a rule
_SLOTS = 1 << 20


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary: itself if printable."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


def cut(words: list[str], pieces: re.Pattern) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all pieces of words, the size of each piece, and how many each word has.

    Words hold no spaces and no characters above U+07FF. One space stands before each word, and
    ``pieces`` must find every character of them, the space as the beginning of the first piece.
    """
    text = "".join([" " + word for word in words])
    sizes = np.fromiter(map(len, pieces.findall(text)), np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ends = np.cumsum(sizes)
    firsts = np.flatnonzero(codes[ends - sizes] == 0x20)
    before = np.concatenate([[0], np.cumsum(1 + (codes >= 0x80))])
    return (np.frombuffer(text.encode(), np.uint8), before[ends] - before[ends - sizes],
            np.diff(firsts, append=len(sizes)))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.int64(0x9E3779B97F4A7C1 | 1)) >> np.int64(23) & np.int64(_SLOTS - 1)


class MergeRules:
    """The rules of a tokenizer file of the tokenizers library.

    ``lookahead`` is how many symbols after a token decide about it. Read more text behind a
    piece's beginning, and only tokens that end within the last ``lookahead`` symbols can change.
    For a rule can move the place from which two readings differ to the left by its left part at
    most, and only if its right part begins at that place. There begins the left part of the
    rule that moved it last, which came earlier in the list. So the longest chain of such rules
    bounds the reach.
    """

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        letters = byte_letters()
        # The symbol of each byte, and of each byte at the end of a piece.
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([vocabulary[letters[b] + suffix] for b in range(256)], np.int32)
        self.made = np.array([vocabulary[left + right] for left, right in pairs], np.int32)
        self.size = np.ones(max(vocabulary.values()) + 1, np.int64)
        self.lookahead = self._reach(pairs, suffix)
        for (left, right), new in zip(pairs, self.made):
            self.size[new] = self.size[vocabulary[left]] + self.size[vocabulary[right]]
        self.size = self.size.astype(np.int32)
        self._fill(np.array([(vocabulary[left] << 20) + vocabulary[right] for left, right in pairs], np.int64))

    @staticmethod
    def _reach(pairs: list, suffix: str) -> int:
        known: set[str] = set()
        reach: dict[str, int] = {}
        for left, right in pairs:
            if left + right in known or any(len(t.removesuffix(suffix)) > 1 and t not in known for t in (left, right)):
                raise ValueError(f"the rule for {left + right!r} must come once, after those for its parts")
            known.add(left + right)
            moved = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), len(left) + moved)
        return max(reach.values(), default=0)

    def _fill(self, keys: np.ndarray) -> None:
        """Store the ranks in a hash table; a key whose slot is taken moves on to the next one."""
        self.keys, self.ranks = np.full(_SLOTS, -1, np.int64), np.full(_SLOTS, NONE, np.int32)
        left, slots = np.arange(len(keys)), _slot(keys)
        while len(left):
            free = self.keys[slots] < 0
            _, first = np.unique(slots[free], return_index=True)
            put = np.flatnonzero(free)[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[left[put]], left[put]
            left, slots = np.delete(left, put), (np.delete(slots, put) + 1) & (_SLOTS - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of symbols, or ``NONE``."""
        keys = (left.astype(np.int64) << np.int64(20)) + right
        slots = _slot(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (_SLOTS - 1)
            found = self.keys[slots[open_]]
            same = found == keys[open_]
            ranks[open_[same]] = self.ranks[slots[open_[same]]]
            open_ = open_[~same & (found >= 0)]
        return ranks

    def symbols(self, octets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Symbols of pieces that lie one behind the other; each holds a byte at least."""
        found = self.inner[octets]
        ends = np.cumsum(sizes) - 1
        found[ends] = self.final[octets[ends]]
        return found

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of whole pieces, given the number of symbols in each: ids, and how many each piece has."""
        result = np.full(len(symbols), -1, np.int32)
        ids, piece, at = symbols, np.repeat(np.arange(len(sizes)), sizes), np.arange(len(symbols))
        while len(ids):
            ranks = np.full(len(ids), NONE, np.int32)
            inside = np.flatnonzero(piece[1:] == piece[:-1])
            ranks[inside] = self.rank(ids[inside], ids[inside + 1])
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(ids)))
            going = lowest < NONE
            if not going.all():
                result[at[~going]] = ids[~going]
                ids, piece, at, ranks, lowest = ids[going], piece[going], at[going], ranks[going], lowest[going]
            hits = np.flatnonzero((ranks == lowest) & (ranks < NONE))
            if len(hits) > 1 and (near := np.diff(hits, prepend=-2) == 1).any():
                first = np.maximum.accumulate(np.where(near, 0, np.arange(len(hits))))
                hits = hits[(hits - hits[first]) % 2 == 0]  # in a run of equal symbols, join every other pair
            ids[hits] = self.made[ranks[hits]]
            kept = np.ones(len(ids), bool)
            kept[hits + 1] = False
            ids, piece, at = ids[kept], piece[kept], at[kept]
        tokens = result >= 0
        before = np.concatenate([[0], np.cumsum(tokens)])
        ends = np.cumsum(sizes)
        return result[tokens], before[ends] - before[ends - sizes]

    def stream(self, symbols: np.ndarray, step: int | None = None) -> Iterator[np.ndarray]:
        """Tokens of one piece of any length, in runs, each as soon as no later symbol can change it.

        At most ``lookahead`` symbols and one token are held besides the ``step`` read at a time.
        """
        held, read = symbols[:0], 0
        while read < len(symbols):
            window = np.concatenate([held, symbols[read:read + (step or self.lookahead)]])
            read += step or self.lookahead
            ids, _ = self.merge(window.copy(), np.array([len(window)]))
            if read >= len(symbols):
                yield ids
                return
            ends = np.cumsum(self.size[ids])
            stable = np.searchsorted(ends, len(window) - self.lookahead, side="right")
            if stable:
                yield ids[:stable]
                window = window[ends[stable - 1]:]
            held = window

    def encode(self, octets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces that lie one behind the other, none empty: ids, and how many each piece has."""
        symbols = self.symbols(octets, sizes)
        long = np.flatnonzero(sizes > 4 * self.lookahead)
        if not len(long):
            return self.merge(symbols, sizes)
        short = np.repeat(sizes <= 4 * self.lookahead, sizes)
        ids, counts = self.merge(symbols[short], sizes[sizes <= 4 * self.lookahead])
        tokens = np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []
        ends = np.cumsum(sizes)
        for n in long:  # in ascending order, so each is inserted at its final place
            tokens.insert(n, np.concatenate(list(self.stream(symbols[ends[n] - sizes[n]:ends[n]]))))
        return np.concatenate(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))

    def encode_words(self, words: Iterable, octets: np.ndarray, sizes: np.ndarray,
                     counts: np.ndarray) -> Iterator[tuple]:
        """Each word with its ids as little-endian 32-bit integers, given how many pieces it has."""
        ids, found = self.encode(octets, sizes)
        ends = np.concatenate([[0], np.cumsum(found)])[np.cumsum(counts)] * 4
        data = ids.astype("<i4").tobytes()
        return zip(words, map(data.__getitem__, map(slice, [0, *ends.tolist()], ends.tolist())))
