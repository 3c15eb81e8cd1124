"""Splitting texts into words and solving each distinct word once.

Subword tokenizers never merge across word boundaries, and most words of a
corpus recur. So a text is cut into words, each distinct word is solved once
per worker, and a document's result is gathered from its words' results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

# Texts are processed in slices of about this many characters, which bounds a
# worker's memory however long the texts of one Arrow batch are.
SLICE_CHARS = 2_000_000

# Words remembered by a worker before it starts afresh, and the longest word
# that counts as one: a longer one takes the room of several.
MEMO_CHARS = 12_000_000


def text_slices(texts: list[str], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of whole texts of about ``size`` characters (one text at least)."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield texts[start:]


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


class _Places(dict):
    """Word -> place; a word not seen before gets the next place and is noted in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class WordMemo:
    """Remembers the symbols of words.

    ``solve`` takes a list of distinct words and returns their symbols in one
    flat array with each word's number of symbols.
    """

    def __init__(self, solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_chars: int = MEMO_CHARS):
        self._solve, self._max_chars = solve, max_chars
        self._forget()

    def _forget(self) -> None:
        self._places, self._chars = _Places(), 0
        self._symbols, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _find(self, texts_words: list[list[str]]) -> np.ndarray:
        if self._chars > self._max_chars:
            self._forget()
        total = sum(map(len, texts_words))
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(texts_words)), np.int64, total)
        if new := self._places.new:
            symbols, lengths = self._solve(new)
            self._symbols = np.concatenate([self._symbols, symbols.astype(np.int32)])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._chars += sum(map(len, new)) + 8 * len(new)
            self._places.new = []
        return places

    def counts(self, texts_words: list[list[str]]) -> np.ndarray:
        """Number of symbols of each text, given as its words."""
        places = self._find(texts_words)
        return _sum_runs(self._lengths[places], texts_words)

    def symbols(self, texts_words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' symbols in one flat array, and each text's number of symbols."""
        places = self._find(texts_words)
        lengths = self._lengths[places]
        starts = (np.cumsum(self._lengths) - self._lengths)[places]
        return ragged_take(self._symbols, starts, lengths), _sum_runs(lengths, texts_words)


def _sum_runs(values: np.ndarray, runs: list[list[str]]) -> np.ndarray:
    ends = np.cumsum([len(r) for r in runs], dtype=np.int64)
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(totals[ends], prepend=0)


class MergeTable:
    """Pairs of neighbouring symbols that merge: their rank (lower merges first) and the merged symbol.

    ``alone`` marks merged symbols that another merge containing them outranks.
    Only one such pair per word merges at a time, because the next merge may
    use up a symbol of the word's following pair.
    """

    NEVER = np.int32(2**31 - 1)

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray, alone: np.ndarray | None = None):
        key = left.astype(np.int64) << 32 | right
        order = np.argsort(key)
        self._key, self._rank, self._merged = key[order], rank[order].astype(np.int32), merged[order].astype(np.int32)
        self._alone = None if alone is None else alone[order]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair in the table and its rank, ``NEVER`` for pairs that don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._key, key), len(self._key) - 1)
        return at, np.where(self._key[at] == key, self._rank[at], self.NEVER)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words at once, until no pair of any word can merge.

        The words lie one after another in ``symbols``. In each round every
        word merges its pair of lowest rank, at all places from left to right
        (at the leftmost only, if marked ``alone``); merged symbols are then
        compacted, and words without a pair left leave the working arrays.
        """
        out_word, out_symbol = [], []
        word = np.repeat(np.arange(len(lengths)), lengths)
        symbol = symbols.astype(np.int32)
        at, rank = self._pairs(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            done = best == self.NEVER
            if done.any():
                out_word.append(word[done])
                out_symbol.append(symbol[done])
                keep = ~done
                word, symbol, at, rank, best = word[keep], symbol[keep], at[keep], rank[keep], best[keep]
                if not len(symbol):
                    break
            hit = self._leftmost(np.flatnonzero(rank == best), at, word)
            symbol[hit] = self._merged[at[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            moved = hit - np.arange(len(hit))
            word, symbol, at, rank = word[keep], symbol[keep], at[keep], rank[keep]
            changed = np.zeros(len(symbol), bool)
            changed[moved] = changed[np.maximum(moved - 1, 0)] = True
            near = np.flatnonzero(changed)
            at[near], rank[near] = self._pairs(symbol, word, near)
        if not out_word:
            return symbols[:0], np.zeros(len(lengths), np.int64)
        word, symbol = np.concatenate(out_word), np.concatenate(out_symbol)
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Table place and rank of the pairs that start at ``places`` (everywhere by default)."""
        if places is None:
            places = np.arange(len(symbol))
        after = np.minimum(places + 1, len(symbol) - 1)
        at, rank = self.look_up(symbol[places], symbol[after])
        rank[(after == places) | (word[after] != word[places])] = self.NEVER
        return at, rank

    def _leftmost(self, hit: np.ndarray, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of pairs that overlap (``a a a``), every second one from the left; of pairs marked alone, the word's first."""
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        offset = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
        hit = hit[offset % 2 == 0]
        if self._alone is not None:
            later = np.diff(word[hit], prepend=-1) == 0
            hit = hit[~(later & self._alone[at[hit]])]
        return hit
