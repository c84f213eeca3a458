"""Vectorised hashes of words and word windows for whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACE] = 0


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def join_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of a followed by b."""
    return scramble(a * np.uint64(_ODD) + scramble(b))


class _Powers:
    """Powers of an odd number modulo 2**64, kept and extended as needed."""

    def __init__(self, base: int) -> None:
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known)), self.base, dtype=np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_UP, _DOWN = _Powers(_ODD), _Powers(pow(_ODD, -1, 2**64))


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of codes times powers.  A difference of two, divided by the power at
    its start, is a polynomial hash of the codes between them."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _UP.upto(len(codes)), out=out[1:])
    return out


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and how many of them each text has.  Words are
    separated by ASCII white space."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = _prefix_sums(_BYTE_CODES[data])
    hashes = scramble((sums[ends] - sums[starts]) * _DOWN.upto(len(data))[starts])
    borders = np.cumsum([0] + [len(x) + 1 for x in encoded]) + 1
    return hashes, np.diff(np.searchsorted(starts, borders))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, regardless of text borders."""
    n = max(0, len(words) - size + 1)
    sums = _prefix_sums(words)
    return scramble((sums[size : size + n] - sums[:n]) * _DOWN.upto(n))


def whole_windows(counts: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows that lie in one text."""
    ends = np.cumsum(counts)
    n = np.maximum(0, counts - size + 1)
    return np.arange(n.sum()) + np.repeat(ends - counts - (np.cumsum(n) - n), n)


def slices(batches: Iterator[pd.DataFrame], characters: int, text_col: str = "text") -> Iterator[pd.DataFrame]:
    """The same rows in tables of about so many characters, so that arrays over
    their words stay small whatever the lengths of the texts."""
    held: list[pd.DataFrame] = []
    size = 0
    for rows in batches:
        ends = rows[text_col].str.len().cumsum().to_numpy()
        begin = 0
        while begin < len(rows):
            done = ends[begin - 1] if begin else 0
            end = min(len(rows), int(np.searchsorted(ends, done + characters - size)) + 1)
            held.append(rows.iloc[begin:end])
            size += int(ends[end - 1] - done)
            begin = end
            if size >= characters:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)
