"""Word splitting and hashing shared by the text operators.

Texts arrive from Spark as UTF-8 bytes, so splitting is a table lookup and a
``bytes.split`` over the whole text, without decoding it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_LOWERED = bytes(b if b in _WORD_BYTES else 0x20 for b in range(256)).lower()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than blank, tab, line feed, vertical tab, form feed and return."""
    return text.split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_LOWERED).split() if text else []


def utf8(column: pa.Array) -> list[bytes | None]:
    """An Arrow string column as bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


@cache
def _factors(size: int, seed: int) -> np.ndarray:
    """Random odd numbers, one for each place in a run."""
    return np.random.default_rng(seed).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    runs = len(hashes) - size + 1
    if runs <= 0:
        return np.empty(0, np.int64)
    total = np.zeros(runs, np.uint64)
    for i, factor in enumerate(_factors(size, seed)):
        total += hashes[i : i + runs] * factor
    return (total ^ (total >> np.uint64(32))).view(np.int64)


class WordResults[W: (str, bytes), R]:
    """Results for words, each computed once by ``solve`` and kept for later texts.

    Once the kept words have ``most_size`` characters they are dropped, which costs
    time but changes no result.
    """

    def __init__(self, solve: Callable[[list[W]], Iterable[R]], most_size: int = 1 << 22):
        self.solve, self.most_size, self.size = solve, most_size, 0
        self.known: dict[W, R] = {}

    def of(self, texts: list[list[W]]) -> dict[W, R]:
        """A table that has at least the words of ``texts``."""
        if self.size > self.most_size:
            self.known, self.size = {}, 0
        # Given the table itself, this looks up only the words of the texts; subtracting its keys goes through all of them.
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.solve(new), strict=True))
        self.size += sum(map(len, new))
        return self.known
