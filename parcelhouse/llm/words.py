"""Hashes of words, and what a Python worker remembers from one batch to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import xxhash

CACHED_WORDS = 150_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

T = TypeVar("T")
_REMEMBERED: dict[str, object] = {}


def remember(name: str, make: Callable[[], T]) -> T:
    """The object that this worker keeps under ``name``; it is made when first asked for.

    Workers outlive the stage they were started for, so whatever an earlier stage kept
    under another name is let go.
    """
    if name not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[name] = make()
    return _REMEMBERED[name]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ x >> np.uint64(33)) * _B
    x = (x ^ x >> np.uint64(29)) * _A
    return x ^ x >> np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, remembered for the next texts."""
    return np.fromiter(map(remember("word hashes", _WordHashes).__getitem__, words), np.uint64, len(words))
