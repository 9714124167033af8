"""Hashes of all words of a batch of texts at once, in array operations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line break, and where each text starts, and the end."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return (np.frombuffer(b"\n".join([*encoded, b""]), np.uint8),
            np.cumsum([0, *(len(t) + 1 for t in encoded)]))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, a run of bytes other than ASCII white space.

    ``data`` ends in white space. A word's hash depends on its bytes alone.
    """
    inside = np.concatenate([[False], ~_WHITE[data]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edge[::2], edge[1::2]
    room = 1 << max(10, len(data).bit_length())
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, room)[: len(data)], out=running[1:])
    return starts, ends, mix((running[ends] - running[starts]) * _powers(_INVERSE, room)[starts])
