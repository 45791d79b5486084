"""64-bit codes of a text's words and word runs, computed over whole arrays of bytes."""

from __future__ import annotations

import numpy as np

#: Maps bytes A-Z to a-z and leaves all others.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.where(_BLANK, 0, np.random.default_rng(20).integers(1, 2**63, 256)).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Texts are coded in stretches of about this many bytes.
STRETCH = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, STRETCH), _powers(pow(_BASE, -1, 2**64), STRETCH)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with every bit depending on all others."""
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def coded_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, start and end (in bytes) of every word between ASCII white space."""
    found, at = [], 0
    while at < len(data):
        stop = at + STRETCH
        if stop < len(data):  # back to the last blank, or on to the next one if a word fills the stretch
            cut = max(data.rfind(b, at, stop) for b in (b" ", b"\n"))
            ahead = [p for p in (data.find(b, stop) for b in (b" ", b"\n")) if p >= 0]
            stop = cut + 1 if cut > at else min(ahead, default=len(data))
        codes, starts, ends = _coded(np.frombuffer(data, np.uint8, min(stop, len(data)) - at, at))
        found.append((codes, starts + at, ends + at))
        at = stop
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if len(found) > 1 else found[0]


def _coded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    up, down = (_UP, _DOWN) if n <= STRETCH else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
    return mixed(np.add.reduceat(_BYTE[data] * up[:n], starts) * down[starts]), starts, ends


def coded_runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of `size` neighbouring words."""
    n = max(0, len(codes) - size + 1)
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + codes[i:i + n])
    return runs
