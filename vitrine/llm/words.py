"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text handled at a time; bounds the scratch arrays of a task
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_codes(separators: bytes) -> np.ndarray:
    """A code for each byte: 0 for separators, the same for A-Z as for a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            base = 0xD6E8FEB86659FD93
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(base, -1, 1 << 64), np.uint64)])
        return self.up[:n], self.down


_POWERS = _Powers()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry for the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes of text each; a longer text makes a slice of its own."""
    if not len(batch):
        return
    _, at = utf8(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, in order, and the number of words before each text (one more entry for all).

    ``codes`` comes from :func:`letter_codes`. A null text has no words.
    """
    raw, at = utf8(texts)
    letters = codes[raw]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    begins[edges] = inside[edges]  # texts follow each other without a separator
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    up, down = _POWERS.get(len(raw))
    return mix(np.add.reduceat(letters * up, starts) * down[starts]), counts
