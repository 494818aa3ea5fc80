"""Vectorised word tables of text batches, shared by the text operators.

A word is a maximal run of bytes outside space and the control characters
0x09-0x0D. Texts are read as UTF-8 bytes, whole batches at a time: word bounds,
64-bit word hashes and per-text counts come from a handful of numpy passes,
without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_powers = {"step": np.ones(1, np.uint64), "back": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) >= n:
        return _powers[kind][:n]
    base = np.full(max(n, SLICE_BYTES + 1024), _STEP if kind == "step" else _BACK)
    base[0] = 1
    found = np.multiply.accumulate(base)
    if n <= 4 * SLICE_BYTES:  # those of a very long text are not kept
        _powers[kind] = found
    return found[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Some consecutive texts of a batch as bytes, with the bounds of each text."""

    first: int  # index of the first text in its batch
    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true bytes in ``inside``; no run crosses two texts."""
        before = np.empty(len(inside), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        edge = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        before[edge] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty(len(inside), bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        last = self.bounds[1:] - 1
        after[last[last >= 0]] = False
        return starts, np.flatnonzero(inside & ~after) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes hash equally wherever they stand."""
        data = self.data if data is None else data
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power("step", len(data)), out=total[1:])
        found = (total[ends] - total[starts]) * _power("back", len(data) + 1)[starts]
        return mix(found + (ends - starts).astype(np.uint64))

    def owners(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted positions: the text of each, and where each text's positions begin."""
        first = np.searchsorted(starts, self.bounds)
        return np.repeat(np.arange(len(self)), np.diff(first)), first


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow array in slices of bounded size; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield Slice(i, everything[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j


def words(part: Slice, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the text of each word, and where each text's words begin."""
    starts, ends = part.spans(~SEPARATOR[part.data])
    owner, first = part.owners(starts)
    return part.hashes(starts, ends, LOWER[part.data] if lower else None), owner, first
