"""Hashes of all words of many texts at once, for tasks that read Arrow batches.

A word is a run of ASCII letters and digits and of anything beyond ASCII, in
lower case. The hash of a word is a difference of running sums
over bytes, so the cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: keeps the arrays of a task small, whatever the batch holds.
BLOCK = 1 << 20
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_MIX = _U(0xBF58476D1CE4E5B9)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values."""
    x = (x ^ (x >> _U(32))) * _MIX
    x ^= x >> _U(29)
    x *= _STEP
    return x ^ (x >> _U(32))


def _inverse(x: int) -> int:
    return pow(x, -1, 1 << 64)


_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_CODE = mix(np.arange(1, 257, dtype=_U))
_POWER = np.multiply.accumulate(np.r_[_U(1), np.full(BLOCK, _STEP)])
_UNDO = np.multiply.accumulate(np.r_[_U(1), np.full(BLOCK, _U(_inverse(int(_STEP))))])


def _block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.empty(len(data) + 1, dtype=_U)
    sums[0] = 0
    np.cumsum(_CODE[data] * _POWER[: len(data)], out=sums[1:])
    return start, mix((sums[end] - sums[start]) * _UNDO[start])


def hashes_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start byte and hash of every word. A word of more than ``BLOCK`` bytes is cut there."""
    view, at, found = np.frombuffer(data, dtype=np.uint8), 0, []
    while at < len(view):
        part = view[at:at + BLOCK]
        if at + BLOCK < len(view):
            gaps = np.flatnonzero(~_IN_WORD[part])
            part = part[: gaps[-1] + 1] if len(gaps) else part
        start, value = _block(part)
        found.append((start + at, value))
        at += len(part)
    if not found:
        return np.empty(0, np.int64), np.empty(0, _U)
    return np.concatenate([s for s, _ in found]), np.concatenate([v for _, v in found])


def word_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, word hashes and word bounds of some texts at a time.

    Batches have an id and a text column. The words of the k-th text of a piece
    are ``hashes[bounds[k]:bounds[k + 1]]``. Null texts have none.
    """
    for batch in batches:
        lower = pc.utf8_lower(batch.column(1)).cast(pa.large_binary() if pa.types.is_large_string(
            batch.column(1).type) else pa.binary())
        texts = [t or b"" for t in lower.to_pylist()]
        first, size = 0, 0
        for i, t in enumerate([*texts, None]):
            if t is None or (size and size + len(t) > BLOCK):
                part = texts[first:i]
                start, value = hashes_of(b"\n".join(part))
                ends = np.cumsum([len(x) + 1 for x in part]) if part else np.empty(0, np.int64)
                yield batch.column(0)[first:i], value, np.r_[0, np.searchsorted(start, ends)]
                first, size = i, 0
            size += len(t) + 1 if t is not None else 0
