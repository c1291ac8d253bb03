"""Whole texts as flat UTF-8 byte arrays: word spans and span hashes for many documents at once.

Tasks receive texts as Arrow batches. Working on the joined bytes of a few megabytes of
documents keeps the per-document cost to a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_BLOCK_BYTES = 1 << 20  # a task holds some 60 bytes for each of them
_SEED = 20240611
_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)  # odd, so that it has an inverse modulo 2^64
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def text_blocks(texts: pa.Array, most_bytes: int = _BLOCK_BYTES) -> Iterator[tuple]:
    """Yield (first, last, data, offsets): documents first..last-1 as bytes; a null text is empty.

    A block holds at most `most_bytes`, or one longer document.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, ends, values = texts.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts), first + (1 << 20))
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (one-to-one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << size.bit_length()
        for name, step in (("_powers", _STEP), ("_inverses", _STEP_INVERSE)):
            values = np.full(size, step, dtype=np.uint64)
            values[0] = 1
            globals()[name] = np.multiply.accumulate(values)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which hash_spans takes the hash of any span of `values`, one number per byte."""
    _grow(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of `values` (one 64-bit number per byte); empty spans agree."""
    return hash_spans(running_sums(values), starts, ends)


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span, from running_sums."""
    hashes = (sums[ends] - sums[starts]) * _inverses[starts]
    return mix(hashes + (ends - starts).astype(np.uint64) * _STEP)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word, a run of bytes not marked in `between`."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    stops[edges[1:]] |= (edges[1:] > 0) & inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash (A-Z taken as a-z) and document number of every word."""
    starts, ends, document = word_spans(data, offsets)
    return span_hashes(LOWERED_VALUES[data], starts, ends), document


def group_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index of each distinct value, and each value's position among them."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), dtype=bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    group = np.empty(len(values), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all runs start, start + 1, ... of the given sizes, one run after another."""
    after = np.cumsum(sizes)
    return np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)


def squeeze(data: np.ndarray) -> bytes:
    """An array's bytes, compressed: texts that wait in a shuffle take a third of their size."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(data).data.cast("B") if len(data) else b"")


def unsqueeze(data: bytes, kind=np.uint8) -> np.ndarray:
    """Inverse of squeeze."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)
