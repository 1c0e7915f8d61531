"""Words of whole batches of texts as 64-bit hashes, computed with array operations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C13
#: Bytes hashed at a time, which bounds the memory for long texts.
_BLOCK = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts, with the end as last entry; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_places(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end; ``gap`` tells for every byte whether it separates words."""
    inside = ~gap[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.append(True, ~inside[:-1])[:len(data)]))
    ends = np.flatnonzero(inside & (border[1:] | np.append(~inside[1:], True)[:len(data)])) + 1
    return starts, ends


def hash_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` for ascending places that don't overlap; A-Z count as a-z."""
    hashes, k = np.zeros(len(starts), np.uint64), 0
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    while k < len(starts):
        first = starts[k]
        stop = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if stop == k:  # longer than a block
            for at in range(first, ends[k], _BLOCK):
                part = data[at:min(at + _BLOCK, ends[k])]
                hashes[k:k + 1] = mix(hashes[k:k + 1]) + (_BYTE_VALUES[part] * up[:len(part)]).sum(dtype=np.uint64)
            k += 1
            continue
        part = data[first:ends[stop - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        at = starts[k:stop] - first
        hashes[k:stop] = (sums[ends[k:stop] - first] - sums[at]) * down[at]
        k = stop
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and how many words each text has.

    Words are what ASCII white space separates; A-Z are lower-cased.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_places(data, offsets)
    return hash_places(data, starts, ends), np.diff(np.searchsorted(starts, offsets))
