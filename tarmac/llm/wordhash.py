"""Vectorised words, lines and their 64-bit hashes over Arrow text columns.

Texts are handled as UTF-8 bytes, a few megabytes at a time, so that a batch costs a
bounded amount of memory (a single longer text is one slice of its own). Words are maximal
runs of bytes other than the ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte to byte, A-Z to a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_series(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        series = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        series[0] = 1
        known = np.multiply.accumulate(series)
        if len(known) <= SLICE_BYTES + 1:
            _powers[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit of the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields the first row's position, the bytes of the rows back to back, and the
    offsets of the rows in them (one more than rows). NULL counts as empty.
    """
    texts = pc.fill_null(texts, "")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offset_buffer, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    octets = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, octets[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Spans:
    """Runs of bytes within one slice: their bounds, hashes, and the first run of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # row r owns runs bounds[r] .. bounds[r + 1]


def find_spans(octets: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes for which ``inside`` holds, never crossing a row's bounds."""
    n = len(octets)
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[octets] * _power_series(_BASE, n)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_series(_INVERSE, n)[starts])
    return Spans(starts, ends, hashes, np.searchsorted(starts, offsets))


def find_words(octets: np.ndarray, offsets: np.ndarray) -> Spans:
    return find_spans(octets, offsets, ~SPACE[octets])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its position and the sorted distinct hashes of its ``width``-word shingles.

    A-Z is folded to a-z. A text with fewer words has its whole sequence as the only
    shingle; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, octets, offsets in text_slices(texts):
        words = find_words(FOLD[octets], offsets)
        n = len(words.hashes)
        rolled = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
        for j in range(width):
            rolled += words.hashes[j:j + len(rolled)] * factors[j]
        rolled = mix(rolled)
        for row in range(len(offsets) - 1):
            a, b = words.bounds[row], words.bounds[row + 1]
            if b - a >= width:
                yield first + row, np.unique(rolled[a:b - width + 1])
            elif b > a:
                short = (words.hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + row, mix(np.array([short], dtype=np.uint64))
            else:
                yield first + row, np.zeros(0, dtype=np.uint64)
