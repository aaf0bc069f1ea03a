"""Vectorised work on the UTF-8 bytes of Arrow text columns: slicing, word hashes, window hashes.

A 64-bit polynomial hash over prefix sums gives the hash of any byte range in constant
time, so words, shingles and text windows are hashed with a few numpy passes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ASIDE = "columns_set_aside"
SLICE_BYTES = 4 << 20
TILE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240701)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    return _powers(1 << max(TILE_BYTES + 4096, n).bit_length())


class RangeHash:
    """Hashes of arbitrary byte ranges of one piece of text."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.prefix[stop] - self.prefix[start]) * self.inverse[start]
        return mix(h + (stop - start).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text starts (one more at the end)."""
    binary = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    data = np.frombuffer(binary.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text, or one longer text, and at most `rows` rows."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(batch.num_rows, start + rows, max(stop, start + 1))
            yield batch.slice(start, stop - start)
            start = stop
    # The worker process lives on; what Arrow holds in reserve would add up over stages.
    pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and the first word of each text (one more at the end)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] |= inside[inner]
    last[inner - 1] |= inside[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the first word of each text (one more at the end)."""
    starts, stops, firsts = word_bounds(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + TILE_BYTES, side="right")))
        base = starts[at]
        ranges = RangeHash(LOWER[data[base : stops[to - 1]]])
        hashes[at:to] = ranges(starts[at:to] - base, stops[at:to] - base)
        at = to
    return hashes, firsts


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket that has any; the key's upper bits choose the bucket."""
    if not len(keys):
        return
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    if buckets <= 1 << 16:
        bucket = bucket.astype(np.uint16)  # short numbers sort much faster
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts):
        yield int(bucket[part[0]]), part


def keeps_other_columns(*needed: str) -> Callable:
    """Set all columns but the needed ones aside while a function works on a frame, so that none can clash with its own."""

    def wrap(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            others = [F.col(f"`{c}`") for c in df.columns if c not in needed]
            if not others:
                return work(df, *args, **kwargs)
            found = work(df.select(*needed, F.struct(*others).alias(_ASIDE)), *args, **kwargs)
            added = [c for c in found.columns if c not in (*needed, _ASIDE)]
            return found.select(*[c if c in needed else F.col(f"{_ASIDE}.`{c}`") for c in df.columns if c not in added], *added)

        return run

    return wrap


def with_fields(df: DataFrame, more: str) -> StructType:
    """The schema of a frame with more fields behind its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's vocabulary file, from the given folder or the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
