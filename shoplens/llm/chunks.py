"""Encode texts by their distinct chunks: each chunk is segmented once and its ids are joined by position."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_CHUNKS = 400_000
MOST_IDS = 8_000_000


def split_at_spaces(texts: pa.Array, uneven: str, cut: Callable[[str], list[str]]) -> pa.ListArray:
    """Texts cut at every space; those that match the pattern `uneven` are cut by `cut` instead."""
    odd = pc.match_substring_regex(texts, uneven)
    even = pc.split_pattern(texts.filter(pc.invert(odd)), " ").cast(pa.list_(pa.string()))
    if len(even) == len(texts):
        return even
    other = pa.array([cut(text) for text in texts.filter(odd).to_pylist()], pa.list_(pa.string()))
    return pa.concat_arrays([even, other]).take(pa.array(np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))))


class ChunkTable:
    """Ids of the distinct chunks met so far. The table starts anew when it is full, so memory stays bounded."""

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]]):
        """`encode` gives distinct chunks in an order of its own, their ids in a row, and the number of ids of each."""
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def find(self, chunks: list[str]) -> np.ndarray:
        """Places of chunks in the table, which learns those that it lacks. They hold until the next call."""
        if len(self.at) > MOST_CHUNKS or len(self.ids) > MOST_IDS:
            self._clear()
        if new := [chunk for chunk in dict.fromkeys(chunks) if chunk not in self.at]:
            new, ids, sizes = self.encode(new)
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.at.__getitem__, chunks), np.int64, len(chunks))

    def join(self, places: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and where each text's start; `firsts` says which chunk each text starts with (both one more at the end)."""
        starts = self.bounds[places]
        ends = np.concatenate([[0], np.cumsum(self.bounds[places + 1] - starts)])
        ids = self.ids[np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        return ids, ends[firsts]


def packed_ids(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column of little-endian unsigned 32-bit ids, one run for each pair of neighbouring starts."""
    buffers = [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
