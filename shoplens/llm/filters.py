"""Bit filters over 64-bit names: they spare traffic and decide nothing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 24, 1 << 29


def filter_bits(n: int) -> int:
    """Size of a filter for up to about n / 8 names: a power of two, 2 to 64 MB."""
    return min(max(LEAST_BITS, 1 << n.bit_length()), MOST_BITS)


def name_filter(names: DataFrame, size: int = LEAST_BITS) -> np.ndarray:
    """`size` bits (a power of two), set for all values of `name` and, by chance, for some others."""
    slot, bit = F.expr(f"shiftright(name & {size - 1}L, 6)"), F.expr("shiftleft(1L, int(name & 63L))")
    slots = names.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size >> 6, np.uint64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return bits


def filter_of(names: np.ndarray, size: int = LEAST_BITS) -> np.ndarray:
    """The same filter of names that are at hand."""
    bits = np.zeros(size >> 6, np.uint64)
    np.bitwise_or.at(bits, ((names >> np.uint64(6)) & np.uint64(len(bits) - 1)).astype(np.int64), np.uint64(1) << (names & np.uint64(63)))
    return bits


def passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether names may be among those that the filter was made of."""
    return (bits[(names >> np.uint64(6)) & np.uint64(len(bits) - 1)] >> (names & np.uint64(63)) & np.uint64(1)).astype(bool)
