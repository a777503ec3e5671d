"""Slices of hashes, for numbering the rows of large groups in parallel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICES = 4096


def hash_slice(h: Column, slices: int = SLICES) -> Column:
    """The slice, 0 to slices - 1, of a 64-bit hash; it rises with the hash."""
    return F.shiftright(h, 64 - slices.bit_length() + 1) + slices // 2
