"""Positions on a Hilbert curve through a grid of several dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the curve of each row of ``cells`` (integers under 2**bits).

    Consecutive indexes are neighbouring cells. ``bits`` times the number of
    dimensions may be 63 at most.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # Undo the rotations and reflections that the curve makes at each level.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(dims):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    # Gray code across the dimensions.
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        flips ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flips
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def hilbert_key(cells: Sequence[Column], bits: int) -> Column:
    """The curve index of integer columns, each from 0 to under 2**bits."""
    @F.pandas_udf("long")
    def key(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack([c.to_numpy() for c in columns]), bits))

    return key(*[c.cast("long") for c in cells])
