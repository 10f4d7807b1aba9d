"""Vector columns as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components beyond this count as this, so that sums of squares fit 64 bits.
_MOST = 1 << 28


def usable(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite components; never NULL."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """A row floor(scale * x) for each vector; shorter ones end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    numbers = np.clip(np.floor(scale * values), -_MOST, _MOST).astype(np.int64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = numbers
    return out
