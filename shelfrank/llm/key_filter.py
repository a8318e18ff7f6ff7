"""A set of 64-bit keys as one bit field of fixed size, for tasks to ask before they send a row.

The field never denies a key that is in the set.  It may affirm others, the
more the fuller it is, so it only saves work: whoever uses it must get the
same result from rows that pass by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """The bit field of a column of long keys: 16 MB, whatever the number of keys."""
    place = key.bitwiseAND(F.lit(BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    fields = keys.groupBy(F.shiftright(place, 6).alias("field")).agg(F.bit_or(bit).alias("bits")).toArrow()
    field = np.zeros(BITS // 64, np.int64)
    field[fields["field"].to_numpy()] = fields["bits"].to_numpy()
    return field.view(np.uint64)


def may_contain(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key (unsigned) whether it may be in the set."""
    place = keys & np.uint64(BITS - 1)
    return (field[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
