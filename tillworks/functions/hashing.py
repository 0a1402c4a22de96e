"""Hash aggregates for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate hash of a group's rows, including duplicates.

    It sums four 31-bit hashes of each row, so its size is fixed regardless of group size.
    The collision probability for two different groups is about 2^-124.
    """
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = [F.col(name).isNull() for name in columns]
    hashes = [
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, *null_flags), 33)
        for seed in range(4)
    ]
    return F.concat_ws("/", *map(F.sum, hashes))
