"""Deterministic pseudo-random values derived by hashing a row's key.

``rand`` and ``randomSplit`` depend on partitioning, so a table rewrite or a task retry can move
a row from the training set to the test set. Hash-based values are stable in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def uniform_draw(salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(2**53)


def portable_bucket(salt: str, key: Column) -> Column:
    """Return a hash bucket from 0 to 9999 that any system with MD5 can reproduce.

    The bucket is the first eight hex digits of ``md5(salt + key)``, modulo 10000.
    """
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast(
        "int"
    )
