"""Repeatable sampling keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(c, seed: str = "0") -> Column:
    """Lower-case hex MD5 of ``seed:value`` in UTF-8.

    Ordering rows by it gives a pseudo-random order that is the same on every
    run and for every partitioning.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(F.concat(F.lit(f"{seed}:"), c))
