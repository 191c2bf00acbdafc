"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed and a row's key. Unlike ``rand``, it is therefore stable across
task retries and independent of row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53


def seeded_md5(seed: str, *key_cols: Column | str) -> Column:
    """Return a random sort key that other tools can reproduce: the hex MD5 of "seed:key:..."."""
    return md5(concat_ws(":", lit(seed), *key_cols))


def uniform(seed: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def seeded_randint(upper_bound: int, seed: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom integer in [0, upper_bound)."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(upper_bound))
