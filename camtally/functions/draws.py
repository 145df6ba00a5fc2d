"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt and the row's key columns. Unlike `rand`, it is stable
across retries and does not depend on input order or partitioning. Different salts give
independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, greatest, lit, pmod, size, xxhash64

DEFAULT_SEED = 42

_RESOLUTION = 2**53


def random_long(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def random_int_below(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to `bound - 1`."""
    return pmod(random_long(seed, salt, *key_cols), lit(bound))


def random_bernoulli(
    probability: Column | float, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a boolean column that is true with the given probability."""
    threshold = (lit(probability) * _RESOLUTION).cast("long")
    return random_int_below(_RESOLUTION, seed, salt, *key_cols) < threshold


def random_choice(
    choices: Column, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly sampled element of the array `choices`, or null if it is empty."""
    index = random_int_below(greatest(size(choices), lit(1)), seed, salt, *key_cols)
    return get(choices, index.cast("int"))
