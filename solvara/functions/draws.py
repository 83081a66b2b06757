"""Deterministic pseudo-random values derived from a hash of each row's key.

Unlike ``rand`` and ``randomSplit``, they do not depend on row order or partitioning, so a row gets the same
value across task retries and reruns, even after more rows are added to the table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def key_hash(salt: str, *key_cols: str, seed: int = SEED) -> Column:
    """Return a 64-bit hash of integer key columns. Different salts give independent hashes."""
    return F.xxhash64(
        F.lit(f"{salt}:{seed}"), *(F.col(key).cast("bigint") for key in key_cols)
    )


def uniform(salt: str, *key_cols: str, seed: int = SEED) -> Column:
    """Return a double sampled uniformly from [0, 1)."""
    return F.shiftrightunsigned(key_hash(salt, *key_cols, seed=seed), 11) / float(2**53)


def choice(
    n_options: Column | int, salt: str, *key_cols: str, seed: int = SEED
) -> Column:
    """Return an integer sampled uniformly from 0 to ``n_options - 1``."""
    return F.pmod(key_hash(salt, *key_cols, seed=seed), F.lit(n_options)).cast("int")
