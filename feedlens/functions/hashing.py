"""Deterministic hash bucketing of users that other systems can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts with seed 42 and uses each argument's hash to seed the next. This value
# hashes to 0 under seed 42, so the next argument is hashed with the standard seed 0.
ZERO_SEED_PREFIX = -365884300664092260


def hash_bucket(id_col: str, num_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of an id's little-endian bytes, modulo ``num_buckets``.

    A ``bigint`` id is hashed as eight bytes. Cast it to ``int`` to match a system with 4-byte ids.
    """
    signed_hash = F.xxhash64(F.lit(ZERO_SEED_PREFIX), id_col)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")
