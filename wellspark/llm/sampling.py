"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, prefiltering so that only about that many are shuffled."""
    key_hash = F.xxhash64(key)
    prefiltered = df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < limit)
    return prefiltered.orderBy(key_hash).limit(limit)
