"""Deterministic fixed-size sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5

from shelfledger.operators.keyed import top_n_per_key


def sample_per_group(
    df: DataFrame,
    id_column: str,
    group_key: Sequence[str],
    sample_size: int,
    seed: int | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows per group, or all if fewer, with a 1-based ``rank``. IDs must be unique per group.

    Selects the rows with the smallest MD5 hash of ``id:group_key...:seed``. The sample is therefore independent of row
    order and partitioning, is stable across task retries, and is drawn independently for each group.
    """
    hash_inputs = [col(name).cast("string") for name in (id_column, *group_key)]
    sample_hash = md5(concat_ws(":", *hash_inputs, lit(seed).cast("string")))
    return top_n_per_key(df, group_key, [sample_hash, id_column], sample_size)
