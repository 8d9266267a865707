"""Key hashing for reproducible, partition-independent sampling and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: str, key: Column | str) -> Column:
    """Map a key to u in [0, 1): the first 8 hex digits of md5(seed + ':' + key) over 2^32.

    The key is hashed as its text form (decimal digits for integers). Because u depends only on
    the seed and the key, a row's sample or split membership does not change with partitioning,
    retries or the order of the input, unlike ``DataFrame.sample`` and ``randomSplit``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
