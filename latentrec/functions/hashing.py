"""Deterministic, hash-based random values.

Each value is the first 32 bits of the MD5 of ``seed:tag:key...`` scaled to [0, 1). It depends only
on that input, so it is stable across runs, partitionings and task retries.
"""

from hashlib import md5

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from latentrec.schema import Side

DEFAULT_SEED = 42


def seeded_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{tag}"), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)


def seeded_vector(side: Side, rank: int, seed: int) -> Column:
    """Return the initial factor vector for the id in ``side``'s id column."""
    return F.array(
        *(seeded_uniform(seed, side.name, side.id, F.lit(k)) for k in range(rank))
    )


def seeded_matrix(ids: np.ndarray, side: Side, rank: int, seed: int) -> np.ndarray:
    """Compute :func:`seeded_vector` for ``ids`` inside a task, to avoid shuffling the vectors."""
    prefixes = (f"{seed}:{side.name}:{key}:".encode() for key in ids.tolist())
    suffixes = [b"%d" % k for k in range(rank)]
    digests = (
        md5(prefix + suffix).digest() for prefix in prefixes for suffix in suffixes
    )
    leading_bits = np.fromiter(digests, "S4", len(ids) * rank).view(">u4")
    return leading_bits.reshape(-1, rank) / float(1 << 32)
