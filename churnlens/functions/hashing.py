"""Repeatable random draws computed from a hash of the row key.

A draw ``u(salt)`` is the first 8 hex digits of ``md5('<seed>|<salt>|<key>')``
read as an unsigned integer and divided by 2^32.  It depends only on the
seed, the salt and the key, so a sample, a split or an injected defect is the
same whatever the partitioning, the executor count or a task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(salt: str, key, seed: int = SEED) -> Column:
    """Uniform draw in [0, 1) for ``key`` under ``salt``."""
    text = F.concat(F.lit(f"{seed}|{salt}|"), _col(key).cast("string"))
    hexed = F.substring(F.md5(text), 1, 8)
    return (F.conv(hexed, 16, 10).cast("double") / F.lit(TWO_POW_32))


def uniform_sql(salt: str, key_sql: str, seed: int = SEED) -> str:
    """The same draw as DuckDB SQL text, for oracle queries."""
    return (f"(('0x' || substr(md5('{seed}|{salt}|' || CAST({key_sql} AS VARCHAR)), 1, 8))"
            f"::BIGINT / 4294967296.0)")
