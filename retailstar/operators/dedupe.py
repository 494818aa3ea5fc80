"""First-row and latest-row deduplication.

Both are aggregations (``min_by`` / ``max_by``) rather than windows: the
partial aggregate collapses each key on the map side before the shuffle, so
a key holding a third of all rows costs one row per map task, not one
overloaded reducer. ``dropDuplicates`` is not used because it keeps an
arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAYLOAD = "_payload"


def _payload(df: DataFrame, keys: Sequence[str]) -> tuple[list[str], Column]:
    others = [c for c in df.columns if c not in keys]
    return others, F.struct(*[F.col(c) for c in others])


def dedupe_first(df: DataFrame, keys: Sequence[str] | str, order: str | Column = "_row") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; NULL keys form one group.

    ``order`` should be unique per key (the staged ``_row`` is), which makes
    the choice deterministic. Column order of ``df`` is preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others, payload = _payload(df, keys)
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.min_by(payload, order_col).alias(_PAYLOAD))
    return picked.select(*keys, *[F.col(f"{_PAYLOAD}.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def dedupe_latest(df: DataFrame, keys: Sequence[str] | str, latest: str | Column,
                  tiebreak: str = "_row") -> DataFrame:
    """Keep the row with the greatest ``latest`` per key, ties by smallest ``tiebreak``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others, payload = _payload(df, keys)
    latest_col = F.col(latest) if isinstance(latest, str) else latest
    rank = F.struct(latest_col.alias("v"), (-F.col(tiebreak)).alias("t"))
    picked = df.groupBy(*keys).agg(F.max_by(payload, rank).alias(_PAYLOAD))
    return picked.select(*keys, *[F.col(f"{_PAYLOAD}.{c}").alias(c) for c in others]) \
        .select(*df.columns)
