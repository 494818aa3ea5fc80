"""Filters, lookups, insert-if-absent and contract enforcement."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import _col, is_blank_or_nan, strip_text


def filter_required(df: DataFrame, cols: Sequence[str], rule: str = "strict") -> DataFrame:
    """Drop rows missing a required value.

    ``strict``: NULL, blank after stripping, or ``nan`` in any case.
    ``empty``: NULL or exactly ``''``. ``null``: NULL only.
    """
    cond = F.lit(True)
    for c in cols:
        if rule == "strict":
            cond = cond & ~is_blank_or_nan(c)
        elif rule == "empty":
            cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
        elif rule == "null":
            cond = cond & F.col(c).isNotNull()
        else:
            raise ValueError(f"unknown rule {rule!r}")
    return df.filter(cond)


def filter_date_range(df: DataFrame, c: str | Column, start=None, end=None) -> DataFrame:
    """Inclusive calendar range; a NULL bound means no bound on that side."""
    d = _col(c)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return df.filter(cond)


def lookup_surrogate(df: DataFrame, dim: DataFrame, business_key: str, surrogate: str,
                     on: str | None = None) -> DataFrame:
    """Add the dimension's surrogate key for ``df[on]``; a miss gives NULL, the row stays.

    Only the two key columns of the dimension take part in the join, so the
    planner (or AQE at run time) can broadcast it when it is small and fall
    back to a shuffle join when it is not.
    """
    on = on or business_key
    keys = dim.select(F.col(business_key).alias("_lk_id"), F.col(surrogate))
    return df.join(keys, df[on] == keys["_lk_id"], "left").drop("_lk_id")


def insert_if_absent(new: DataFrame, existing: DataFrame | None, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet: the stored row always wins.

    Of several new rows with one key, one is inserted. A NULL key is a key like
    others, so a replay doesn't insert it again.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    new = new.dropDuplicates(keys)
    if existing is None:
        return new
    stored = existing.select(*[F.col(k).alias(f"_stored_{i}") for i, k in enumerate(keys)]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_stored_{i}")) for i, k in enumerate(keys)]
    return new.join(stored, same, "left_anti")


@dataclass
class Contract:
    """Rules of an operational table: types, text lengths, primary and foreign keys."""

    name: str
    types: dict[str, str]
    lengths: dict[str, int] = field(default_factory=dict)
    primary_key: Sequence[str] = ()
    foreign_keys: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)
    order: str | None = None


def enforce_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (accepted, rejected); rejected rows carry a ``reject_reason``.

    A value that does not fit its declared type or length, a NULL or repeated
    primary key (the first row by ``contract.order`` is kept) and a foreign
    key with no parent are reasons to reject. Every input row lands in
    exactly one of the two outputs.
    """
    reasons = []
    for c, t in contract.types.items():
        reasons.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
                              F.lit(f"type:{c}")))
    for c, n in contract.lengths.items():
        reasons.append(F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")))
    for c in contract.primary_key:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"null_key:{c}")))
    checked = df
    for c, (parent, parent_key) in contract.foreign_keys.items():
        flag = f"_fk_{c}"
        keys = parent.select(F.col(parent_key).alias(flag)).distinct().withColumn(f"{flag}_hit", F.lit(True))
        checked = checked.join(keys, checked[c] == keys[flag], "left").drop(flag)
        reasons.append(F.when(F.col(c).isNotNull() & F.col(f"{flag}_hit").isNull(), F.lit(f"missing_parent:{c}")))
    if contract.primary_key and contract.order:
        pk = list(contract.primary_key)
        firsts = df.groupBy(*pk).agg(F.min(contract.order).alias("_pk_first"))
        checked = checked.join(firsts, pk, "left")
        reasons.append(F.when(F.col(contract.order) != F.col("_pk_first"), F.lit("duplicate_key")))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    tagged = checked.withColumn("reject_reason", reason)
    accepted = tagged.filter(F.col("reject_reason").isNull()).select(*df.columns)
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select(*df.columns, "reject_reason")
    return accepted, rejected


def strip_and_null(df: DataFrame, cols: Sequence[str], tokens=("nan", "None")) -> DataFrame:
    """Strip text columns and turn placeholder texts into NULL."""
    out = df
    for c in cols:
        s = strip_text(c)
        out = out.withColumn(c, F.when(~s.isin(*tokens), s))
    return out
