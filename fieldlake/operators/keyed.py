"""Deduplication and joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    # Spark sorts to aggregate whole rows. A leading hash lets it compare numbers instead of URLs.
    grouped = df.groupBy(F.xxhash64(*keys), *keys)
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Nulls sort first.

    Uses an aggregate instead of a window: partial aggregation runs before the shuffle, so even a
    heavily skewed key shuffles only one row per task.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``; see :func:`keep_last`."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which adaptive execution can always split a skewed key.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was
    just grouped by the join keys reuses that partitioning, which silently disables the split. Also
    joining on a hash of the keys forces a shuffle on both sides and sorts long string keys by a
    number. A side that turns out to be small is still broadcast. Key comparison is null-safe.
    """
    right_keys = [f"_other_{key}" for key in keys]
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    key_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in zip(keys, right_keys)
    ]
    cast_keys = [
        F.col(right_key).cast(left.schema[key].dataType)
        for key, right_key in zip(keys, right_keys)
    ]
    return left.join(
        right, [F.xxhash64(*keys) == F.xxhash64(*cast_keys), *key_conditions], how
    ).drop(*right_keys)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits in ``max_bytes``; otherwise its joins shuffle.

    Spark overestimates the size of a small DataFrame derived from a huge table. By the time adaptive
    execution has the actual size, it has already shuffled the other side of the join.
    """
    (size_bytes,) = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return F.broadcast(df) if size_bytes <= max_bytes else df
