"""Row numbers, running totals and exact medians for groups too large for one task.

A window sorts each group in a single task. These operators instead range-partition the rows evenly
and scan each partition independently, exchanging only one summary row per partition. Rows with
equal keys and sort values land in the same partition, so the sort order should be (nearly) unique.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize

Order = Sequence[Column | str]


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate the preceding rows of each row's group.

    Adds ``_in_slice`` for the current partition and ``_before_slice`` for earlier partitions.
    """
    # Range bounds are sampled, so materialize the partitions before reading them twice.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = (
        materialized.groupBy("_slice", *keys)
        .agg(agg_func(value).alias("_total"))
        .withColumn(
            "_before_slice",
            agg_func(F.col("_total")).over(
                preceding_window.partitionBy(*keys).orderBy("_slice")
            ),
        )
        .where(F.col("_before_slice").isNotNull())
        .drop("_total")
    )
    local_aggregate = agg_func(value).over(
        preceding_window.partitionBy("_slice", *keys).orderBy(*order_by)
    )
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    return skew_join(
        materialized.withColumn("_in_slice", local_aggregate),
        F.broadcast(prefix_totals),
        ["_slice", *keys],
        "left",
    ).drop("_slice")


def sum_before(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    running_total = F.zeroifnull("_in_slice") + F.zeroifnull("_before_slice")
    partials = _aggregate_preceding_rows(df, keys, order_by, value, F.sum)
    return partials.withColumn(output_col, running_total).drop(
        "_in_slice", "_before_slice"
    )


def max_before(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for the first row."""
    running_max = F.greatest("_in_slice", "_before_slice")
    partials = _aggregate_preceding_rows(df, keys, order_by, value, F.max)
    return partials.withColumn(output_col, running_max).drop(
        "_in_slice", "_before_slice"
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    return sum_before(df, keys, order_by, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a group's values in one task's memory.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = sum_before(value_counts, keys, [value_col], F.col("count"), "_before")
    group_sizes = ranked.groupBy(*keys).agg(F.sum("count").alias("_size"))
    is_middle_value = F.expr("_size BETWEEN 2 * _before AND 2 * (_before + count)")
    middle_values = skew_join(ranked, group_sizes, keys).where(is_middle_value)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
