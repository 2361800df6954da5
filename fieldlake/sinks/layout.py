"""Partitioning and compression of output files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from fieldlake.operators.columns import column
from fieldlake.session import task_count

COMPRESSION = "zstd"


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if any partition has over twice the mean rows per core."""
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(task_count(df))
        if total_rows and max_rows > 2 * total_rows / cores
        else df
    )


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition for a partitioned write: one file per small partition, several per large one.

    Hash partitioning would send a hot key to a single task. Range partitioning on the partition
    columns plus a row hash balances rows across tasks, each covering as few keys as possible.
    """
    atomic_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return df.repartitionByRange(
        task_count(df), *partition_cols, F.xxhash64(*atomic_cols)
    )
