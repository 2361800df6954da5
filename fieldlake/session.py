"""Spark session configuration and the shared directory for the jobs' intermediate data."""

import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldlake.storage import Location

SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys in a document keep the last value, as in most JSON parsers.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM's own case mapping gives the same results without loading ICU in every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so a long-running stream does not fill the directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning time: skip per-column call site capture and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Parallelism settings whose defaults suit a cluster. In local mode they only add tasks and files.
_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

_PARTITION_SIZE_SETTINGS = {
    # A megabyte of compressed JSON takes seconds to process, so use every core for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # With few partitions, a key with a third of the rows stays below the default skew factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A single batch of 10,000 rows of long strings could exhaust a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Streaming state may exceed the executor heap, and a micro-batch should checkpoint only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A write commits all task output found under this attempt ID, which Hadoop defaults to 0. A unique
# ID keeps an application from appending uncommitted output left by a killed one.
_WRITE_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "fieldlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    options = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName(app_name).config(map=options)
    if master:
        builder = builder.master(master)
    spark = configure(builder.getOrCreate())
    if _is_local(spark):
        Location(spark, "file:///").skip_checksum_files()
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the jobs rely on to an existing session.

    Partition sizing and state store settings are defaults and do not override existing values.
    """
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = (
        _PARTITION_SIZE_SETTINGS
        | _STATE_STORE_SETTINGS
        | {_WRITE_ATTEMPT_KEY: secrets.randbits(31)}
    )
    if _is_local(spark):
        defaults |= dict.fromkeys(
            _PARALLELISM_KEYS, spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_count(rows: DataFrame) -> int:
    """Return a task count that saturates the cluster, for work that is expensive for its size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="fieldlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database whose managed tables are stored under the shared directory."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=scratch_folder(spark, prefix),
    )
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so readers can scan only the rows they need."""
    staging_dir = scratch_folder(rows.sparkSession, "staged")
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def materialize_with_counts(
    rows: DataFrame, keep: Column | None = None, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the rows matching each condition in the same pass.

    The optional ``keep`` predicate filters the stored rows; counts are taken before filtering.
    """
    metrics = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    observation = Observation()
    observed_df = rows.observe(observation, *metrics)
    materialized_df = materialize(
        observed_df if keep is None else observed_df.where(keep)
    )
    return materialized_df, observation.get


def run_on_executors(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run each action in its own executor task. Actions must be idempotent."""

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for action_idx in batch["id"].to_pylist():
                actions[action_idx]()
            yield batch

    tasks_df = spark.range(len(actions), numPartitions=len(actions))
    tasks_df.mapInArrow(run_partition, tasks_df.schema).write.format("noop").mode(
        "append"
    ).save()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
