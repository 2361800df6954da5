"""Store the corpus as evenly sized, compressed shards that lookup results can be routed to.

Some operators perform a lookup for every word in the corpus. Each shard deduplicates its lookups,
which keeps common words and passages from becoming hot keys, and maps the results back to their
positions locally. The shards are stored as a bucketed table, so joins never shuffle them.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.llm.corpus import select_texts
from fieldlake.llm.words import release_memory, split_batches
from fieldlake.operators.keyed import broadcast_if_small
from fieldlake.session import materialize, scratch_folder, stage_as_parquet, task_count

MESSAGES_PER_COPY = 25_000
FILES_PER_TASK = 4


def serialize_table(table: pa.Table) -> bytes:
    """Serialize an Arrow table to compressed Parquet bytes."""
    int_encodings = {
        f.name: "BYTE_STREAM_SPLIT" for f in table.schema if pa.types.is_integer(f.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        column_encoding={name: "DELTA_LENGTH_BYTE_ARRAY" for name in table.column_names}
        | int_encodings,
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(serialized: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pq.ParquetFile(pa.BufferReader(serialized.as_buffer())).read(
        use_threads=False
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, max(1, shard_bytes // 16)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_shard_id(shard_index: Column, n_buckets: int) -> Column:
    """Choose an id that hashes the task's shard at ``shard_index`` to its target bucket.

    Task t writes round-robin to ``FILES_PER_TASK`` buckets starting at bucket t, which keeps the
    buckets balanced. Arbitrary ids would skew the buckets and produce one file per shard. Each
    shard searches its own id range; in the rare case that no id matches, any bucket is accepted.
    """
    partition_id = F.spark_partition_id().cast("long")
    n_candidates = 8 * n_buckets
    first_id = F.shiftleft(partition_id, 40) + shard_index * n_candidates
    target_bucket = (partition_id + shard_index % FILES_PER_TASK) % n_buckets
    candidate_ids = F.sequence(first_id, first_id + n_candidates - 1)
    bucket_ids = F.transform(
        candidate_ids, lambda shard_id: F.pmod(F.hash(shard_id), n_buckets)
    )
    return first_id + F.greatest(
        F.array_position(bucket_ids, target_bucket.cast("int")) - 1, F.lit(0)
    )


def store_shards(
    docs: DataFrame,
    shard_bytes: int,
    build_row: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Store one row per ``shard``, with the columns that ``build_row`` derives from its documents.

    Documents are never split across shards, and shard ids increase in input order. The files are
    written to the shared scratch folder, and no table is left in the catalog.
    """
    spark_schema = StructType.fromDDL(f"shard long, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, documents in enumerate(
            _group_into_shards(batches, shard_bytes)
        ):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_index} | build_row(documents)], arrow_schema
            )
            release_memory()

    spark = docs.sparkSession
    table_name = f"shards_{uuid.uuid4().hex}"
    n_buckets = task_count(docs)
    indexed_shards = select_texts(docs).mapInArrow(build_shards, spark_schema)
    rows = indexed_shards.withColumn(
        "shard", _assign_shard_id(F.col("shard"), n_buckets)
    )
    options = {"parquet.enable.dictionary": False, "parquet.page.size.row.check.min": 1}
    rows.write.bucketBy(n_buckets, "shard").saveAsTable(
        table_name,
        "parquet",
        path=scratch_folder(spark, "shards"),
        compression="none",
        **options,
    )
    shards = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return shards


def map_shards(
    shards: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's row and its ``messages``, cogrouped by ``shard``."""

    def process_shard(shard: pa.Table, shard_messages: pa.Table) -> pa.Table:
        release_memory()
        return func(shard, shard_messages)

    # The messages derive from the shards, so re-alias their columns to avoid self-join ambiguity.
    grouped_messages = messages.toDF(*messages.columns).groupBy("shard")
    return (
        shards.groupBy("shard")
        .cogroup(grouped_messages)
        .applyInArrow(process_shard, schema)
    )


def map_shards_with_replication(
    shards: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    split_by: str,
) -> DataFrame:
    """Run :func:`map_shards` on skewed input, where the whole corpus may target a single shard.

    Hot shards are replicated in proportion to their message count, and their messages are
    distributed across the replicas by the hash of ``split_by``.
    """
    messages = stage_as_parquet(messages)
    n_replicas = F.ceil(F.count("*") / MESSAGES_PER_COPY).alias("copies")
    replica_counts = messages.groupBy("shard").agg(n_replicas)
    hot_shards = broadcast_if_small(materialize(replica_counts.where("copies > 1")))
    replicas = shards.join(hot_shards, "shard").withColumn(
        "copy", F.expr("explode(sequence(1L, copies))")
    )
    salt = F.pmod(F.xxhash64(split_by), "copies") + 1
    salted_messages = messages.join(hot_shards, "shard").withColumn("copy", salt)
    by_replica = replicas.groupBy("shard", "copy").cogroup(
        salted_messages.groupBy("shard", "copy")
    )
    unskewed_results = map_shards(
        shards, messages.join(hot_shards, "shard", "left_anti"), func, schema
    )
    return unskewed_results.union(by_replica.applyInArrow(func, schema))
