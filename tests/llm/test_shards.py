"""Test how corpus shards are distributed across files and buckets."""

import pytest
from pyspark.sql import functions as F

from fieldlake.llm.shards import FILES_PER_TASK, store_shards
from tests.support import collect_values

TASKS, BUCKETS, SHARDS = 16, 8, 320


@pytest.fixture(scope="module")
def shards(spark):
    docs = spark.range(SHARDS, numPartitions=TASKS).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("fieldlake.llm.shards.task_count", lambda df: BUCKETS)
        return store_shards(docs, 1, lambda batch: batch.to_pylist()[0], "doc_id long")


def test_shard_ids_are_unique_and_increase_in_input_order(shards):
    shard_ids, doc_ids = zip(*sorted(collect_values(shards, "shard", "doc_id")))
    assert len(set(shard_ids)) == SHARDS
    assert list(doc_ids) == list(range(SHARDS))


def test_files_per_task_are_capped_regardless_of_shard_count(shards):
    assert len(shards.inputFiles()) == TASKS * FILES_PER_TASK


def test_shards_are_evenly_distributed_across_buckets(shards):
    partition_sizes = collect_values(
        shards.groupBy("shard").count().groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes) <= SHARDS / BUCKETS
