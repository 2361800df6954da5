"""Exact deduplication that compares the full bytes of each text using Patricia tries.

Each scan task first pre-aggregates its rows in a trie, so even a text that makes up a third of the
corpus is emitted once per task. The terminal nodes are repartitioned by length and content hash and
merged in a second trie, which picks each text's canonical id. A trie that exceeds its memory limit
spills whole subtrees. Scan tasks spill into the shuffle; later stages spill to the shared
directory, and that data is repartitioned again with a task count based on its size.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fieldlake.llm.corpus import keep_canonical_rows, select_texts, row_as_struct
from fieldlake.llm.patricia import DedupTrie
from fieldlake.llm.words import release_memory
from fieldlake.session import materialize, task_count

# A finalized terminal has a digest instead of its text.
_TERMINAL_SCHEMA = (
    "text binary, keep_id long, group_size long, owner_rows long, digest string"
)
_TERMINAL_TYPES = {
    "text": pa.binary(),
    "keep_id": pa.int64(),
    "group_size": pa.int64(),
    "owner_rows": pa.int64(),
    "digest": pa.string(),
}
_BATCH_BYTES = 4 << 20
_TERMINAL_BYTES = 600


@dataclass(frozen=True)
class ExactDedupConfig:
    """Options for comparing texts and choosing which duplicate to keep.

    ``fold_case`` lowercases ASCII letters only. ``trie_bytes`` limits memory per task and does not
    affect the result.
    """

    fold_case: bool = False
    keep_largest_id: bool = False
    trie_bytes: int = 96 << 20


def _batch_terminals(terminals: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*rows))), schema=pa.schema(_TERMINAL_TYPES)
        )

    rows, buffered_bytes = [], 0
    for terminal in terminals:
        rows.append(terminal)
        buffered_bytes += len(terminal[0] or b"") + _TERMINAL_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield to_record_batch(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def _aggregate_with_trie(
    equality: ExactDedupConfig, settle: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's rows by text.

    ``settle`` finalizes the groups and requires all rows of a text to be in the same partition.
    """

    def iter_terminals() -> Iterator[tuple]:
        trie = DedupTrie(max if equality.keep_largest_id else min)
        for batch in batches:
            for text, *group_state in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                trie.insert(text.lower() if equality.fold_case else text, *group_state)
                for key, node in trie.spill(equality.trie_bytes):
                    yield key, node.owner, node.rows, node.owner_rows, None
        for key, node in trie.terminals():
            if not (settle and trie.is_whole(key)):
                yield key, node.owner, node.rows, node.owner_rows, None
            elif node.rows > 1:
                yield None, node.owner, node.rows, node.owner_rows, hashlib.sha256(
                    key
                ).hexdigest()

    release_memory()
    yield from _batch_terminals(iter_terminals())
    release_memory()


def _find_duplicate_texts(docs: DataFrame, equality: ExactDedupConfig) -> DataFrame:
    """Return the finalized terminal of every text that occurs in more than one row."""
    rows = select_texts(docs).selectExpr(
        "CAST(text AS binary)", "doc_id", "1L AS group_size", "1L AS owner_rows"
    )
    pending = rows.mapInArrow(
        partial(_aggregate_with_trie, equality, False), _TERMINAL_SCHEMA
    )
    finalized, n_partitions = [], task_count(docs)
    for seed in itertools.count():
        partition_keys = F.length("text"), F.xxhash64(F.lit(seed), "text")
        partitioned = pending.drop("digest").repartition(n_partitions, *partition_keys)
        spill_metrics = Observation()
        terminals = materialize(
            partitioned.mapInArrow(
                partial(_aggregate_with_trie, equality, True), _TERMINAL_SCHEMA
            ).observe(
                spill_metrics,
                F.count("text").alias("texts"),
                F.sum(F.length("text") + _TERMINAL_BYTES).alias("bytes"),
            )
        )
        finalized.append(terminals.where("text IS NULL").drop("text"))
        if not spill_metrics.get["texts"]:
            return reduce(DataFrame.union, finalized)
        pending = terminals.where("text IS NOT NULL")
        n_partitions = 2 * min(
            spill_metrics.get["texts"],
            spill_metrics.get["bytes"] // equality.trie_bytes + 1,
        )


def _text_digest(equality: ExactDedupConfig) -> Column:
    """Return the text's SHA-256 digest, the join key between a row and its duplicate group."""
    if not equality.fold_case:
        return F.sha2("text", 256)

    # Spark's ``lower`` also lowercases non-ASCII letters; ``translate`` is 10x slower than this UDF.
    @F.arrow_udf("string")
    def folded_digest(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).hexdigest() for text in lowercased], pa.string()
        )

    return folded_digest("text")


def find_exact_duplicates(
    docs: DataFrame, equality: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Null text is treated as empty, and texts of any length are compared in full. A null id is
    canonical only if its group has no other id. Repeated rows all count toward ``group_size`` and
    get the same result, so every copy of the canonical row is marked ``kept``. Empty input returns
    no rows.
    """
    rows = select_texts(docs).select("doc_id", _text_digest(equality).alias("digest"))
    joined = rows.join(_find_duplicate_texts(docs, equality), "digest", "left")
    keep_id = F.expr("if(group_size IS NULL, doc_id, keep_id)")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, equality: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Keep exactly one row per text: the canonical row from :func:`find_exact_duplicates`."""
    duplicate_groups = _find_duplicate_texts(docs, equality).selectExpr(
        "digest", "true AS stays", "keep_id", "owner_rows > 1 AS tied"
    )
    rows = select_texts(docs, row_as_struct()).select(
        "doc_id", _text_digest(equality).alias("digest"), "row"
    )
    return keep_canonical_rows(rows, duplicate_groups)
