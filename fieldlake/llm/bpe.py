"""Byte-level BPE using a global shuffle of distinct words.

1. Texts are split into pre-tokens ("words"). Each shard is dictionary-encoded: it stores its
   distinct words and a dictionary index for every position.
2. Words are hash-partitioned, so each distinct word in the corpus is encoded once, by one task.
   Even the most frequent word is shuffled once per shard, not once per occurrence. The task count
   scales with the shards' distinct word counts, so each task can cache all of its words.
3. Token ids are joined back to the shards, which reassemble their documents by position.

Words and ids are shuffled as one compressed payload (``parcel``) per shard and task. Decoding looks
up ids in the token bytes table, which every task holds because it is no larger than the vocabulary.
"""

import base64
import heapq
import math
import zlib
from array import array
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter
from fieldlake.llm.shards import (
    map_shards,
    serialize_table,
    store_shards,
    deserialize_table,
)
from fieldlake.llm.words import (
    to_list_array,
    counts_to_offsets,
    release_memory,
    find_run_starts,
)
from fieldlake.session import task_count

# The task count is chosen so that the expected distinct words per task stay within this limit.
_REMEMBERED_WORDS = 1 << 20
_SHARD_BYTES = 12 << 20
_WORDS_PER_BATCH = 1 << 17

_SHARD_SCHEMA = "documents binary, positions binary, words binary, n_words long"
_PAYLOAD_SCHEMA = "shard long, task long, parcel binary"
_ENCODED_SCHEMA = "doc_id long, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the split pattern. A token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def token_bytes(self) -> pa.RecordBatch:
        """Return the lookup table from token ``id`` to ``bytes``."""
        columns = {"id": list(self.ranks.values()), "bytes": list(self.ranks)}
        return pa.record_batch(
            columns, pa.schema({"id": pa.int32(), "bytes": pa.binary()})
        )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # For the part starting at each byte: its end (0 once merged) and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pack_byte_strings(items: Collection[bytes]) -> bytes:
    """Serialize byte strings as a compressed payload: count, lengths, then concatenated bytes."""
    lengths = array("I", [len(items), *map(len, items)]).tobytes()
    compressor = zstandard.ZstdCompressor(1).compressobj()
    header = compressor.compress(lengths) + compressor.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    return header + compressor.compress(b"".join(items)) + compressor.flush()


def _unpack_byte_strings(parcel: bytes) -> tuple[np.ndarray, bytes]:
    """Decompress a payload and return its item lengths and concatenated bytes."""
    content = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    count = int(np.frombuffer(content, np.uint32, 1)[0])
    return np.frombuffer(content, np.uint32, count, 4), content[4 * (count + 1) :]


def _items(parcel: bytes) -> list[bytes]:
    lengths, data = _unpack_byte_strings(parcel)
    return [
        data[start:end] for start, end in pairwise(counts_to_offsets(lengths).tolist())
    ]


def _pretokenize_shard(split: Splitter, documents: pa.Table) -> dict:
    """Split a shard's texts into words and dictionary-encode them."""
    chunks = list(map(split, documents["text"].chunks))
    counts = pa.chunked_array(chunk.value_lengths() for chunk in chunks)
    encoded = pa.concat_arrays(
        [chunk.flatten() for chunk in chunks]
    ).dictionary_encode()
    return {
        "documents": serialize_table(
            pa.table({"doc_id": documents["doc_id"], "words": counts})
        ),
        "positions": serialize_table(pa.table({"word": encoded.indices})),
        "words": serialize_table(pa.table({"word": encoded.dictionary})),
        "n_words": len(encoded.dictionary),
    }


def _hash_partition_words(words: pa.ChunkedArray, tasks: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.to_numpy()), np.int64, len(words)) % tasks


def _pack_words_by_task(
    tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each shard's distinct words into one payload per task."""
    release_memory()
    for batch in batches:
        for shard, serialized in zip(batch["shard"].to_pylist(), batch["words"]):
            words = deserialize_table(serialized)["word"]
            task_ids = _hash_partition_words(words, tasks)
            task_order = np.argsort(task_ids, kind="stable")
            payloads = [
                {
                    "shard": shard,
                    "task": task_ids[idx[0]],
                    "parcel": _pack_byte_strings(words.take(idx).to_numpy()),
                }
                for idx in np.split(task_order, find_run_starts(task_ids[task_order]))[
                    1:
                ]
            ]
            if payloads:
                yield pa.RecordBatch.from_pylist(payloads)


def _encode_words(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each payload of words into a payload of token ids."""
    release_memory()
    token_ranks = ranks.value

    @cache
    def encode_word(word: bytes) -> bytes:
        return array("i", merge_bytes(word, token_ranks)).tobytes()

    def encode_payload(parcel: bytes) -> bytes:
        return _pack_byte_strings(list(map(encode_word, _items(parcel))))

    for batch in batches:
        encoded = pa.array(
            map(encode_payload, batch["parcel"].to_pylist()), pa.binary()
        )
        yield batch.drop_columns("parcel").append_column("parcel", encoded)


def _reassemble_token_ids(
    shard: pa.Table, encoded_words: pa.Table, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from its encoded words, in batches of documents."""
    payloads = list(
        map(_unpack_byte_strings, encoded_words.sort_by("task")["parcel"].to_pylist())
    )
    token_counts = np.concatenate(
        [np.empty(0, np.uint32), *(lengths // 4 for lengths, _ in payloads)]
    )
    ids = np.frombuffer(b"".join(data for _, data in payloads), np.int32)
    task_order = np.argsort(
        _hash_partition_words(deserialize_table(shard["words"][0])["word"], tasks),
        kind="stable",
    )
    ids_by_word = to_list_array(counts_to_offsets(token_counts), ids).take(
        np.argsort(task_order)
    )
    documents, positions = (
        deserialize_table(shard[name][0]) for name in ("documents", "positions")
    )
    offsets = counts_to_offsets(documents["words"].to_numpy())
    for start, end in pairwise(
        [*find_run_starts(offsets[1:] // _WORDS_PER_BATCH), len(documents)]
    ):
        ids_by_position = ids_by_word.take(
            positions["word"][offsets[start] : offsets[end]].combine_chunks()
        )
        bounds = ids_by_position.offsets.to_numpy()[
            offsets[start : end + 1] - offsets[start]
        ]
        doc_ids = documents["doc_id"][start:end].combine_chunks()
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": to_list_array(bounds, ids_by_position.values)}
        )


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_bytes: int,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    pretokenize = partial(_pretokenize_shard, make_splitter(vocabulary.pattern))
    shards = store_shards(docs, shard_bytes, pretokenize, _SHARD_SCHEMA)
    (n_words,) = shards.agg(F.zeroifnull(F.sum("n_words"))).first()
    tasks = max(task_count(docs), math.ceil(n_words / _REMEMBERED_WORDS))

    def assemble_documents(shard: pa.Table, encoded_words: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(postprocess, _reassemble_token_ids(shard, encoded_words, tasks))
        )

    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    words = shards.select("shard", "words").mapInArrow(
        partial(_pack_words_by_task, tasks), _PAYLOAD_SCHEMA
    )
    partitioned = words.repartitionById(tasks, F.col("task").cast("int"))
    encoded_words = partitioned.mapInArrow(
        partial(_encode_words, ranks), _PAYLOAD_SCHEMA
    )
    return map_shards(shards, encoded_words, assemble_documents, schema)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for every row, without special tokens.

    A null or empty text has no token ids. Texts and words of any length are encoded in full, in
    O(n log n) time. Document ids are passed through, so they may be null or duplicated. Empty input
    returns no rows.
    """
    return _encode_documents(
        docs, vocabulary, shard_bytes, lambda batch: batch, _ENCODED_SCHEMA
    )


def _join_token_bytes(token_table: pa.RecordBatch, lists: pa.Array) -> pa.Array:
    token_bytes = token_table["bytes"].take(
        pc.index_in(lists.flatten(), token_table["id"])
    )
    offsets = counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        lists.is_valid(), pc.binary_join(to_list_array(offsets, token_bytes), b""), None
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes, or null if the list is null or has an unknown id."""
    token_table = vocabulary.token_bytes()

    @F.arrow_udf("binary")
    def joined_token_bytes(lists: pa.Array) -> pa.Array:
        return _join_token_bytes(token_table, lists)

    return joined_token_bytes(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Like :func:`encode`, but add ``packed`` (ids as little-endian uint32) and ``decoded``.

    Chaining :func:`encode` and :func:`decode` is equivalent but needs two Python workers per task.
    """
    token_table = vocabulary.token_bytes()

    def add_packed_and_decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [ids.values.to_numpy().astype("<u4").tobytes() for ids in batch["ids"]]
        with_packed = batch.append_column("packed", pa.array(packed, pa.binary()))
        return with_packed.append_column(
            "decoded", _join_token_bytes(token_table, batch["ids"])
        )

    schema = f"{_ENCODED_SCHEMA}, packed binary, decoded binary"
    return _encode_documents(
        docs, vocabulary, shard_bytes, add_packed_and_decoded, schema
    )
