"""Per-shard and per-bucket functions for each stage of :mod:`fieldlake.llm.substrings`.

A word's position is ``(doc_id, shard, offset)``, where the offset is its word index in the shard.
The sort order of positions defines which occurrence is earlier, with null ids last.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldlake.llm.shards import serialize_table, deserialize_table
from fieldlake.llm.words import (
    RollingHash,
    WordSpans,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    tokenize_whitespace,
)

SHARD_SCHEMA = "n_words long, documents binary"
KEYS_SCHEMA = """bucket int, shard long, probes array<int>, anchors array<int>, offsets array<int>,
    doc_ids array<long>"""
HITS_SCHEMA = "shard long, probing_shard long, offset int"
EXCERPTS_SCHEMA = """shard long, source_shard long, source_id long, source_offset long, source_start long,
    lead long, blocks long, text binary"""
MATCHES_SCHEMA = """shard long, offset long, windows long, doc_id long, start long, source_id long,
    source_start long, fingerprint binary"""
CLEANED_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    repeats array<struct<start: long, end: long, source_id: long, source_start: long>>"""

_NULL_ID_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class AnchorConfig:
    """Minimum repeat length in words and the number of hash buckets for partitioning keys."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        """The largest block length for which every window contains a full aligned block."""
        return (self.window + 1) // 2

    def keys(self, words: WordSpans, starts: np.ndarray) -> np.ndarray:
        """Return a ``bucket << 32 | hash`` key for each block at ``starts``. Keys may collide."""
        hashes = RollingHash(words.hashes())(starts, starts + self.block)
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)


def _doc_id_sort_keys(doc_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()


def _rolling_window_starts(words: WordSpans, length: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - length + 1, 0))


def _to_word_array(words: WordSpans) -> pa.Array:
    byte_offsets = np.concatenate(
        [[0], np.column_stack([words.starts, words.ends]).ravel()]
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(words.units)]
    gaps_and_words = pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    )
    return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def pack_shard(documents: pa.Table) -> dict:
    """Serialize a shard's documents sorted by id, so a smaller offset means an earlier position."""
    words = tokenize_whitespace(documents["text"])
    return {
        "n_words": len(words.starts),
        "documents": serialize_table(documents.sort_by("doc_id")),
    }


def index_and_probe(config: AnchorConfig, shard: pa.Table) -> pa.Table:
    """Return, per bucket, each key's first anchor and the distinct keys of all other blocks."""
    documents = deserialize_table(shard["documents"][0])
    words = tokenize_whitespace(documents["text"])
    starts = _rolling_window_starts(words, config.block)
    keys = config.keys(words, starts)
    doc_idx = words.owners()[starts]
    aligned = np.flatnonzero((starts - words.offsets[doc_idx]) % config.block == 0)
    anchor_keys, first_idx = np.unique(keys[aligned], return_index=True)
    anchors = aligned[first_idx]
    probe_keys = np.sort(np.delete(keys, anchors))
    probe_keys = probe_keys[find_run_starts(probe_keys)]
    buckets = np.union1d(
        anchor_keys >> 32, (probe_keys >> 32)[find_run_starts(probe_keys >> 32)]
    )

    def group_by_bucket(sorted_keys: np.ndarray, values: np.ndarray) -> pa.Array:
        bounds = np.append(
            np.searchsorted(sorted_keys, buckets << 32), len(sorted_keys)
        )
        return to_list_array(bounds, values)

    return pa.table(
        {
            "bucket": buckets.astype(np.int32),
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "probes": group_by_bucket(probe_keys, probe_keys.astype(np.int32)),
            "anchors": group_by_bucket(anchor_keys, anchor_keys.astype(np.int32)),
            "offsets": group_by_bucket(anchor_keys, starts[anchors].astype(np.int32)),
            "doc_ids": group_by_bucket(
                anchor_keys, _doc_id_sort_keys(documents["doc_id"])[doc_idx[anchors]]
            ),
        }
    )


def find_hits(bucket: pa.Table) -> pa.Table:
    """Join probing shards to each key's earliest anchor. Later anchors also count as probes."""

    def flatten(name: str) -> np.ndarray:
        return pc.list_flatten(bucket[name]).to_numpy()

    def repeat_shard_ids(name: str) -> np.ndarray:
        return np.repeat(
            bucket["shard"].to_numpy(), pc.list_value_length(bucket[name]).to_numpy()
        )

    keys = flatten("anchors")
    shards = repeat_shard_ids("anchors")
    order = np.lexsort((shards, flatten("doc_ids"), keys))
    earliest = order[find_run_starts(keys[order])]
    match_idx = pc.index_in(
        np.append(flatten("probes"), np.delete(keys, earliest)),
        pa.array(keys[earliest]),
    )
    anchors = earliest[match_idx.drop_null().to_numpy()]
    probing_shards = np.append(repeat_shard_ids("probes"), np.delete(shards, earliest))[
        match_idx.is_valid()
    ]
    return pa.table(
        {
            "shard": shards[anchors],
            "probing_shard": probing_shards,
            "offset": flatten("offsets")[anchors],
        }
    )


def extract_excerpts(config: AnchorConfig, shard: pa.Table, hits: pa.Table) -> pa.Table:
    """Extract the runs of blocks each probing shard hit, with context to cover their windows."""
    documents = deserialize_table(shard["documents"][0])
    words = tokenize_whitespace(documents["text"])
    anchors = hits["offset"].to_numpy().astype(np.int64)
    probing_shards = hits["probing_shard"].to_numpy()
    order = np.lexsort((anchors, probing_shards))
    anchors = anchors[order]
    probing_shards = probing_shards[order]
    doc_idx = np.searchsorted(words.offsets, anchors, "right") - 1
    run_starts = find_run_starts(
        probing_shards, doc_idx, anchors - config.block * np.arange(len(anchors))
    )
    block_counts = np.diff(run_starts, append=len(anchors))
    doc_idx = doc_idx[run_starts]
    starts = np.maximum(anchors[run_starts] - config.block + 1, words.offsets[doc_idx])
    ends = np.minimum(
        anchors[run_starts + block_counts - 1] + config.window,
        words.offsets[doc_idx + 1],
    )
    content = words.units.tobytes()
    spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.table(
        {
            "shard": probing_shards[run_starts],
            "source_shard": pa.repeat(shard["shard"][0], len(run_starts)),
            "source_id": documents["doc_id"].take(doc_idx),
            "source_offset": starts,
            "source_start": starts - words.offsets[doc_idx],
            "lead": anchors[run_starts] - starts,
            "blocks": block_counts,
            "text": pa.array([content[start:end] for start, end in spans], pa.binary()),
        }
    )


class MatchExtender:
    """Extends anchor hits into matching windows.

    The shard's texts and the excerpts it received are dictionary-encoded as one word sequence, so
    words can be compared exactly.
    """

    def __init__(self, config: AnchorConfig, shard: pa.Table, excerpts: pa.Table):
        documents = deserialize_table(shard["documents"][0])
        sort_columns = "source_id", "source_shard", "source_offset"
        excerpts = excerpts.sort_by([(name, "ascending") for name in sort_columns])
        texts = [
            table["text"].cast(pa.large_binary()) for table in (documents, excerpts)
        ]
        self.geometry = config
        self.shard = shard["shard"][0].as_py()
        self.excerpts = excerpts
        self.words = tokenize_whitespace(
            pa.concat_arrays([column.combine_chunks() for column in texts])
        )
        self.owners = self.words.owners()
        self.own_texts = documents.num_rows
        encoded = _to_word_array(self.words).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.dictionary = encoded.dictionary
        self.doc_ids = pa.concat_arrays(
            [
                documents["doc_id"].combine_chunks(),
                excerpts["source_id"].combine_chunks(),
            ]
        )

    def _sent(self, name: str) -> np.ndarray:
        return self.excerpts[name].to_numpy()

    def _hits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's rolling blocks whose key has an earlier anchor, and those anchors."""
        block = self.geometry.block
        excerpt_starts = self.words.offsets[self.own_texts :]
        block_counts = self._sent("blocks")
        excerpt_idx = np.repeat(np.arange(len(block_counts)), block_counts)
        rel_offsets = self._sent("lead")[excerpt_idx] + block * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        anchors = excerpt_starts[excerpt_idx] + rel_offsets
        probes = _rolling_window_starts(self.words, block)
        probes = probes[probes < excerpt_starts[0]]
        keys = pa.array(
            self.geometry.keys(self.words, np.concatenate([probes, anchors]))
        )
        match_idx = (
            pc.index_in(keys[: len(probes)], keys[len(probes) :])
            .fill_null(-1)
            .to_numpy()
        )
        probes = probes[match_idx >= 0]
        match_idx = match_idx[match_idx >= 0]

        ranks = _doc_id_sort_keys(self.doc_ids)
        probe_rank = ranks[self.owners[probes]]
        anchor_rank = ranks[self.owners[anchors[match_idx]]]
        anchor_shard = self._sent("source_shard")[excerpt_idx[match_idx]]
        anchor_offset = (
            self._sent("source_offset")[excerpt_idx[match_idx]] + rel_offsets[match_idx]
        )
        tie_break = np.where(
            anchor_shard == self.shard,
            anchor_offset < probes,
            anchor_shard < self.shard,
        )
        is_earlier = np.where(
            anchor_rank == probe_rank, tie_break, anchor_rank < probe_rank
        )
        return probes[is_earlier], anchors[match_idx[is_earlier]]

    def _room(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's distance in words to the start and exclusive end of its text."""
        offsets = self.words.offsets
        text_idx = self.owners[positions]
        return positions - offsets[text_idx], offsets[text_idx + 1] - positions

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, step: int, max_lengths: np.ndarray
    ):
        """Count consecutive matching words from each pair of positions in direction ``step``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        while len(active):
            shift = step * lengths[active]
            active = active[
                self.numbers[left[active] + shift]
                == self.numbers[right[active] + shift]
            ]
            lengths[active] += 1
            active = active[lengths[active] < max_lengths[active]]
        return lengths

    def _extend(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's earlier occurrence (-1 if none) and the unresolved windows.

        If several excerpts match, the earliest is used so that a passage's windows share a source.
        """
        probes, anchors = self._hits()
        block = self.geometry.block
        window = self.geometry.window
        (before, after), (source_before, source_after) = self._room(probes), self._room(
            anchors
        )
        max_backward = np.minimum(before, source_before).clip(max=block - 1)
        backward_len = self._agreement(probes - 1, anchors - 1, -1, max_backward)
        max_forward = np.minimum(after, source_after).clip(max=window)
        forward_len = self._agreement(probes, anchors, 1, max_forward)
        n_words = len(self.numbers)
        sources = np.full(n_words, n_words)
        was_hit = np.zeros(n_words, bool)
        for lead in range(block):
            was_hit[probes[(before >= lead) & (after >= window - lead)] - lead] = True
            is_match = (backward_len >= lead) & (forward_len >= window - lead)
            starts = probes[is_match] - lead
            sources[starts] = np.minimum(sources[starts], anchors[is_match] - lead)
        sources[sources == n_words] = -1
        return sources, np.flatnonzero(was_hit & (sources < 0))

    def _fingerprints(self, starts: np.ndarray) -> pa.Array:
        """Return a 128-bit hash of each window's words."""
        window = self.geometry.window
        covered = concat_ranges(
            starts, np.diff(starts, append=len(self.numbers)).clip(max=window)
        )
        decoded_words = self.dictionary.take(self.numbers[covered])
        content = b" ".join(decoded_words.to_pylist()) + b" "
        byte_offsets = counts_to_offsets(pc.binary_length(decoded_words).to_numpy() + 1)
        start_idx = np.searchsorted(covered, starts)
        spans = zip(
            byte_offsets[start_idx].tolist(), byte_offsets[start_idx + window].tolist()
        )
        return pa.array(
            [xxhash.xxh3_128_digest(content[a:b]) for a, b in spans], pa.binary()
        )

    def _in_documents(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Map each position to its document id and its word index in that document."""
        base_offsets = np.concatenate(
            [np.zeros(self.own_texts, np.int64), self._sent("source_start")]
        )
        text_idx = self.owners[positions]
        return (
            self.doc_ids.take(text_idx),
            positions - self.words.offsets[text_idx] + base_offsets[text_idx],
        )

    def matches(self) -> pa.Table:
        """Return repeated window runs with sources, and unresolved windows with fingerprints."""
        sources, unresolved = self._extend()
        fingerprints = self._fingerprints(unresolved).dictionary_encode()
        fingerprint_ids = fingerprints.indices.to_numpy()
        first_unresolved = unresolved[np.unique(fingerprint_ids, return_index=True)[1]]
        sources[unresolved] = np.where(
            first_unresolved[fingerprint_ids] < unresolved,
            first_unresolved[fingerprint_ids],
            -1,
        )
        repeated = np.flatnonzero(sources >= 0)
        text_keys = self.owners[repeated], self.owners[sources[repeated]]
        run_starts = find_run_starts(
            repeated - np.arange(len(repeated)),
            sources[repeated] - repeated,
            *text_keys
        )

        offsets = np.concatenate([repeated[run_starts], first_unresolved])
        doc_ids, starts = self._in_documents(offsets)
        source_ids, source_starts = self._in_documents(sources[repeated[run_starts]])
        null_sources = pa.nulls(len(first_unresolved), pa.int64())
        return pa.table(
            {
                "shard": np.full(len(offsets), self.shard),
                "offset": offsets,
                "windows": np.append(
                    np.diff(run_starts, append=len(repeated)),
                    np.ones_like(first_unresolved),
                ),
                "doc_id": doc_ids,
                "start": starts,
                "source_id": pa.concat_arrays([source_ids, null_sources]),
                "source_start": pa.concat_arrays(
                    [pa.array(source_starts), null_sources]
                ),
                "fingerprint": pa.concat_arrays(
                    [pa.nulls(len(run_starts), pa.binary()), fingerprints.dictionary]
                ),
            }
        )


def remove_repeats(
    config: AnchorConfig, shard: pa.Table, matches: pa.Table
) -> pa.Table:
    """Merge contiguous runs into maximal repeats and remove them from the texts."""
    documents = deserialize_table(shard["documents"][0])
    words = tokenize_whitespace(documents["text"])
    matches = matches.sort_by("offset")
    offsets = matches["offset"].to_numpy()
    window_counts = matches["windows"].to_numpy()
    source_starts = matches["source_start"].to_numpy()
    window_offsets = counts_to_offsets(window_counts)
    text_keys = np.searchsorted(words.offsets, offsets, "right"), _doc_id_sort_keys(
        matches["source_id"]
    )
    run_starts = find_run_starts(
        offsets - window_offsets[:-1], source_starts - offsets, *text_keys
    )
    starts = offsets[run_starts]
    ends = (
        starts
        + np.diff(window_offsets[run_starts], append=window_offsets[-1])
        + config.window
        - 1
    )
    bounds = np.searchsorted(starts, words.offsets)
    doc_offsets = np.repeat(words.offsets[:-1], np.diff(bounds))
    repeats = {
        "start": starts - doc_offsets,
        "end": ends - doc_offsets,
        "source_id": matches["source_id"].combine_chunks().take(run_starts),
        "source_start": source_starts[run_starts],
    }

    # Repeats may overlap, but they end in the order in which they start.
    cut_word_starts = np.maximum(starts, np.append(0, ends)[:-1])
    text_ends = np.repeat(words.text_starts[1:] - 1, np.diff(bounds))
    cut_byte_starts = words.starts[cut_word_starts]
    cut_bytes = (
        np.minimum(np.append(words.starts, len(words.units))[ends], text_ends)
        - cut_byte_starts
    )
    content = np.delete(
        words.units, concat_ranges(cut_byte_starts, cut_bytes)
    ).tobytes()
    byte_offsets = (words.text_starts - counts_to_offsets(cut_bytes)[bounds]).tolist()
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(ends - cut_word_starts)[bounds]),
            "text": pa.array(
                [content[a : b - 1] for a, b in zip(byte_offsets, byte_offsets[1:])],
                pa.string(),
            ),
            "repeats": to_list_array(
                bounds, pa.record_batch(repeats).to_struct_array()
            ),
        }
    )
