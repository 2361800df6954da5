"""Substring deduplication: remove passages that repeat earlier text, using fixed-block anchors.

Each text is split into blocks of half the window size, so the first occurrence of any window
contains a complete block, called its anchor. Only those blocks are indexed.

1. Shards emit keys for their anchors and for every rolling block (the probes) to buckets.
2. Each bucket matches the probes against the earliest anchor for each key.
3. The anchors' shards send excerpts around the hits to the probing shards.
4. The probing shards extend each hit word by word, in both directions, to a maximal exact repeat.
5. A block may recur in a different context from its first occurrence. Windows left unresolved by
   the extension are therefore matched against each other by 128-bit fingerprint. This finds the
   same repeats as later anchors would, without comparing a passage's occurrences pairwise.

Each shard looks up a given key or window only once, so a passage found in a third of all documents
costs one entry per shard, and the shard with its first occurrence is replicated across tasks. Keys
and excerpts are shuffled; the corpus itself is not.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm import anchors
from fieldlake.llm.shards import map_shards_with_replication, map_shards, store_shards
from fieldlake.session import task_count

_KEYS_PER_BUCKET = 2 << 20


def _resolve_pending_windows(matches: DataFrame) -> DataFrame:
    """Set each pending window's source to the earliest window with the same fingerprint.

    The earliest window is not a repeat, so it is dropped.
    """
    null_salt = F.expr("if(fingerprint IS NULL, struct(shard, offset), NULL)")
    by_fingerprint = Window.partitionBy("fingerprint", null_salt).orderBy(
        F.col("doc_id").asc_nulls_last(), "shard", "offset"
    )
    first = F.first(F.struct("doc_id", "start"))
    ranked = matches.withColumns(
        {
            "rank": F.row_number().over(by_fingerprint),
            "first": first.over(by_fingerprint),
        }
    )
    return ranked.where("fingerprint IS NULL OR rank > 1").selectExpr(
        "shard",
        "offset",
        "windows",
        "if(fingerprint IS NULL, source_id, first.doc_id) AS source_id",
        "coalesce(source_start, first.start) AS source_start",
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_words, n_removed, text, repeats`` per row.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive
    words that also occur earlier, either in a document with a smaller id or in the same document.
    Matching uses the original input. ``repeats`` lists the passages as zero-based word offsets
    (end exclusive), each with the location of an earlier occurrence; passages may overlap.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the
    same id are taken in input order, so a duplicate row counts as a repeat of the first. Empty
    input returns no rows.
    """
    shards = store_shards(docs, shard_bytes, anchors.pack_shard, anchors.SHARD_SCHEMA)
    (n_words,) = shards.agg(F.zeroifnull(F.sum("n_words"))).first()
    n_tasks = task_count(docs)
    buckets_per_task = max(2, math.ceil(n_words / (n_tasks * _KEYS_PER_BUCKET)))
    config = anchors.AnchorConfig(window, n_tasks * buckets_per_task)
    keys = shards.groupBy("shard").applyInArrow(
        lambda shard: anchors.index_and_probe(config, shard), anchors.KEYS_SCHEMA
    )
    partitioned_keys = keys.repartitionById(n_tasks, "bucket")
    hits = partitioned_keys.groupBy("bucket").applyInArrow(
        anchors.find_hits, anchors.HITS_SCHEMA
    )
    excerpts = map_shards_with_replication(
        shards,
        hits,
        lambda shard, messages: anchors.extract_excerpts(config, shard, messages),
        anchors.EXCERPTS_SCHEMA,
        split_by="probing_shard",
    )
    matches = map_shards(
        shards,
        excerpts,
        lambda shard, messages: anchors.MatchExtender(
            config, shard, messages
        ).matches(),
        anchors.MATCHES_SCHEMA,
    )
    return map_shards(
        shards,
        _resolve_pending_windows(matches),
        lambda shard, messages: anchors.remove_repeats(config, shard, messages),
        anchors.CLEANED_SCHEMA,
    )
