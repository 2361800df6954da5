"""Find samples from the same fish with a similarity join that avoids an all-pairs comparison.

Two samples match if at least 40 genes are called in both and at most two of those differ. Samples
with identical calls are first deduplicated into one profile. Profiles that share a signature become
candidate pairs, and each candidate is verified on the full calls, so there are no false positives.

Each pair of gene panels with at least 40 shared genes, including a panel paired with itself, is
searched on those genes only:

* The 48 genes with the highest call rates are the markers. They are split into blocks, and two
  mismatches affect at most two blocks, so a profile gets a signature for every combination of all
  but two blocks. An uncalled marker is expanded to both bit values. This finds every pair of
  profiles missing at most eight markers each, which covers all possible matches when the panels
  share up to 48 genes.
* A profile missing more markers is sparse (``is_patchy``). For these, the genes are distributed
  round-robin into three bands (``strands``), at least one of which has no mismatch. A profile uses
  the longest prefix of each band (``reach``) whose uncalled genes fit within the expansion limit,
  and two profiles are joined on the shorter of their prefixes.

There are therefore no false negatives, however many calls failed. Failed calls only cause shorter
prefixes and more random collisions, which a bitwise comparison filters out inside the join.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldlake.functions.arrays import nested_literal
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import record
from fieldlake.jobs.genetics.alleles import encode_genotype
from fieldlake.jobs.genetics.panels import PanelOverlap, find_panel_overlaps
from fieldlake.jobs.genetics.sheets import SAMPLE_KEYS
from fieldlake.operators.keyed import skew_join
from fieldlake.operators.memberships import member_blocks
from fieldlake.session import materialize, task_count

MIN_SHARED_GENES = 40
MAX_MISMATCHES = 2

_NUM_MARKERS = 48
_MAX_UNCALLED_MARKERS = _NUM_MARKERS - MIN_SHARED_GENES
_MAX_BLOCKS = 12
_RANDOM_COLLISIONS_PER_PROFILE = 0.1
_NUM_BANDS = MAX_MISMATCHES + 1
_BAND_BITS = 60
_PREFIX_LENGTH_STEP = 4


def _filter_called_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with enough calls, and add a hash of the calls as the ``profile`` key."""

    def encode_call(genotype: Column) -> Column:
        genotype_code = encode_genotype(genotype["allele1"], genotype["allele2"])
        return F.when(
            genotype_code.isNotNull(),
            record(gene=F.xxhash64(genotype["gene"]), pair=genotype_code),
        )

    calls = F.sort_array(F.array_compact(F.transform("genotypes", encode_call)))
    return (
        compute_once(samples, calls=calls)
        .where(F.size("calls") >= MIN_SHARED_GENES)
        .select(
            F.struct(*SAMPLE_KEYS).alias("sample"),
            F.md5(F.to_json("calls")).alias("profile"),
            "calls",
        )
    )


def _build_block_masks(markers: list[Row], profiles: int) -> list[int]:
    """Build one marker bitmask per signature. More profiles need more blocks and wider masks."""
    collision_prob = math.prod(row.share**2 + (1 - row.share) ** 2 for row in markers)
    for num_blocks in range(MAX_MISMATCHES + 1, _MAX_BLOCKS + 1):
        mask_collision_prob = collision_prob ** (1 - MAX_MISMATCHES / num_blocks)
        if (
            profiles * mask_collision_prob * math.comb(num_blocks, MAX_MISMATCHES)
            <= _RANDOM_COLLISIONS_PER_PROFILE
        ):
            break
    return [
        sum(
            1 << marker
            for marker in range(len(markers))
            if marker % num_blocks not in excluded_blocks
        )
        for excluded_blocks in combinations(range(num_blocks), MAX_MISMATCHES)
    ]


def _assign_gene_bits(genes: list[Row]) -> list[dict]:
    return [
        {"gene": row.gene, "pair": row.pair, "bit": 1 << bit}
        for bit, row in enumerate(genes)
    ]


def _bitmask_expr(genes: str, condition: str) -> str:
    return f"aggregate({genes}, 0L, (bits, m) -> bits + if({condition}, m.bit, 0))"


def _expand_by_overlap(profiles: DataFrame, overlaps: list[PanelOverlap]) -> DataFrame:
    """Return one row per profile and panel overlap, with its calls there encoded as bits.

    ``uncalled`` lists the bits of missing markers, and ``common`` flags the markers with the most
    frequent genotype. ``gaps`` and ``usual`` are the equivalent bitmasks for each band. At most
    ``max_gaps`` missing calls are expanded, so the number of combinations grows with the square
    root of the sample count.
    """
    overlap_rows = [
        {
            "overlap": overlap_id,
            "rarest_genes": list(overlap.rarest_genes),
            "genes": [row.gene for row in overlap.genes],
            "markers": _assign_gene_bits(overlap.genes[:_NUM_MARKERS]),
            "masks": _build_block_masks(overlap.genes[:_NUM_MARKERS], overlap.samples),
            "strands": [
                _assign_gene_bits(overlap.genes[band::_NUM_BANDS][:_BAND_BITS])
                for band in range(_NUM_BANDS)
            ],
            "max_gaps": overlap.samples.bit_length() // 2,
        }
        for overlap_id, overlap in enumerate(overlaps)
    ]
    gene_bits_type = "array<struct<gene: bigint, pair: int, bit: bigint>>"
    schema = f"""array<struct<overlap: int, rarest_genes: array<bigint>, genes: array<bigint>,
        markers: {gene_bits_type}, masks: array<bigint>, strands: array<{gene_bits_type}>, max_gaps: int>>"""
    overlaps_df = profiles.sparkSession.range(1).select(
        F.inline(nested_literal(overlap_rows, schema))
    )
    overlaps_by_panel = overlaps_df.withColumn("rarest_gene", F.explode("rarest_genes"))
    profile_overlaps = compute_once(
        skew_join(profiles, overlaps_by_panel, ["rarest_gene"]),
        by_gene=F.map_from_entries("calls"),
        called=F.array_intersect("genes", "calls.gene"),
    )
    is_missing = "by_gene[m.gene] IS NULL"
    is_most_frequent = "by_gene[m.gene] = m.pair"
    return profile_overlaps.where(F.size("called") >= MIN_SHARED_GENES).selectExpr(
        "profile",
        "overlap",
        "masks",
        "max_gaps",
        f"filter(markers, m -> {is_missing}).bit AS uncalled",
        f"{_bitmask_expr('markers', is_most_frequent)} AS common",
        f"transform(strands, strand -> {_bitmask_expr('strand', is_missing)}) AS gaps",
        f"transform(strands, strand -> {_bitmask_expr('strand', is_most_frequent)}) AS usual",
    )


def _enumerate_uncalled_bits(uncalled_sql: str, common_sql: str) -> str:
    """Build SQL for every set/clear combination of uncalled bits in the masked ``common_sql``."""
    return f"""aggregate(
        filter({uncalled_sql}, bit -> bit & mask <> 0),
        array({common_sql} & mask),
        (filled, bit) -> concat(filled, transform(filled, bits -> bits | bit))
    )"""


def _compute_block_signatures(profiles: DataFrame) -> DataFrame:
    bit_patterns_sql = _enumerate_uncalled_bits("uncalled", "common")
    return (
        profiles.withColumn("mask", F.explode("masks"))
        .selectExpr(
            "profile", "overlap", "mask", f"explode({bit_patterns_sql}) AS bits"
        )
        .selectExpr("profile", "xxhash64(overlap, mask, bits) AS signature")
    )


def _compute_band_signatures(profiles: DataFrame) -> DataFrame:
    """Hash each band at the profile's own prefix length and at other profiles' shorter lengths."""
    max_prefix_sql = f"""array_max(filter(
        sequence(0, {_BAND_BITS}, {_PREFIX_LENGTH_STEP}),
        depth -> bit_count(gap_bits & (shiftleft(1L, depth) - 1)) <= max_gaps
    ))"""
    bands = profiles.selectExpr("*", "posexplode(gaps) AS (strand, gap_bits)")
    bands = compute_once(bands, reach=F.expr(max_prefix_sql))
    prefix_lengths = bands.selectExpr("overlap", "strand", "reach AS depth").distinct()
    uncalled_sql = (
        f"transform(sequence(0, {_BAND_BITS - 1}), at -> gap_bits & shiftleft(1L, at))"
    )
    return (
        bands.join(F.broadcast(prefix_lengths), ["overlap", "strand"])
        .where("depth <= reach")
        .selectExpr("*", "shiftleft(1L, depth) - 1 AS mask")
        .selectExpr(
            "*",
            f"explode({_enumerate_uncalled_bits(uncalled_sql, 'usual[strand]')}) AS bits",
        )
        .selectExpr(
            "profile",
            "is_patchy",
            "depth = reach AS at_reach",
            *(
                f"{name}[{n}] AS {name}{n}"
                for name in ("gaps", "usual")
                for n in range(_NUM_BANDS)
            ),
            "xxhash64(overlap, strand, mask, bits) AS signature",
        )
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, condition: str = "true"
) -> DataFrame:
    rename_map = {
        name: f"other_{name}" for name in right.columns if name != "signature"
    }
    joined = skew_join(left, right.withColumnsRenamed(rename_map), ["signature"])
    return joined.where(f"({condition}) AND profile <> other_profile").selectExpr(
        "least(profile, other_profile) AS profile_a",
        "greatest(profile, other_profile) AS profile_b",
    )


def _find_sparse_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Find pairs that include a sparse profile and whose bands are within the mismatch limit."""
    hamming_distance_sql = " + ".join(
        f"bit_count((usual{n} ^ other_usual{n}) & ~(gaps{n} | other_gaps{n}))"
        for n in range(_NUM_BANDS)
    )
    # Force a sort-merge join: Spark estimates size from the pre-explode rows and would broadcast.
    signatures = _compute_band_signatures(profiles).hint("merge")
    condition = (
        f"(is_patchy OR other_is_patchy) AND {hamming_distance_sql} <= {MAX_MISMATCHES}"
    )
    return _find_candidate_pairs(signatures, signatures.where("at_reach"), condition)


def _candidates(profiles: DataFrame, overlaps: list[PanelOverlap]) -> DataFrame:
    """Return the distinct pairs of profiles that share a signature."""
    is_sparse = F.size("uncalled") > _MAX_UNCALLED_MARKERS
    profile_overlaps = materialize(_expand_by_overlap(profiles, overlaps)).withColumn(
        "is_patchy", is_sparse
    )
    signatures = _compute_block_signatures(profile_overlaps.where("NOT is_patchy"))
    candidates = _find_candidate_pairs(signatures, signatures)
    (sparse_overlap_ids,) = (
        profile_overlaps.where("is_patchy").agg(F.collect_set("overlap")).first()
    )
    if sparse_overlap_ids:
        profiles_to_search = profile_overlaps.where(
            F.col("overlap").isin(sparse_overlap_ids)
        )
        candidates = candidates.unionByName(
            _find_sparse_candidate_pairs(profiles_to_search)
        )
    return candidates.distinct()


def _match_profiles(called: DataFrame) -> DataFrame:
    """Return matches as ``(profile_a, profile_b, shared, mismatches)``, including self-matches."""
    distinct_profiles = called.drop("sample").dropDuplicates(["profile"])
    profiles, overlaps = find_panel_overlaps(distinct_profiles, MIN_SHARED_GENES)
    candidates = _candidates(profiles, overlaps)
    for side in "ab":
        calls = profiles.selectExpr(
            f"profile AS profile_{side}",
            f"calls.gene AS genes_{side}",
            f"transform(calls, call -> xxhash64(call)) AS calls_{side}",
        )
        candidates = skew_join(candidates, calls, [f"profile_{side}"])
    near_matches = (
        candidates.withColumn("shared", F.size(F.array_intersect("genes_a", "genes_b")))
        .withColumn(
            "mismatches", F.expr("shared - size(array_intersect(calls_a, calls_b))")
        )
        .where(f"shared >= {MIN_SHARED_GENES} AND mismatches <= {MAX_MISMATCHES}")
        .select("profile_a", "profile_b", "shared", "mismatches")
    )
    self_matches = profiles.selectExpr(
        "profile AS profile_a",
        "profile AS profile_b",
        "size(calls) AS shared",
        "0 AS mismatches",
    )
    return near_matches.unionByName(self_matches)


def find_resampled_pairs(samples: DataFrame) -> DataFrame:
    """Return matching sample pairs, lower key first, with shared gene and mismatch counts.

    Matches are found between profiles, then expanded to sample pairs in blocks, so a control fish
    that appears on every sheet does not skew the work onto a single task.
    """
    called = materialize(_filter_called_samples(samples))
    blocks = member_blocks(called.selectExpr("profile AS group", "sample AS member"))
    pairs = _match_profiles(called)
    for side in "ab":
        join_key = f"profile_{side}"
        pairs = skew_join(pairs, blocks.toDF(join_key, f"samples_{side}"), [join_key])
    return (
        pairs.repartition(task_count(pairs))
        .withColumn("one", F.explode("samples_a"))
        .withColumn("another", F.explode("samples_b"))
        .where("profile_a <> profile_b OR one < another")
        .withColumns(
            {"a": F.least("one", "another"), "b": F.greatest("one", "another")}
        )
        .selectExpr(
            "a.path AS path_a",
            "a.row_number AS row_a",
            "b.path AS path_b",
            "b.row_number AS row_b",
            "shared",
            "mismatches",
        )
    )
