"""Infer the gene panels used to genotype samples, and find the genes shared between panels.

Sheets do not identify their panel, and samples omit failed calls, so a sample's panel is inferred
from its rarest gene. Only counts per gene and panel are collected to the driver, never samples.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldlake.functions.arrays import nested_literal
from fieldlake.session import materialize

# Sample groups merge into one panel if their commonly called genes differ by at most this fraction.
_SAME_PANEL_THRESHOLD = 1 / 6


@dataclass
class Panel:
    """Per-gene call counts for the samples whose rarest gene is in ``rarest_genes``."""

    rarest_genes: list[int] = field(default_factory=list)
    calls: Counter[int] = field(default_factory=Counter)

    @property
    def size(self) -> int:
        """The approximate number of samples."""
        return max(self.calls.values())

    def usual_genes(self) -> set[int]:
        """Return the genes called in at least half of the samples."""
        num_samples = self.size
        return {
            gene
            for gene, call_count in self.calls.items()
            if 2 * call_count >= num_samples
        }


@dataclass(frozen=True)
class PanelOverlap:
    """The ``genes`` shared by two panels (possibly the same one), highest call rate first.

    Each gene has its most frequent genotype (``pair``) and that genotype's frequency (``share``).
    """

    rarest_genes: set[int]
    samples: int
    genes: list[Row]


def _collect_gene_statistics(samples: DataFrame) -> dict[int, Row]:
    """Collect statistics for every called gene, in ascending order of call count."""
    genotype_counts = samples.select(F.inline("calls")).groupBy("gene", "pair").count()
    gene_stats = genotype_counts.groupBy("gene").agg(
        F.sum("count").alias("calls"),
        F.expr("max_by(pair, (count, pair)) AS pair"),
        F.expr("max(count) / sum(count) AS share"),
    )
    return {
        row.gene: row
        for row in sorted(gene_stats.collect(), key=lambda row: (row.calls, row.gene))
    }


def _detect_panels(samples: DataFrame) -> list[Panel]:
    counts = (
        samples.select("rarest_gene", F.inline("calls"))
        .groupBy("rarest_gene", "gene")
        .count()
    )
    groups = defaultdict(Panel)
    for rarest_gene, gene, call_count in sorted(counts.collect()):
        groups[rarest_gene].rarest_genes = [rarest_gene]
        groups[rarest_gene].calls[gene] = call_count
    panels: list[tuple[set[int], Panel]] = []
    for group in sorted(groups.values(), key=lambda panel: -panel.size):
        group_genes = group.usual_genes()
        matches = (
            panel
            for genes, panel in panels
            if len(genes ^ group_genes) <= _SAME_PANEL_THRESHOLD * len(genes)
        )
        if panel := next(matches, None):
            panel.rarest_genes += group.rarest_genes
            panel.calls += group.calls
        else:
            panels.append((group_genes, group))
    return [panel for _, panel in panels]


def find_panel_overlaps(
    samples: DataFrame, min_shared: int
) -> tuple[DataFrame, list[PanelOverlap]]:
    """Return the samples with ``rarest_gene``, and overlaps of at least ``min_shared`` genes."""
    gene_stats = _collect_gene_statistics(samples)
    rarest_gene = F.array_intersect(
        nested_literal(list(gene_stats), "array<bigint>"), "calls.gene"
    )[0]
    tagged_samples = materialize(samples.withColumn("rarest_gene", rarest_gene))
    overlaps = []
    for left, right in combinations_with_replacement(_detect_panels(tagged_samples), 2):
        shared_genes = sorted(
            left.calls & right.calls, key=lambda g: (-left.calls[g] * right.calls[g], g)
        )
        if len(shared_genes) >= min_shared:
            rarest_genes = {*left.rarest_genes, *right.rarest_genes}
            num_samples = left.size + right.size * (left is not right)
            overlaps.append(
                PanelOverlap(
                    rarest_genes,
                    num_samples,
                    [gene_stats[gene] for gene in shared_genes],
                )
            )
    return tagged_samples, overlaps
