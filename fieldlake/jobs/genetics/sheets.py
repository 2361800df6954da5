"""Normalize genotype spreadsheets with one row per fish and two columns per merged gene header.

The set and order of genes vary between sheets, so each header is parsed into layout metadata that
is attached to the sheet's rows. This lets a single job reshape all sheets, whatever their layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import nested_literal
from fieldlake.functions.delimited import split_lines
from fieldlake.functions.evaluation import compute_once, let
from fieldlake.functions.json_values import record
from fieldlake.functions.text import blank_to_null, concat
from fieldlake.jobs.genetics.alleles import encode_allele, base_code
from fieldlake.operators.columns import column, deduplicate_names
from fieldlake.operators.lines import explode_and_repartition_lines
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish

# Maps the laboratory's fish identifier headers to output column names.
ID_HEADERS = {
    "Fluidigm#": "fluidigm",
    "GenlabID": "fish_id",
    "Guid": "guid",
    "PopID": "pop_id",
    "Vassdrags#": "river_id",
}
NO_CALL_CELLS = ("-", "N")
FIRST_ALLELE_COLUMN = 6

SAMPLE_KEYS = ["path", "row_number"]
SAMPLE_COLUMNS = [*SAMPLE_KEYS, *ID_HEADERS.values()]


def repair_header(
    cells: Column, first_allele_column: int = FIRST_ALLELE_COLUMN
) -> Column:
    """Return a column name for every header cell. ``first_allele_column`` is 1-based.

    A gene's cell becomes ``gene_Allele1`` and the blank after it ``gene_Allele2``. Other blanks get
    the placeholders ``skip_1``, ``skip_2`` and so on. The previous-cell lookup wraps around, so the
    first cell is treated as following the last.
    """

    def derive_name(cell: Column, index: Column) -> Column:
        previous = F.element_at(cells, F.when(index == 0, -1).otherwise(index))
        return (
            F.when((cell != "") & (index + 1 < first_allele_column), cell)
            .when(cell != "", concat(cell, "_Allele1"))
            .when(
                (previous != "") & ~previous.startswith("skip"),
                concat(previous, "_Allele2"),
            )
        )

    def fill_missing_names(names: Column) -> Column:
        def build_placeholder(index: Column) -> Column:
            return concat(
                "skip_", index + 1 - F.size(F.array_compact(F.slice(names, 1, index)))
            )

        return F.transform(
            names, lambda name, index: F.coalesce(name, build_placeholder(index))
        )

    return let(F.transform(cells, derive_name), fill_missing_names)


def read_sheets(
    files: DataFrame,
    header_row: int = 1,
    first_allele_column: int = FIRST_ALLELE_COLUMN,
) -> DataFrame:
    """Parse each sheet into ``raw_names``, ``names``, data ``lines`` and a ``rejection`` reason."""
    lines = F.col("lines")
    with_lines = compute_once(files, lines=split_lines(blank_to_null(F.col("body"))))
    with_header = compute_once(
        with_lines, raw_names=F.split(F.get(lines, header_row - 1), "\t")
    )
    with_names = compute_once(
        with_header, names=repair_header(F.col("raw_names"), first_allele_column)
    )
    missing_headers = F.array_except(F.lit(list(ID_HEADERS)), "names")
    rejection = (
        F.when(F.col("names").isNull(), "no header")
        .when(
            F.size(F.array_distinct("names")) < F.size("names"), "repeated column name"
        )
        .when(
            F.size(missing_headers) > 0,
            concat("no column ", F.array_join(missing_headers, ", ")),
        )
    )
    return with_names.select(
        "path",
        "raw_names",
        "names",
        F.slice(lines, header_row + 1, F.size(lines)).alias("lines"),
        rejection.alias("rejection"),
    )


def build_header_table(sheets: DataFrame) -> DataFrame:
    """Return one row per header cell, with its raw text and assigned column name."""
    cells = sheets.selectExpr(
        "path", "posexplode(arrays_zip(raw_names, names)) AS (index, cell)"
    )
    return cells.selectExpr(
        "path",
        "index + 1 AS position",
        "cell.raw_names AS raw_name",
        "cell.names AS name",
    )


def _gene_layout(names: Column) -> Column:
    """Return an array of ``(gene, positions)``, with each gene's positions sorted by column name."""

    def parse_gene_column(name: Column, position: Column) -> Column:
        gene = F.regexp_replace(name, "(?s)^(.*?)_Allele[0-9]", "$1")
        is_allele = ~name.isin(*ID_HEADERS) & ~name.like("skip_%")
        return F.when(is_allele, record(gene=gene, name=name, position=position))

    def group_by_gene(columns: Column) -> Column:
        def mark_group_start(item: Column, index: Column) -> Column:
            return F.when(
                ~item["gene"].eqNullSafe(F.get(columns, index - 1)["gene"]), index
            )

        def build_groups(starts: Column) -> Column:
            def build_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(F.get(starts, group_index + 1), F.size(columns))
                positions = F.slice(columns, start + 1, end - start)["position"]
                return record(gene=F.get(columns, start)["gene"], positions=positions)

            return F.transform(starts, build_group)

        return let(
            F.array_compact(F.transform(columns, mark_group_start)), build_groups
        )

    return let(
        F.sort_array(F.array_compact(F.transform(names, parse_gene_column))),
        group_by_gene,
    )


def _encode_gene(gene: Column) -> Column:
    """Encode one layout entry as ``(gene, allele1, allele2)``, or null if its cells are all empty."""

    def encode_non_empty(cells: Column) -> Column:
        first, last = (
            encode_allele(F.element_at(cells, index), NO_CALL_CELLS)
            for index in (1, -1)
        )
        return F.when(
            F.size(cells) > 0, record(gene=gene["gene"], allele1=first, allele2=last)
        )

    gene_cells = F.transform(
        gene["positions"], lambda position: F.get("cells", position)
    )
    fallback = let(F.filter(gene_cells, lambda cell: cell != ""), encode_non_empty)
    # Fast path: the first and last cells nearly always both hold a base, so no filtering is needed.
    outer_cells = (
        F.get("cells", F.element_at(gene["positions"], index)) for index in (1, -1)
    )
    first, last = map(base_code, outer_cells)
    fast_path = record(gene=gene["gene"], allele1=first, allele2=last)
    return F.when(first * last > 0, fast_path).otherwise(fallback)


def extract_samples(sheets: DataFrame) -> DataFrame:
    """Return the ids and encoded ``genotypes`` of each line with a non-empty allele cell.

    A gene's alleles are its first and last non-empty cells, so a single value is used for both.
    """
    id_positions = [
        F.array_position("names", header).cast("int") - 1 for header in ID_HEADERS
    ]
    with_layout = compute_once(
        sheets.where("rejection IS NULL"),
        layout=_gene_layout(F.col("names")),
        id_positions=F.array(*id_positions),
    )
    lines = explode_and_repartition_lines(with_layout).withColumns(
        {"row_number": F.col("line_no").cast("bigint"), "cells": F.split("line", "\t")}
    )
    genotypes = F.array_compact(F.transform("layout", _encode_gene))
    id_columns = [
        blank_to_null(F.get("cells", F.col("id_positions")[index])).alias(name)
        for index, name in enumerate(ID_HEADERS.values())
    ]
    return (
        compute_once(lines, genotypes=genotypes)
        .where("size(genotypes) > 0")
        .select(*SAMPLE_KEYS, *id_columns, "genotypes")
    )


def long_table(samples: DataFrame) -> DataFrame:
    """Explode samples to long format, with one row per sample and gene."""
    return samples.select(*SAMPLE_COLUMNS, F.inline("genotypes")).select(
        *SAMPLE_KEYS, "gene", *ID_HEADERS.values(), "allele1", "allele2"
    )


def samples_from_long(genotypes: DataFrame) -> DataFrame:
    """Rebuild samples from a stored long table; the inverse of :func:`long_table`."""
    genotype_array = F.sort_array(
        F.collect_list(F.struct("gene", "allele1", "allele2"))
    )
    return genotypes.groupBy(*SAMPLE_COLUMNS).agg(genotype_array.alias("genotypes"))


def wide_table(samples: DataFrame) -> DataFrame:
    """Return one row per sample, with ``{gene}_Allele1`` and ``{gene}_Allele2`` for every gene.

    Each sample's genotypes are already in a single row, so this pivot needs no shuffle.
    """
    genes = samples.selectExpr("explode(genotypes.gene) AS gene").distinct().collect()
    alleles = sorted(
        (f"{gene}_Allele{n}", gene, n) for (gene,) in genes for n in (1, 2)
    )
    names = deduplicate_names((name for name, _, _ in alleles), SAMPLE_COLUMNS)
    with_gene_map = samples.withColumn(
        "by_gene", F.map_from_arrays("genotypes.gene", "genotypes")
    )
    values = (F.col("by_gene")[gene][f"allele{n}"] for _, gene, n in alleles)
    return with_gene_map.select(
        *SAMPLE_COLUMNS, *(value.alias(name) for value, name in zip(values, names))
    )


def pack_gene_columns(wide_df: DataFrame) -> DataFrame:
    """Pack a wide table's gene columns into name and value arrays to give it a fixed schema."""
    names = sorted(set(wide_df.columns) - set(SAMPLE_COLUMNS))
    return wide_df.select(
        *SAMPLE_COLUMNS,
        nested_literal(names, "array<string>").alias("allele_columns"),
        F.array(*map(column, names)).cast("array<int>").alias("allele_values"),
    )


TABLE_BUILDERS = {"long": long_table, "wide": wide_table}


def normalize_sheets(
    files: DataFrame,
    output_dir: str,
    header_row: int = 1,
    first_allele_column: int = FIRST_ALLELE_COLUMN,
    shapes: tuple[str, ...] = tuple(TABLE_BUILDERS),
) -> Release:
    """Overwrite the requested ``long`` and/or ``wide`` tables, along with ``rejected_sheets``."""
    sheets = read_sheets(files, header_row, first_allele_column)
    samples = extract_samples(sheets)
    if "wide" in shapes:
        samples = materialize(samples)
    tables = {shape: TABLE_BUILDERS[shape](samples) for shape in shapes}
    rejected = sheets.where("rejection IS NOT NULL").select("path", "rejection")
    return publish(output_dir, tables | {"rejected_sheets": rejected})
