"""Entry points that run the genetics jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.genetics import plates, quality, sheets
from fieldlake.jobs.genetics.assignment import assign_populations
from fieldlake.jobs.genetics.components import compute_principal_components
from fieldlake.jobs.genetics.resampling import find_resampled_pairs
from fieldlake.session import scratch_folder
from fieldlake.sources.folders import filter_files_by_glob
from fieldlake.sources.tables import read_table


def _load_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_files_by_glob(
        read_table(spark, data_dir, "stored_files"), "sheets/*.tsv"
    )


def _load_plate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_files_by_glob(
        read_table(spark, data_dir, "stored_files"), "plates/*.csv"
    )


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.extract_samples(
        sheets.read_sheets(_load_sheet_files(spark, data_dir))
    )


def sheet_header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header cells with their normalized column names."""
    return sheets.build_header_table(
        sheets.read_sheets(_load_sheet_files(spark, data_dir))
    )


def genotype_sheet_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row of encoded alleles per fish and gene, and return the written table."""
    output_dir = scratch_folder(spark, "genotypes")
    return sheets.normalize_sheets(
        _load_sheet_files(spark, data_dir), output_dir, shapes=("long",)
    )["long"]


def genotype_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two columns per gene across all sheets, and return them packed into lists."""
    output_dir = scratch_folder(spark, "genotypes")
    release = sheets.normalize_sheets(
        _load_sheet_files(spark, data_dir), output_dir, shapes=("wide",)
    )
    return sheets.pack_gene_columns(release["wide"])


def plate_report_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the instrument reports to encoded calls, and return the written table."""
    table = plates.convert_reports(
        _load_plate_files(spark, data_dir), scratch_folder(spark, "plates")
    )
    return table.read().drop("report_bucket")


def allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, allele frequencies and heterozygosity per population and gene."""
    return quality.build_frequency_table(
        sheets.long_table(_load_samples(spark, data_dir))
    )


def plate_sheet_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plate sample with the sheets to detect genotyping errors and sample swaps."""
    calls = plates.parse_plate_calls(_load_plate_files(spark, data_dir))
    return quality.build_concordance_table(
        calls, sheets.long_table(_load_samples(spark, data_dir))
    )


def resampled_fish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of samples from the same fish, whether recaptures or duplicate entries."""
    return find_resampled_pairs(_load_samples(spark, data_dir))


def population_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the population of every fish outside the training set."""
    model_dir = scratch_folder(spark, "populations")
    return assign_populations(_load_samples(spark, data_dir), model_dir).predictions


def genotype_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each fish's genotypes onto the first two principal components."""
    return compute_principal_components(_load_samples(spark, data_dir))
