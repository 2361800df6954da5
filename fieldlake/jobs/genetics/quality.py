"""Quality checks for encoded genotypes. A genotype counts as called if both alleles are bases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.jobs.genetics.alleles import BASE_CODES, encode_genotype
from fieldlake.operators.keyed import skew_join


def build_frequency_table(genotypes: DataFrame) -> DataFrame:
    """Compute call rate, allele frequencies and heterozygosity per population and gene.

    ``genotypes`` must be in long format.
    """
    code_by_column = {f"freq_{base.lower()}": code for base, code in BASE_CODES.items()}
    frequencies = [
        F.expr(
            f"avg((int(allele1 = {code}) + int(allele2 = {code})) / 2) FILTER (WHERE called)"
        ).alias(name)
        for name, code in code_by_column.items()
    ]
    homozygosity_sql = " + ".join(f"{name} * {name}" for name in code_by_column)
    return (
        genotypes.withColumn(
            "called", encode_genotype(F.col("allele1"), F.col("allele2")).isNotNull()
        )
        .groupBy("pop_id", "gene")
        .agg(
            F.count("*").alias("samples"),
            F.count_if("called").alias("calls"),
            F.expr("count_if(called) / count(*) AS call_rate"),
            *frequencies,
            F.expr(
                "avg(int(allele1 <> allele2)) FILTER (WHERE called) AS observed_het"
            ),
        )
        .withColumn("expected_het", F.expr(f"1 - ({homozygosity_sql})"))
    )


def build_concordance_table(calls: DataFrame, genotypes: DataFrame) -> DataFrame:
    """For each plate line, count the calls comparable with the sheets and the discordant ones.

    The sheets are pre-aggregated to one genotype bitset per fish and gene, so duplicate entries
    for a fish do not cause join fan-out.
    """
    sheet_bitsets = (
        genotypes.withColumn(
            "pair", encode_genotype(F.col("allele1"), F.col("allele2"))
        )
        .where("pair IS NOT NULL AND fish_id IS NOT NULL")
        .groupBy(F.col("fish_id").alias("genlab_id"), "gene")
        .agg(F.expr("bit_or(shiftleft(1L, pair)) AS seen"))
    )
    encoded_calls = calls.withColumn(
        "pair", encode_genotype(F.col("alle1"), F.col("alle2"))
    )
    return (
        skew_join(encoded_calls, sheet_bitsets, ["genlab_id", "gene"], "left")
        .withColumn("agrees", F.getbit("seen", "pair") == 1)
        .groupBy("path", "line_no", "genlab_id")
        .agg(
            F.count("pair").alias("calls"),
            F.count("agrees").alias("compared"),
            F.expr("count_if(NOT agrees) AS discordant"),
        )
        .withColumn(
            "concordance", F.expr("try_divide(compared - discordant, compared)")
        )
    )
