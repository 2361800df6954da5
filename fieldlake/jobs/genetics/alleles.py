"""Integer encoding of alleles and genotypes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.text import lookup

# The laboratory's codes for each base and for a failed call.
BASE_CODES = {"A": 1, "C": 2, "G": 3, "T": 4}
NO_CALL = 0


def base_code(text: Column) -> Column:
    """Return a base's code, or 0 for any other text. Much cheaper than :func:`encode_allele`."""
    return F.find_in_set(text, F.lit(",".join(BASE_CODES)))


def encode_allele(text: Column, no_call_values: Sequence[str] = ()) -> Column:
    """Map bases to their codes and ``no_call_values`` to 0. Cast integers; other text is null."""
    numeric_code = F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))
    return F.coalesce(
        lookup(BASE_CODES | dict.fromkeys(no_call_values, NO_CALL), text), numeric_code
    )


def is_base(allele: Column) -> Column:
    """Return whether an allele code represents one of the four bases."""
    return allele.between(min(BASE_CODES.values()), max(BASE_CODES.values()))


def encode_genotype(allele1: Column, allele2: Column) -> Column:
    """Encode an unordered allele pair as one integer (A/G is 13); null unless both are bases."""
    genotype_code = 10 * F.least(allele1, allele2) + F.greatest(allele1, allele2)
    return F.when(is_base(allele1) & is_base(allele2), genotype_code)
