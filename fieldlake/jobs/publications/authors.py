"""Build author strings for citations within each row, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once, let
from fieldlake.functions.json_values import read_json
from fieldlake.functions.text import concat

CONTRIBUTORS_COLUMN = "entity_description__contributors"

# Particles that mark the start of a surname, as in "van der Berg".
SURNAME_PARTICLES = (
    "van",
    "von",
    "der",
    "den",
    "de",
    "del",
    "da",
    "di",
    "la",
    "le",
    "du",
    "ter",
    "ten",
)


def format_citation_name(name: Column) -> Column:
    """``Ola Kari Nordmann`` becomes ``Nordmann, O.K.`` and ``Jan van Dyk`` ``van Dyk, J.``.

    The surname runs from the first particle to the end, or is the last word. Two initials are
    given if three or more words precede the particle, or make up a name without one.
    """

    def format_words(words: Column) -> Column:
        def format_surname_and_initials(particle_pos: Column) -> Column:
            word_count = F.size(words)
            has_particle = particle_pos > 0
            surname = F.slice(
                words, F.when(has_particle, particle_pos).otherwise(-1), word_count
            )
            leading_word_count = F.when(has_particle, particle_pos - 1).otherwise(
                word_count
            )
            given_names = F.slice(
                words, 1, F.when(leading_word_count >= 3, 2).otherwise(1)
            )
            initials = F.transform(
                given_names, lambda word: concat(F.substring(word, 1, 1), ".")
            )
            return concat(F.array_join(surname, " "), ", ", F.array_join(initials, ""))

        is_particle = F.transform(
            words, lambda word: F.lower(word).isin(*SURNAME_PARTICLES)
        )
        return let(
            F.array_position(is_particle, True).cast("int"), format_surname_and_initials
        )

    return let(F.split(name, " "), format_words)


def extract_ordered_names(contributors: Column) -> Column:
    """Return the names from a JSON array of contributors, sorted by sequence number (nulls last)."""
    schema = "array<struct<sequence: double, identity: struct<name: string>>>"

    def build_sort_key(contributor: Column, position: Column) -> Column:
        sequence = contributor["sequence"]
        return F.struct(
            sequence.isNull(),
            sequence,
            position,
            contributor["identity"]["name"].alias("name"),
        )

    return F.sort_array(F.transform(read_json(contributors, schema), build_sort_key))[
        "name"
    ]


def with_authors(publications: DataFrame) -> DataFrame:
    """Add ``citation_contributors_names`` (``A, B & C``) and the plain ``contributors_names``.

    A contributor with a null name adds no text but still counts when choosing separators. Both
    columns are null for a record with no names.
    """
    names = F.col("_names")

    def format_with_separator(name: Column, position: Column) -> Column:
        is_last = position == F.size(names) - 1
        separator = F.when(position == 0, "").when(is_last, " & ").otherwise(", ")
        return F.concat(separator, format_citation_name(name))

    has_names = F.exists(names, lambda name: name.isNotNull())
    author_strings = {
        "citation_contributors_names": F.array_join(
            F.transform(names, format_with_separator), ""
        ),
        "contributors_names": F.array_join(names, ", "),
    }
    with_names = compute_once(
        publications, _names=extract_ordered_names(F.col(CONTRIBUTORS_COLUMN))
    )
    columns = {
        column: F.when(has_names, text) for column, text in author_strings.items()
    }
    return with_names.withColumns(columns).drop("_names")
