"""Extract abstracts, licences, keywords and descriptions from a dataset's DataCite metadata.

Values are grouped once within each dataset row, before the join to resources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import group_elements, length, coalesce_to_empty
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import member, members, parse_json, record
from fieldlake.functions.text import concat
from fieldlake.jobs.discovery.records import KEYWORDS_TYPE

METADATA_SCHEMA = """struct<
    language: string,
    descriptions: array<struct<lang: string, descriptionType: string, description: string>>,
    rightsList: array<struct<lang: string, rights: string, rightsURI: string>>,
    subjects: array<struct<subject: string, subjectScheme: string, schemeURI: string>>
>"""
DEFAULT_SCHEME = "default"


def parse_dataset_metadata(datasets: DataFrame) -> DataFrame:
    """Parse metadata into ``about``, keeping only datasets where it is a non-empty JSON object."""
    parsed = compute_once(datasets, document=parse_json(F.col("metadata")))
    with_metadata = parsed.where(F.size(members("document")) > 0)
    return compute_once(
        with_metadata, about=member("document", "$", METADATA_SCHEMA)
    ).selectExpr(
        "id AS dataset_id", "title AS dataset_title", "project_id", "version", "about"
    )


def _join_lines(texts: Column) -> Column:
    """Join the non-null strings with newlines, or return null if there are none."""
    return F.when(
        F.exists(texts, lambda text: text.isNotNull()), F.array_join(texts, "\n")
    )


def abstracts_by_language() -> Column:
    """Return an array of ``(abstract_lang, abstract_text)``, one per language."""
    abstracts = F.filter(
        "about.descriptions", lambda item: item["descriptionType"] == "Abstract"
    )

    def aggregate_group(lang: Column, items: Column) -> Column:
        return record(
            abstract_lang=lang, abstract_text=_join_lines(items["description"])
        )

    return group_elements(abstracts, "lang", aggregate_group)


def rights_by_language() -> Column:
    """Return an array of ``(rights_lang, rights, rights_url)`` from each language's first licence."""

    def aggregate_group(lang: Column, items: Column) -> Column:
        return record(
            rights_lang=lang,
            rights=items[0]["rights"],
            rights_url=items[0]["rightsURI"],
        )

    return group_elements(F.col("about.rightsList"), "lang", aggregate_group)


def sections_by_language() -> Column:
    """Return an array of ``(lang, sections)``, with descriptions as Markdown under type headings."""

    def format_section(item: Column) -> Column:
        return concat("# ", item["descriptionType"], "\n", item["description"])

    def aggregate_group(lang: Column, items: Column) -> Column:
        return record(
            lang=lang, sections=_join_lines(F.transform(items, format_section))
        )

    return group_elements(F.col("about.descriptions"), "lang", aggregate_group)


def all_keywords() -> Column:
    """Return all subjects in their original order, regardless of scheme."""
    return coalesce_to_empty("about.subjects.subject")


def keywords_by_scheme() -> Column:
    """Return a non-empty array of ``(scheme_key, keywords, vocabulary_name, vocabulary_url)``.

    A record can reference only one vocabulary per scheme. If a scheme has multiple URIs, only the
    subjects with the last listed URI are kept.
    """
    subjects = F.transform(
        "about.subjects",
        lambda item: record(
            scheme_key=F.coalesce(item["subjectScheme"], F.lit(DEFAULT_SCHEME)),
            scheme=item["subjectScheme"],
            uri=item["schemeURI"],
            subject=item["subject"],
        ),
    )

    def aggregate_group(scheme_key: Column, items: Column) -> Column:
        last = F.try_element_at(items, F.lit(-1))

        def matches_last_vocabulary(item: Column) -> Column:
            return item["scheme"].eqNullSafe(last["scheme"]) & item["uri"].eqNullSafe(
                last["uri"]
            )

        return record(
            scheme_key=scheme_key,
            keywords=coalesce_to_empty(
                F.filter(items, matches_last_vocabulary)["subject"]
            ),
            vocabulary_name=F.when(last["uri"].isNotNull(), last["scheme"]),
            vocabulary_url=last["uri"],
        )

    grouped = group_elements(subjects, "scheme_key", aggregate_group)
    placeholder = F.array(aggregate_group(F.lit(DEFAULT_SCHEME), subjects))
    return F.when(length("about.subjects") > 0, grouped).otherwise(placeholder)


def build_keyword_table(datasets: DataFrame) -> DataFrame:
    """Return one row per keyword scheme for each dataset with metadata."""
    rows = parse_dataset_metadata(datasets).select(
        "dataset_id", F.inline(keywords_by_scheme())
    )
    return rows.select(
        "dataset_id",
        "scheme_key",
        F.lit(KEYWORDS_TYPE).alias("keywords_type"),
        "keywords",
        "vocabulary_name",
        "vocabulary_url",
    )
