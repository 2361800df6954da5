"""Discovery records: one nested document per dataset or resource, following the MCF schema.

A job supplies rows with these columns, and :func:`build_discovery_document` nests them:
``identifier``, ``title``, ``abstract``, ``language``, ``edition``, ``rights``, ``url``,
``created_at``, ``datestamp``, ``bbox``, ``hierarchy_level``, ``datatype``, ``content_type``, and
the maps ``keyword_sets``, ``links`` and ``contacts``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import record, struct_to_json
from fieldlake.jobs.discovery.iso import render_iso_xml
from fieldlake.jobs.discovery.outbox import RECORDS
from fieldlake.plans.documents import plan_records
from fieldlake.session import materialize
from fieldlake.sinks.documents import write_documents
from fieldlake.sinks.layout import repartition_if_skewed
from fieldlake.sinks.releases import Release, publish

POINT_OF_CONTACT = "pointOfContact"
KEYWORDS_TYPE = "theme"


def build_keyword_set(
    keywords: Column, vocabulary_name: Column, vocabulary_url: Column
) -> Column:
    """Build a ``keyword_sets`` map value. The vocabulary is null unless it has a URL."""
    vocabulary = F.when(
        vocabulary_url.isNotNull(), record(name=vocabulary_name, url=vocabulary_url)
    )
    return record(keywords_type=KEYWORDS_TYPE, keywords=keywords, vocabulary=vocabulary)


def link(
    url: Column,
    protocol: Column | str,
    name: Column | str,
    description: Column | str,
    function: str = "download",
) -> Column:
    """Build a ``links`` map value."""
    return record(
        url=url, type=protocol, name=name, description=description, function=function
    )


def contact(
    role: Column | str,
    name: Column,
    organization: Column | str,
    email: Column | str,
    website: Column | str | None = None,
    city: str | None = None,
    country: str | None = None,
) -> Column:
    """Build a ``contacts`` map value."""
    optional_fields = {"url": website, "city": city, "country": country}
    string_cols = {
        field: F.lit(value).cast("string") for field, value in optional_fields.items()
    }
    return record(
        role=role,
        individualname=name,
        organization=organization,
        email=email,
        **string_cols,
    )


def build_discovery_document() -> Column:
    """Build the MCF document as a single struct column."""
    return record(
        mcf=record(version=1.0),
        metadata=record(
            identifier=F.col("identifier"),
            language="en",
            language_alternate="no",
            charset="utf8",
            hierarchylevel=F.col("hierarchy_level"),
            datestamp=F.col("datestamp"),
            dataseturi=F.col("url"),
        ),
        identification=F.struct(
            "title",
            "abstract",
            "language",
            "edition",
            "rights",
            "url",
            F.lit("None").alias("fee"),
            F.lit("completed").alias("status"),
            record(creation=F.col("created_at"), revision=F.col("datestamp")).alias(
                "dates"
            ),
            record(spatial=F.array(record(bbox=F.col("bbox"), crs=4326))).alias(
                "extents"
            ),
            F.col("keyword_sets").alias("keywords"),
        ),
        content_info=record(
            type=F.col("content_type"), dimensions=F.array().cast("array<string>")
        ),
        spatial=record(datatype=F.col("datatype"), geomtype="point"),
        distribution=F.col("links"),
        contact=F.col("contacts"),
    )


def store_records(
    records: DataFrame,
    output_dir: str,
    reports_dir: str,
    live_files: DataFrame | None,
    **extra_reports: DataFrame,
) -> Release:
    """Write each record to its ``path`` as ISO 19139 XML.

    Overwrites two tables in ``reports_dir``: ``records``, with each record's ``xml`` and JSON
    ``document``, and ``not_stored``, with the records that have no path or failed to write. If the
    metadata server's ``live_files`` are provided, also publishes the ``plan`` table for syncing
    that server.
    """
    document = F.col("document")
    # XML is several times the size of its record, so do any repartitioning before rendering.
    rendered = materialize(
        repartition_if_skewed(materialize(records))
        .withColumn("document", build_discovery_document())
        .withColumns(
            {"document": struct_to_json(document), "xml": render_iso_xml(document)}
        )
        .drop("keyword_sets", "links", "contacts")
    )
    files = rendered.selectExpr("identifier", "path", "xml AS content")
    write_results = write_documents(files, output_dir, deal_out=False)
    tables = {
        "records": rendered,
        "not_stored": write_results.where("error IS NOT NULL"),
    }
    if live_files is not None:
        desired_records = rendered.selectExpr("identifier AS id", "xml AS document")
        tables["plan"] = plan_records(desired_records, RECORDS.live(live_files))
    return publish(reports_dir, tables | extra_reports)
