"""Build discovery records and map-server collections from harvested datasets' EML documents."""

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.geometry import BOUNDS
from fieldlake.functions.text import concat, to_number
from fieldlake.functions.xml_documents import element_text, plain_text, read_xml
from fieldlake.jobs.discovery.collections import (
    build_collection_config,
    build_feature_provider,
    publish_collections,
    gdal_http_path,
)
from fieldlake.jobs.discovery.records import (
    POINT_OF_CONTACT,
    contact,
    build_keyword_set,
    link,
    store_records,
)
from fieldlake.session import materialize
from fieldlake.settings import DEFAULT_PUBLISHER, Publisher
from fieldlake.sinks.releases import Release
from fieldlake.sources.folders import file_stem, filter_files_by_glob

DATASET_FOLDER = "ipt/datasets"
RECORD_PREFIX = "ipt__"

# Coordinate reference systems in which features are served. The first is the storage CRS.
CRS_URIS = (
    "http://www.opengis.net/def/crs/OGC/1.3/CRS84",
    "http://www.opengis.net/def/crs/EPSG/0/4326",
)

_PEOPLE_SCHEMA = "array<struct<name: string, organization: string, email: string>>"
EML_SCHEMA = f"""struct<
    title: string, language: string, rights: string, creators: {_PEOPLE_SCHEMA}, contacts: {_PEOPLE_SCHEMA},
    paragraphs: array<string>, keywords: array<string>, box: array<string>
>"""


def _parse_person(party: Element) -> dict:
    name_parts = (
        element_text(party.find(f"individualName/{tag}"))
        for tag in ("givenName", "surName")
    )
    return {
        "name": " ".join(part for part in name_parts if part is not None),
        "organization": element_text(party.find("organizationName")),
        "email": element_text(party.find("electronicMailAddress")),
    }


def _parse_dataset(root: Element) -> dict:
    dataset = next(root.iterfind("dataset"), Element("dataset"))
    coverage = next(dataset.iter("geographicCoverage"), Element("geographicCoverage"))
    sides = ("west", "south", "east", "north")
    return {
        "title": element_text(dataset.find("title")),
        "language": element_text(dataset.find("language")),
        "rights": element_text(dataset.find("intellectualRights")),
        "creators": [_parse_person(party) for party in dataset.iterfind("creator")],
        "contacts": [_parse_person(party) for party in dataset.iterfind("contact")],
        "paragraphs": [
            element_text(para) for para in dataset.iterfind("abstract/para")
        ],
        "keywords": [
            element_text(keyword) for keyword in dataset.iterfind("keywordSet/keyword")
        ],
        "box": [
            element_text(coverage.find(f".//{side}BoundingCoordinate"))
            for side in sides
        ],
    }


def read_metadata(datasets: DataFrame, files: DataFrame) -> DataFrame:
    """Add each dataset's ``metadata_status`` (missing, failed or ok) and its parsed ``eml``.

    ``bbox`` is the first declared geographic coverage, or null unless all four bounds are numeric.
    """
    documents = compute_once(
        filter_files_by_glob(files, "eml/*.xml"),
        eml=read_xml(F.col("body"), _parse_dataset, EML_SCHEMA),
    ).select(file_stem().alias("dataset_id"), "modified_at", "eml")
    bounds = F.transform("eml.box", lambda text: to_number(text))
    return datasets.join(documents, "dataset_id", "left").withColumns(
        {
            "metadata_status": F.expr(
                "if(modified_at IS NULL, 'missing', if(eml IS NULL, 'failed', 'ok'))"
            ),
            "bbox": F.when(F.forall(bounds, lambda bound: bound.isNotNull()), bounds),
            "abstract": F.when(
                F.size("eml.paragraphs") > 0, F.array_join("eml.paragraphs", "\n")
            ),
            "keywords": F.sort_array(
                F.array_distinct(F.array_remove("eml.keywords", ""))
            ),
        }
    )


def build_public_url(extension: str, publisher: Publisher) -> Column:
    """Build the public URL of a dataset's table (``parquet``) or record (``xml``)."""
    return concat(
        f"{publisher.store_url}/{DATASET_FOLDER}/", F.col("dataset_id"), f".{extension}"
    )


def _build_contacts(publisher: Publisher) -> Column:
    """Build a map of creators and the owner (the first contact, with the publisher's details)."""

    def build_creator_entry(person: Column, index: Column) -> Column:
        key = F.when(index == 0, "originator").otherwise(
            concat("originator_", index + 1)
        )
        details = (person[field] for field in ("name", "organization", "email"))
        return F.struct(key, contact("originator", *details))

    def build_owner_entry(person: Column) -> Column:
        details = publisher.organization, publisher.email, publisher.website
        details += publisher.city, publisher.country
        return F.struct(
            F.lit(POINT_OF_CONTACT), contact("owner", person["name"], *details)
        )

    owners = F.transform(F.slice("eml.contacts", 1, 1), build_owner_entry)
    return F.map_from_entries(
        F.concat(owners, F.transform("eml.creators", build_creator_entry))
    )


def _links() -> Column:
    links_by_key = {
        "geoparquet": link(
            F.col("geoparquet_url"), "FILE:GEO", "GeoParquet", "GeoParquet"
        ),
        "file": link(
            F.col("archive_url"),
            "WWW:LINK",
            "DarwinCore Archive",
            "DarwinCore archive",
            "information",
        ),
        "features": link(
            F.col("features_url"), "OGCFeat", "OGC API Feature", "OGC REST API"
        ),
    }
    links = F.map_from_arrays(
        F.lit(list(links_by_key)), F.array(*links_by_key.values())
    )
    return F.map_filter(links, lambda _, value: value["url"].isNotNull())


def archive_records(
    metadata: DataFrame, publisher: Publisher = DEFAULT_PUBLISHER
) -> DataFrame:
    """Build a discovery record for each dataset whose metadata parsed successfully."""
    identifier = concat(RECORD_PREFIX, F.col("dataset_id"))
    has_contact = F.size("eml.contacts") > 0
    map_server_url = F.lit(publisher.map_server_url).cast("string")
    archive_url = concat(
        f"{publisher.archive_server_url}/archive.do?r=", F.col("dataset_id")
    )
    columns = {
        "identifier": identifier,
        "title": F.col("eml.title"),
        "creators": F.col("eml.creators.name"),
        "contact_name": F.get("eml.contacts", 0)["name"],
        "contact_organization": F.when(has_contact, publisher.organization),
        "contact_email": F.when(has_contact, publisher.email),
        "geoparquet_url": build_public_url("parquet", publisher),
        "archive_url": archive_url,
        "features_url": concat(
            map_server_url, "/collections/", identifier, "/items?f=json"
        ),
        "path": concat(f"{DATASET_FOLDER}/", F.col("dataset_id"), ".xml"),
        "url": archive_url,
        "language": F.col("eml.language"),
        "rights": F.col("eml.rights"),
        "edition": F.col("version"),
        "created_at": F.lit(None).cast("timestamp"),
        "datestamp": F.col("modified_at"),
        "hierarchy_level": F.lit("dataset"),
        "datatype": F.lit("vector"),
        "content_type": F.lit("feature_catalogue"),
        "contacts": _build_contacts(publisher),
    }
    null_string = F.lit(None).cast("string")
    keywords = build_keyword_set(F.col("keywords"), null_string, null_string)
    return (
        metadata.where("metadata_status = 'ok'")
        .select(
            *(value.alias(name) for name, value in columns.items()),
            "abstract",
            "bbox",
            F.create_map(F.lit("default"), keywords).alias("keyword_sets"),
        )
        .withColumn("links", _links())
    )


def publish_archive_records(
    metadata: DataFrame,
    output: str,
    live_files: DataFrame | None = None,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> Release:
    """Write an ISO 19139 record per dataset and report metadata files that failed to parse."""
    metadata = materialize(metadata)
    malformed_files = metadata.where("metadata_status = 'failed'").selectExpr(
        "dataset_id", "'eml/' || dataset_id || '.xml' AS path"
    )
    records = archive_records(metadata, publisher)
    reports_path = f"{output}/archive_records"
    return store_records(
        records, output, reports_path, live_files, unreadable_metadata=malformed_files
    )


def archive_collections(
    metadata: DataFrame, publisher: Publisher = DEFAULT_PUBLISHER
) -> DataFrame:
    """Build a collection for each dataset with parsed metadata; bounds are null if undeclared."""
    provider = build_feature_provider(
        "fid", "Parquet", storage_crs=F.lit(CRS_URIS[0]), crs=F.lit(list(CRS_URIS))
    )
    collections = metadata.where("metadata_status = 'ok'").select(
        concat(RECORD_PREFIX, F.col("dataset_id")).alias("id"),
        F.col("dataset_id").alias("layer"),
        "title",
        F.col("abstract").alias("description"),
        "keywords",
        *(F.col("bbox")[index].alias(name) for index, name in enumerate(BOUNDS)),
        gdal_http_path(build_public_url("parquet", publisher)).alias("source"),
    )
    return collections.withColumn("config", build_collection_config(provider))


def publish_archive_collections(
    metadata: DataFrame,
    files: DataFrame,
    output: str,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> Release:
    """Write the collection configs and a change plan relative to the map server's ``files``."""
    collections = archive_collections(metadata, publisher)
    return publish_collections(collections, files, f"{output}/archive_collections")


def extract_search_texts(files: DataFrame) -> DataFrame:
    """Return each metadata document's single-line text for full-text search, and its word count."""
    texts = filter_files_by_glob(files, "eml/*.xml").select(
        "path", plain_text(F.col("body")).alias("any_text")
    )
    return texts.withColumn("words", F.regexp_count("any_text", F.lit("[^ ]+")))
