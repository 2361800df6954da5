"""Parse the RSS feeds that list each archive server's datasets."""

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import split_part
from fieldlake.functions.xml_documents import element_text, read_xml
from fieldlake.operators.keyed import keep_last
from fieldlake.sources.folders import filter_files_by_glob

ITEM_ELEMENTS = {
    "title": "title",
    "link": "link",
    "guid": "guid",
    "dwca_url": "{*}dwca",
}
FEED_SCHEMA = (
    "array<struct<title: string, link: string, guid: string, dwca_url: string>>"
)


def _items(root: Element) -> list[dict]:
    return [
        {
            field: element_text(item.find(tag)) or None
            for field, tag in ITEM_ELEMENTS.items()
        }
        for item in root.iter("item")
    ]


def read_feed_items(files: DataFrame) -> DataFrame:
    """Return one row per feed item or malformed feed, with any validation error in ``problem``."""
    problem_expr = """CASE WHEN items IS NULL THEN 'the feed is not well-formed XML'
                      WHEN item.guid IS NULL THEN 'no guid'
                      WHEN contains(item.link, '=') IS NOT TRUE THEN 'no id in the link' END"""
    return (
        filter_files_by_glob(files, "feeds/*.xml")
        .select("path", read_xml(F.col("body"), _items, FEED_SCHEMA).alias("items"))
        .selectExpr("*", "posexplode_outer(items) AS (index, item)")
        .where("items IS NULL OR index IS NOT NULL")
        .selectExpr(
            "path AS feed_path",
            "index + 1 AS position",
            "item.*",
            f"{problem_expr} AS problem",
        )
    )


def parse_dataset_entries(items: DataFrame) -> DataFrame:
    """Return valid items, parsing the dataset id from the link and the version from the guid."""
    return items.where("problem IS NULL").select(
        "feed_path",
        "position",
        split_part(F.col("link"), "=", 1).alias("dataset_id"),
        F.replace(split_part(F.col("guid"), "/", 1), F.lit("v")).alias("version"),
        "title",
        "dwca_url",
    )


def get_latest_entries(items: DataFrame) -> DataFrame:
    """Return the ``title``, ``version`` and ``dwca_url`` of each dataset's last feed entry."""
    latest = keep_last(
        parse_dataset_entries(items), ["dataset_id"], ["feed_path", "position"]
    )
    return latest.select("dataset_id", "title", "version", "dwca_url")


def read_feed_datasets(files: DataFrame) -> DataFrame:
    """Read the datasets listed in the feed files; see :func:`get_latest_entries`."""
    return get_latest_entries(read_feed_items(files))
