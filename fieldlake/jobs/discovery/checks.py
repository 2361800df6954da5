"""Validate discovery records before they are submitted to a national portal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import record
from fieldlake.jobs.discovery.records import POINT_OF_CONTACT

# Requirements of ISO 19115 and its national profiles, keyed by the error code reported on failure.
# West may exceed east because a bounding box can cross the antimeridian.
VALIDATION_RULES = {
    "no_title": r"title RLIKE r'\S'",
    "no_abstract": r"abstract RLIKE r'\S'",
    "no_language": r"language RLIKE r'\S'",
    "no_point_of_contact": f"map_contains_key(contacts, '{POINT_OF_CONTACT}')",
    "no_keywords": r"exists(flatten(map_values(keyword_sets).keywords), word -> word RLIKE r'\S')",
    "no_link": r"exists(map_values(links), link -> link.url RLIKE r'\S')",
    "bad_bounding_box": """abs(bbox[0]) <= 180 AND abs(bbox[2]) <= 180
                           AND -90 <= bbox[1] AND bbox[1] <= bbox[3] AND bbox[3] <= 90""",
}


def validate_records(records: DataFrame) -> DataFrame:
    """Return one ``(identifier, fault)`` row for each validation rule a record fails."""
    checks = (
        record(fault=code, is_met=F.expr(rule))
        for code, rule in VALIDATION_RULES.items()
    )
    results = records.select("identifier", F.inline(F.array(*checks)))
    return results.where("is_met IS NOT TRUE").drop("is_met")
