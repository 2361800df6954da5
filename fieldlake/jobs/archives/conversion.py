"""Unpack the archives listed in the feeds and validate them for conversion to geometry tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.geometry import BOUNDS, from_wkt, point_shape
from fieldlake.functions.text import to_number
from fieldlake.jobs.archives.unpacking import CORE_MEMBER_NO, split_blocks, unpack
from fieldlake.operators.keyed import broadcast_if_small, skew_join
from fieldlake.session import materialize, stage_as_parquet
from fieldlake.sources.folders import filter_files_by_glob

# Darwin Core terms for an occurrence's location and scientific name.
LONGITUDE = "decimalLongitude"
LATITUDE = "decimalLatitude"
FOOTPRINT = "footprintWKT"
SCIENTIFIC_NAME = "scientificName"
TERMS = (LONGITUDE, LATITUDE, FOOTPRINT, SCIENTIFIC_NAME)

_ARCHIVE_PATH_EXPR = """if(dwca_url <> '' AND version <> '',
                      'archives/' || dataset_id || '-v' || version || '.zip', NULL)"""
_FAILURE_EXPR = f"""coalesce(
    error,
    if(array_contains(members[0].header, '{LONGITUDE}')
       AND array_contains(members[0].header, '{LATITUDE}') OR members IS NULL,
       NULL, 'the core has no coordinate columns'),
    'unreadable coordinate or footprint in core row ' || first_bad_row
)"""
_STATUS_EXPR = """CASE WHEN path IS NULL THEN 'no_archive'
                  WHEN failure IS NOT NULL THEN 'failed'
                  WHEN members IS NULL THEN 'missing'
                  ELSE 'converted' END"""


@dataclass(frozen=True)
class Conversion:
    """The unpacked archives of a set of datasets, with the archive ``path`` as the join key.

    ``datasets`` contains each dataset's ``data_status`` (``no_archive``, ``missing``, ``failed`` or
    ``converted``), ``failure`` reason and archive ``members``. ``lines`` contains the ``key`` and
    ``cells`` of every row in the unpacked archives.
    """

    datasets: DataFrame
    lines: DataFrame

    @property
    def cores(self) -> DataFrame:
        """Rows from the core files, which also have a ``scientific_name`` and a ``shape``."""
        return self.lines.where("part = 'core'")

    @property
    def extensions(self) -> DataFrame:
        """Rows from the extension files."""
        return self.lines.where("part = 'extension'")

    @property
    def row_counts(self) -> DataFrame:
        """Total ``joined_rows`` per converted dataset, omitting datasets with no joined rows."""
        by_dataset = occurrences(self).groupBy("dataset_id")
        return by_dataset.agg(F.sum("joined_rows").alias("joined_rows"))

    @property
    def converted(self) -> DataFrame:
        """Datasets whose archive passed validation."""
        return self.datasets.where("data_status = 'converted'")

    @cached_property
    def _sound_archives(self) -> DataFrame:
        valid_archives = self.converted.selectExpr(
            "path", "dataset_id", "size(members) - 1 AS extensions"
        )
        return broadcast_if_small(valid_archives)

    def of_converted(self, df: DataFrame) -> DataFrame:
        """Filter to rows of valid archives, adding ``dataset_id`` and the ``extensions`` count."""
        return skew_join(df, self._sound_archives, ["path"])


def _read_archives(archives: DataFrame) -> DataFrame:
    """Read each archive's summary and rows; ``is_bad`` flags unparseable core row locations."""
    parsed_columns = {
        "x": to_number(F.col(LONGITUDE)),
        "y": to_number(F.col(LATITUDE)),
        "footprint": from_wkt(F.col(FOOTPRINT)),
    }
    parse_failed_expr = " OR ".join(
        f"{raw} IS NOT NULL AND {parsed} IS NULL"
        for raw, parsed in zip(TERMS, parsed_columns)
    )
    part_expr = f"if(member_no IS NULL, 'summary', if(member_no = {CORE_MEMBER_NO}, 'core', 'extension'))"
    lines = split_blocks(unpack(archives), TERMS)
    return compute_once(lines, **parsed_columns).select(
        *lines.drop(*TERMS).columns,
        F.col(SCIENTIFIC_NAME).alias("scientific_name"),
        F.coalesce("footprint", point_shape(F.col("x"), F.col("y"))).alias("shape"),
        F.expr(parse_failed_expr).alias("is_bad"),
        F.expr(part_expr).alias("part"),
    )


def convert_archives(datasets: DataFrame, files: DataFrame) -> Conversion:
    """Unpack the listed version of each dataset's archive once, isolating failures per dataset."""
    requested = materialize(datasets.withColumn("path", F.expr(_ARCHIVE_PATH_EXPR)))
    paths = broadcast_if_small(requested.select("path"))
    archives = filter_files_by_glob(files, "archives/*.zip").join(
        paths, "path", "left_semi"
    )
    staged = stage_as_parquet(_read_archives(archives), "part")
    bad_rows = staged.where("part = 'core' AND is_bad")
    first_bad_rows = bad_rows.groupBy("path").agg(
        F.min("row_no").alias("first_bad_row")
    )
    summaries = staged.where("part = 'summary'").select("path", "members", "error")
    unpack_results = summaries.join(first_bad_rows, "path", "left")
    statuses = materialize(
        skew_join(requested, unpack_results, ["path"], "left")
        .withColumn("failure", F.expr(_FAILURE_EXPR))
        .withColumn("data_status", F.expr(_STATUS_EXPR))
        .drop("error", "first_bad_row")
    )
    return Conversion(
        statuses, staged.where("part <> 'summary'").drop("members", "error")
    )


def occurrences(conversion: Conversion) -> DataFrame:
    """Return core rows with a match in every extension, with the join fan-out as ``joined_rows``.

    Extension rows are pre-aggregated to counts per key, so duplicate keys cause no row explosion.
    """
    match_counts = (
        conversion.extensions.where("key IS NOT NULL")
        .groupBy("path", "key", "member_no")
        .count()
        .groupBy("path", "key")
        .agg(F.collect_list("count").alias("matches"))
    )
    return (
        skew_join(
            conversion.of_converted(conversion.cores),
            match_counts,
            ["path", "key"],
            "left",
        )
        .where("coalesce(array_size(matches), 0) = extensions")
        .selectExpr(
            "dataset_id",
            "row_no AS core_row",
            "scientific_name",
            *(f"shape.{name}" for name in BOUNDS),
            "coalesce(aggregate(matches, 1L, (rows, n) -> rows * n), 1L) AS joined_rows",
        )
    )
