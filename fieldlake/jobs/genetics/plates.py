"""Parse the genotyping instrument's reports, one per plate.

A report consists of blocks separated by blank lines. The third block has two title lines followed
by a table: well position, sample id, and one call such as ``A:G`` per gene.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.text import blank_to_null, split_part
from fieldlake.jobs.genetics.alleles import NO_CALL, encode_allele
from fieldlake.operators.lines import explode_and_repartition_lines
from fieldlake.session import run_concurrently, task_count
from fieldlake.sinks.partitioned import Folder, FolderTable, bucket_of
from fieldlake.sinks.releases import open_release, publish
from fieldlake.storage import Location

CALLS_BLOCK = 2
TITLE_LINES = 2
CONTROL_SAMPLE = "NTC"


def _parse_report_tables(files: DataFrame) -> DataFrame:
    """Extract each report's ``header`` (null if the file ends before it) and sample ``lines``."""
    block = split_part(F.replace("body", F.lit("\r")), "\n\n", CALLS_BLOCK)
    return compute_once(files, block=F.split(block, "\n")).selectExpr(
        "path",
        f"split(nullif(get(block, {TITLE_LINES}), ''), ',') AS header",
        f"slice(block, {TITLE_LINES + 2}, size(block)) AS lines",
    )


def rejected_reports(files: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each file that has no calls table."""
    rejected = _parse_report_tables(files).where("header IS NULL")
    return rejected.selectExpr("path", "'no table of calls' AS rejection")


def parse_plate_calls(files: DataFrame) -> DataFrame:
    """Return one row per sample line and call, excluding control wells. Supports streaming."""

    def parse_allele(position: int) -> Column:
        code = encode_allele(F.substring("call", position, 1))
        return F.when(F.lower("call") == "no call", NO_CALL).otherwise(code)

    lines = explode_and_repartition_lines(_parse_report_tables(files))
    return (
        compute_once(lines, cells=F.split("line", ","))
        .where(~F.get("cells", 1).isin("", CONTROL_SAMPLE))
        .selectExpr("*", "posexplode(cells) AS (cell_no, call)")
        .where("cell_no >= 2 AND cell_no < size(header) AND call <> ''")
        .select(
            "path",
            "line_no",
            F.expr("cell_no - 1 AS column_no"),
            blank_to_null(F.get("cells", 0)).alias("position"),
            F.get("cells", 1).alias("genlab_id"),
            F.get("header", "cell_no").alias("gene"),
            parse_allele(1).alias("alle1"),
            parse_allele(3).alias("alle2"),
        )
    )


def convert_reports(
    files: DataFrame, output_dir: str, buckets: int | None = None
) -> FolderTable:
    """Write the reports' calls to ``{output_dir}/calls``, replacing only those reports' rows.

    Reports are hashed into ``buckets`` partitions, by default one per task of the first run. New
    reports are appended, and reprocessing a report rewrites its bucket. A report is keyed by
    ``path``, and stays in ``rejected_reports`` until a valid version of it is converted.
    """
    calls_dir = Location(files.sparkSession, output_dir) / "calls"
    bucket = bucket_of("path", calls_dir, buckets or task_count(files)).alias(
        "report_bucket"
    )
    calls = parse_plate_calls(files).select("*", bucket)
    table = Folder(output_dir).table("calls", calls, ["report_bucket"])
    rejected, previous_release = rejected_reports(files), open_release(
        files.sparkSession, output_dir
    )
    if "rejected_reports" in previous_release.tables:
        still_rejected = previous_release["rejected_reports"].join(
            files.select("path"), "path", "left_anti"
        )
        rejected = rejected.unionByName(still_rejected)
    writes = [
        lambda: table.replace_groups(calls, files.select("path", bucket)),
        lambda: publish(output_dir, {"rejected_reports": rejected}),
    ]
    run_concurrently(files.sparkSession, writes)
    return table


def summarize_reports(calls: DataFrame) -> DataFrame:
    """Count each report's samples and genes, and its total, failed and unreadable calls."""
    return calls.groupBy("path").agg(
        F.count_distinct("line_no").alias("samples"),
        # The set is bounded by the number of columns in the report's header.
        F.size(F.collect_set("column_no")).cast("bigint").alias("genes"),
        F.count("*").alias("total_calls"),
        F.expr(f"count_if(alle1 = {NO_CALL} AND alle2 = {NO_CALL}) AS no_calls"),
        F.expr("count_if(alle1 IS NULL OR alle2 IS NULL) AS unreadable_calls"),
    )
