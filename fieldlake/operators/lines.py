"""Explode one row per text file into one row per line, regardless of file size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.session import task_count

LINES_PER_BLOCK = 32


def explode_and_repartition_lines(files: DataFrame) -> DataFrame:
    """Explode the ``lines`` of each ``path`` into rows of ``line`` and 1-based ``line_no``.

    Lines are repartitioned across all tasks before they are processed. They are shuffled in blocks,
    so the file's other columns, such as its header, are not shuffled once per line.
    """
    block_starts_expr = (
        f"explode(sequence(1, greatest(size(lines), 1), {LINES_PER_BLOCK})) AS _start"
    )
    return (
        files.selectExpr("*", block_starts_expr)
        .withColumn("lines", F.slice("lines", F.col("_start"), LINES_PER_BLOCK))
        .repartition(task_count(files), "path", "_start")
        .selectExpr("*", "posexplode(lines) AS (_index, line)")
        .withColumn("line_no", F.col("_start") + F.col("_index"))
        .drop("lines", "_start", "_index")
    )
