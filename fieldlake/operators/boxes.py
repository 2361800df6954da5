"""Count the points in each bounding box without joining points to boxes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.operators.ordered import sum_before
from fieldlake.session import materialize, materialize_with_counts, task_count

_DIGIT_BITS = 3
_FAN_OUT = 1 << _DIGIT_BITS

# Four band levels: each task sorts about 115,000 rows, whether point positions or edges.
STRIPS_PER_BLOCK = _FAN_OUT**4
# Above this many point positions per edge, a block has too few edges to justify its shuffle.
MAX_POSITIONS_PER_EDGE = _FAN_OUT**3


def _band_rows(strips: DataFrame, last_strip: int) -> DataFrame:
    """At each level, assign edge endpoints to the bands on their left and points to their own band."""
    max_shift = max(last_strip.bit_length() - 1, 0)
    current_band = F.expr("shiftright(strip, shift)")
    digit = current_band % _FAN_OUT
    left_siblings = F.when(
        digit > 0, F.sequence(current_band - digit, current_band - 1)
    )
    is_probed = (digit < _FAN_OUT - 1) & (
        current_band < F.expr(f"shiftright({last_strip}, shift)")
    )
    bands = F.when(F.col("side") != 0, left_siblings).when(
        is_probed, F.array(current_band)
    )
    return (
        strips.selectExpr(
            "*", f"explode(sequence(0, {max_shift}, {_DIGIT_BITS})) AS shift"
        )
        .withColumn("band", F.explode(bands))
        .withColumn("end", F.expr("explode(if(side = 0, array(0), array(-1, 1)))"))
        .withColumn("y", F.expr("if(end = 0, y, if(end < 0, ymin, ymax))"))
    )


def _count_across_blocks(blocks: DataFrame, last_block: int, box_key: str) -> DataFrame:
    """Count the points ``below`` each edge endpoint in bands of whole blocks, of unbounded size."""
    strips = blocks.withColumn("strip", F.col("block"))
    banded_points = (
        _band_rows(strips.where("side = 0"), last_block)
        .groupBy("shift", "band", "y", "end")
        .agg(F.sum("weight").alias("weight"))
    )
    probes = _band_rows(strips.where("side <> 0"), last_block).select(
        box_key, "side", "shift", "band", "y", "end"
    )
    totals = sum_before(
        probes.unionByName(banded_points, allowMissingColumns=True),
        ["shift", "band"],
        ["y", "end", box_key],
        F.col("weight"),
        "below",
    )
    return totals.select(box_key, "side", "end", "below")


def _count_within_blocks(blocks: DataFrame, last_strip: int, box_key: str) -> DataFrame:
    """Count the points ``below`` each edge endpoint in its block's bands, each block in one task."""
    banded = _band_rows(blocks.repartitionById(task_count(blocks), "block"), last_strip)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    points_below = F.sum("weight").over(
        preceding_window.partitionBy("band", "shift", "block").orderBy("y", "end")
    )
    return banded.select(
        box_key, "side", "end", F.zeroifnull(points_below).alias("below")
    )


def count_points_in_boxes(
    boxes: DataFrame,
    points: DataFrame,
    box_key: str,
    strips_per_block: int = STRIPS_PER_BLOCK,
) -> DataFrame:
    """Return ``(box_key, points)`` counts for boxes ``xmin, ymin, xmax, ymax`` and points ``x, y``.

    Box bounds are inclusive. This is a counting range tree (Bentley, 1980), implemented with
    distributed sorts. The vertical edges of all boxes split the plane into numbered strips, and
    strips are grouped into bands of 1, 8, 64, ... strips. A point lies in one band per level, and
    the area to the left of an edge decomposes into a few whole bands. With each band's points
    sorted by y, its contribution to a box is the difference of two running totals.

    Every eighth distinct point position also starts a strip, which bounds the size of a block of
    strips. Bands within a block are built locally in its task; only bands of whole blocks are
    shuffled.

    The cost is O((points + boxes) * log(boxes)), regardless of box size, box overlap or the number
    of points at the same position.
    """
    point_counts = points.groupBy("x", "y").agg(F.count("*").alias("weight"))
    # For equal x, ``side`` sorts left edges before points and right edges after them.
    edges = boxes.selectExpr(
        box_key, "ymin", "ymax", "stack(2, xmin, -1, xmax, 1) AS (x, side)"
    )
    sweep_events = edges.unionByName(
        point_counts.withColumn("side", F.lit(0)), allowMissingColumns=True
    )
    is_edge = F.col("side") != 0
    sweep_events, counts = materialize_with_counts(
        sweep_events, edges=is_edge, places=~is_edge
    )
    positions_per_strip = _FAN_OUT
    if counts["places"] > MAX_POSITIONS_PER_EDGE * counts["edges"]:
        # Start strips only at edges, and use one strip per block.
        positions_per_strip = counts["places"] + 1
        strips_per_block = 1
    last_strip = counts["edges"] + counts["places"] // positions_per_strip
    step = F.when(is_edge, positions_per_strip).otherwise(1)
    indexed_events = sum_before(
        sweep_events, [], ["x", "side", "y", box_key], step, "position"
    )
    # Assign each edge to the strip that it starts.
    strip_expr = f"(position DIV {positions_per_strip} + abs(side))"
    blocks = materialize(
        indexed_events.selectExpr(
            *sweep_events.drop("x").columns,
            f"int({strip_expr} DIV {strips_per_block}) AS block",
            f"{strip_expr} % {strips_per_block} AS strip",
        )
    )
    totals = _count_across_blocks(blocks, last_strip // strips_per_block, box_key)
    if strips_per_block > 1:
        last_strip_in_block = min(last_strip, strips_per_block - 1)
        totals = totals.unionByName(
            _count_within_blocks(blocks, last_strip_in_block, box_key)
        )
    totals_by_box = totals.where("end <> 0").groupBy(box_key)
    return totals_by_box.agg(F.expr("sum(side * end * below) AS points"))
