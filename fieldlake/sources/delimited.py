"""Read large, unquoted TSV files with a header row using a declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.functions.text import blank_to_null, lookup
from fieldlake.functions.text_types import compatible_type_mask, preferred_type
from fieldlake.operators.columns import deduplicate_names

# Database dump text format: distinguishes null from the empty string and round-trips any value.
ESCAPED_NULL = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def escape_cell(value: Column) -> Column:
    """Encode a value as a TSV cell that :func:`read_tab_separated` decodes with ``escaped=True``."""
    text = value.cast("string")
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(ESCAPED_NULL))


def _unescape_cell(cell: Column) -> Column:
    unescape_map = {escape: character for character, escape in ESCAPES.items()}
    tokens = F.regexp_extract_all(cell, F.lit(r"(?s)\\.?|[^\\]+"), 0)
    decoded = F.transform(
        tokens, lambda token: F.coalesce(lookup(unescape_map, token), token)
    )
    return F.when(~cell.contains("\\"), cell).when(
        cell != ESCAPED_NULL, F.array_join(decoded, "")
    )


def read_tab_separated(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Read TSV data, matching declared columns by name and inferring other types from all rows.

    ``path`` is a file or a directory of part files with identical headers. ``aliases`` maps
    alternative header names to declared names. Quotes and spaces are preserved. Empty cells are
    null unless ``escaped`` is set. The read fails if a cell cannot be cast to its type or the
    header lacks the first declared column.
    """
    lines_df = spark.read.text(path)
    header_line = (lines_df.where("_metadata.file_block_start = 0").first() or [""])[0]
    header = [(aliases or {}).get(name, name) for name in header_line.split("\t")]
    declared_schema = StructType.fromDDL(schema)
    if declared_schema.names[0] not in header:
        raise ValueError(f"{path} has no column {declared_schema.names[0]}")
    decode = _unescape_cell if escaped else blank_to_null
    cells = [decode(F.get("cells", index)) for index in range(len(header))]
    cells_df = lines_df.where(~F.col("value").isin(header_line, "")).select(
        F.split("value", "\t").alias("cells")
    )
    positions = {
        name: header.index(name) for name in declared_schema.names if name in header
    }
    columns = [
        (cells[positions[f.name]] if f.name in positions else F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in declared_schema
    ]
    if extra_positions := [
        index for index in range(len(header)) if index not in positions.values()
    ]:
        types_df = cells_df.agg(
            *(
                preferred_type(F.bit_and(compatible_type_mask(cells[i])))
                for i in extra_positions
            )
        )
        extra_names = deduplicate_names(
            (header[i] for i in extra_positions), declared_schema.names
        )
        for i, data_type, name in zip(extra_positions, types_df.first(), extra_names):
            columns.append(cells[i].cast(data_type).alias(name))
    return cells_df.select(*columns)
