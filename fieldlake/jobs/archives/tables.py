"""Write converted archives as GeoParquet tables at the paths their discovery records link to.

Each dataset's schema is inferred independently from its own headers and values. Core columns keep
their names, and extension columns are named ``{file stem}__{name}``. A Spark writer supports only
one schema, so Spark handles joins, type inference and partitioning for all datasets together,
with rows stored as arrays of cells. Each task then writes its files with Arrow.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.geometry import BOUNDS, shapes_to_wkb
from fieldlake.functions.text_types import compatible_type_mask, preferred_type
from fieldlake.jobs.archives.conversion import Conversion
from fieldlake.jobs.archives.metadata import DATASET_FOLDER
from fieldlake.jobs.archives.unpacking import CORE_MEMBER_NO
from fieldlake.operators.columns import deduplicate_names
from fieldlake.operators.keyed import broadcast_if_small, skew_join
from fieldlake.session import materialize, task_count
from fieldlake.sinks.layout import COMPRESSION
from fieldlake.sinks.releases import STAGED, SUPERSEDED, address
from fieldlake.storage import (
    Location,
    escape_glob,
    new_run_id,
    task_file_system,
    task_output,
)

WGS84 = 4326
TEXT_BYTES_PER_FILE = 64 << 20

COMMON_COLUMNS = f"""dataset_id string, core_row bigint, extension_rows string, fid string,
    scientific_name string, geom binary, srid int,
    bbox struct<{", ".join(f"{name}: double" for name in BOUNDS)}>"""

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
}
_GEOPARQUET_METADATA = {
    "version": "1.0.0",
    "primary_column": "geom",
    "columns": {"geom": {"encoding": "WKB", "geometry_types": []}},
}
_SOURCE_COLUMNS = rf"""flatten(transform(members, m -> transform(m.header, (header, at) -> struct(
    m.member_no AS member_no,
    at AS position,
    header AS header,
    if(m.member_no = {CORE_MEMBER_NO}, '', regexp_replace(m.member, r'^.*/|\.[^./]*$', '') || '__') AS prefix,
    coalesce(types[array(m.member_no, at)], 'string') AS data_type
))))"""


def _infer_layouts(conversion: Conversion) -> DataFrame:
    """Infer the typed ``columns`` and number of output ``files`` for each converted dataset."""
    cells = conversion.lines.selectExpr(
        "path", "member_no", "posexplode(cells) AS (at, cell)"
    )
    column_types = (
        cells.where("cell <> ''")
        .groupBy("path", "member_no", "at")
        .agg(
            preferred_type(F.bit_and(compatible_type_mask(F.col("cell")))).alias("type")
        )
        .groupBy("path")
        .agg(
            F.expr(
                "map_from_entries(collect_list((array(member_no, at), type))) AS types"
            )
        )
    )
    row_bytes = "aggregate(members, 0D, (sum, m) -> sum + m.data_bytes / greatest(m.data_rows, 1))"
    with_row_counts = conversion.converted.join(
        conversion.row_counts, "dataset_id", "left"
    )
    return with_row_counts.join(column_types, "path", "left").selectExpr(
        "dataset_id",
        f"{_SOURCE_COLUMNS} AS columns",
        f"greatest(ceil(joined_rows * {row_bytes} / {TEXT_BYTES_PER_FILE}), 1) AS files",
    )


def join_extension_lines(conversion: Conversion) -> DataFrame:
    """Join each core row to every combination of its extension rows.

    ``cells`` holds one array per member. Core rows are dropped unless every extension has a match.
    Extensions are joined in reverse order, and each archive's core rows are unioned in just before
    the join with its last extension. This avoids shuffling cores without extensions and uses only
    inner joins, which let Spark split a skewed key on either side.
    """

    def select_core_rows(extension_count: int) -> DataFrame:
        cores = conversion.of_converted(conversion.cores).where(
            F.col("extensions") == extension_count
        )
        return cores.selectExpr(
            "path",
            "key",
            "struct(dataset_id, row_no, scientific_name, shape, cells) AS core",
            "CAST(array() AS array<struct<row_no: bigint, cells: array<string>>>) AS others",
        )

    (max_extensions,) = conversion.converted.selectExpr(
        "coalesce(max(size(members)), 1) - 1"
    ).first()
    joined = select_core_rows(max_extensions)
    for member_no in range(max_extensions, CORE_MEMBER_NO, -1):
        lines = conversion.extensions.where(
            f"member_no = {member_no} AND key IS NOT NULL"
        )
        matched = skew_join(
            joined, lines.select("path", "key", "row_no", "cells"), ["path", "key"]
        )
        extensions = "array_prepend(others, struct(row_no, cells)) AS others"
        joined = matched.selectExpr("path", "key", "core", extensions).union(
            select_core_rows(member_no - 1)
        )
    return joined.selectExpr(
        "core.dataset_id",
        "core.row_no AS core_row",
        "array_join(CAST(others.row_no AS array<string>), ',') AS extension_rows",
        "key AS fid",
        "core.scientific_name",
        "core.shape",
        "array_prepend(others.cells, core.cells) AS cells",
    )


def _elements_at(lists: pa.ListArray, position: int) -> pa.Array:
    offsets = lists.offsets.to_numpy()
    return lists.values.take(
        pa.array(offsets[:-1] + position, mask=np.diff(offsets) <= position)
    )


def _cast_cells(cells: pa.Array, data_type: str) -> pa.Array:
    cells = pc.if_else(pc.equal(cells, ""), None, cells)
    if data_type == "timestamp":
        cells = pc.replace_substring_regex(cells, r"(\.\d{6})\d+", r"\1")
        cells = pc.replace_substring_regex(cells, r"^(.{19}[.\d]*)$", r"\1Z")
    return cells.cast(ARROW_TYPES[data_type])


def _folder_name(dataset_id: str) -> str:
    return address(dataset_id.replace("/", "%2F"))


def _write_file(
    staging_uri: str, run: str, layout: pa.Table, rows: pa.Table
) -> pa.Table:
    """Write one part file, recording each source column's archive position in its field metadata."""
    (file_spec,) = layout.to_pylist()
    rows = rows.sort_by([("core_row", "ascending"), ("extension_rows", "ascending")])
    shapes, cells = (rows[name].combine_chunks() for name in ("shape", "cells"))
    common_cols = {
        name: rows[name]
        for name in rows.column_names
        if name not in ("shape", "cells", "file")
    }
    common_cols["geom"], common_cols["srid"] = shapes_to_wkb(shapes), pa.array(
        np.full(len(rows), WGS84, np.int32)
    )
    common_cols["bbox"] = pa.StructArray.from_arrays(
        [pc.struct_field(shapes, n) for n in BOUNDS], BOUNDS
    )

    source_cols = file_spec["columns"]
    member_cells = [
        _elements_at(cells, member_no)
        for member_no in range(source_cols[-1]["member_no"] + 1)
    ]
    fields = [pa.field(name, common_cols[name].type) for name in common_cols]
    arrays = list(common_cols.values())
    names = deduplicate_names(
        (column["prefix"] + column["header"] for column in source_cols), common_cols
    )
    for name, column in zip(names, source_cols):
        raw_values = _elements_at(member_cells[column["member_no"]], column["position"])
        arrays.append(_cast_cells(raw_values, column["data_type"]))
        source = {key: column[key] for key in ("member_no", "position", "header")}
        fields.append(
            pa.field(name, arrays[-1].type, metadata={"source": json.dumps(source)})
        )
    footer = {
        "geo": json.dumps(_GEOPARQUET_METADATA),
        "dataset_id": file_spec["dataset_id"],
    }
    table = pa.table(arrays, schema=pa.schema(fields, footer))

    filesystem, root = task_file_system(staging_uri)
    path = f"{root}/{_folder_name(file_spec['dataset_id'])}/part-{file_spec['file']:05d}-{run}.parquet"
    with task_output(filesystem, path) as stream:
        pq.write_table(table, stream, compression=COMPRESSION)
    return layout.select(["dataset_id"])


def _commit_staged_files(
    output: str, run: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Idempotently replace each dataset's files with this run's, retaining the superseded files."""
    filesystem, root = task_file_system(output)

    def move_files(source: str, target: str, from_current_run: bool) -> None:
        for file in filesystem.get_file_info(
            fs.FileSelector(source, allow_not_found=True)
        ):
            if (run in file.base_name) == from_current_run:
                filesystem.create_dir(target)
                filesystem.move(file.path, f"{target}/{file.base_name}")

    for batch in batches:
        for name in map(_folder_name, batch["dataset_id"].to_pylist()):
            published_dir = f"{root}/{DATASET_FOLDER}/{name}"
            move_files(
                published_dir,
                f"{root}/{SUPERSEDED}/{run}/{name}",
                from_current_run=False,
            )
            move_files(
                f"{root}/{STAGED}/{run}/{name}", published_dir, from_current_run=True
            )
        yield batch


def write_geometry_tables(conversion: Conversion, output: str) -> None:
    """Overwrite ``ipt/datasets/{id}.parquet`` for each converted dataset, leaving others unchanged.

    The geometry is the footprint, falling back to the point. All files are staged before any
    published path is modified.
    """
    layouts = materialize(_infer_layouts(conversion))
    run_id = new_run_id()
    location = Location(layouts.sparkSession, output)
    file_specs = layouts.withColumn("file", F.expr("explode(sequence(0L, files - 1))"))
    rows = skew_join(
        join_extension_lines(conversion),
        broadcast_if_small(layouts.drop("columns")),
        ["dataset_id"],
    ).withColumn("file", F.expr("pmod(xxhash64(core_row, extension_rows), files)"))
    by_file = file_specs.groupBy("dataset_id", "file").cogroup(
        rows.drop("files").groupBy("dataset_id", "file")
    )
    with (location / STAGED).temporary(run_id) as staging_dir:
        staging_uri = staging_dir.qualified()
        written = by_file.applyInArrow(
            lambda layout, file_rows: _write_file(
                staging_uri, run_id, layout, file_rows
            ),
            "dataset_id string",
        )
        staged = (
            materialize(written)
            .repartition(task_count(written), "dataset_id")
            .distinct()
        )
        committed = staged.mapInArrow(
            partial(_commit_staged_files, location.qualified(), run_id), staged.schema
        )
        committed.write.format("noop").mode("append").save()


def read_geometry_tables(spark: SparkSession, output: str) -> DataFrame:
    """Read the common columns from all harvested tables."""
    pattern = f"{escape_glob(output)}/{DATASET_FOLDER}/*.parquet"
    paths = [pattern] if Location(spark, pattern).matches_any() else []
    return spark.read.schema(COMMON_COLUMNS).parquet(*paths, recursiveFileLookup=True)


def read_harvested_occurrences(spark: SparkSession, output: str) -> DataFrame:
    """Read deduplicated occurrences from a previous harvest as input to the occurrence analyses."""
    rows = read_geometry_tables(spark, output)
    return rows.select("dataset_id", "core_row", "scientific_name", "bbox.*").distinct()
