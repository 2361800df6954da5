"""Hive-partitioned Parquet tables (``column=value`` directories) for high-cardinality keys.

Spark's built-in writer and reader spend milliseconds per file, and commit and list all partitions
in a single process. Here, tasks write and read the files through Arrow, and a hidden manifest table
alongside the data lists the files. The output is compatible with any Parquet reader.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.operators.columns import column
from fieldlake.session import task_count
from fieldlake.sinks.layout import COMPRESSION, repartition_for_write
from fieldlake.storage import (
    Location,
    escape_glob,
    require_folder,
    task_file_system,
    task_output,
    write_unpublished,
)

_FILE_LIST = "_files/list"
_FILE_LIST_SCHEMA = "path string, keys array<string>"
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_BATCH_BYTES, _BATCH_PIECES = 4 << 20, 256
_SMALL_FILE_ROWS = 256
_SMALL_FILE_BYTES = 256 << 10


def _is_executor_accessible(table: Location) -> bool:
    try:
        files, root = task_file_system(table.qualified())
        files.get_file_info(root)
    except (OSError, pa.ArrowException):
        return False
    return True


def _partition_dir_name(key: str, text: str | None) -> str:
    parts = key, text or "__HIVE_DEFAULT_PARTITION__"
    return "=".join(
        _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in parts
    )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for partition, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield partition, batch.slice(start, end - start)


def _open_input_file(files: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a file for reading, fetching small files in one request instead of one per column."""
    stream = files.open_input_file(path)
    if stream.size() > _SMALL_FILE_BYTES:
        return stream
    with stream:
        return pa.BufferReader(stream.read_at(stream.size(), 0))


def _write_parquet(
    chunks: Iterable[pa.RecordBatch], stream: pa.NativeFile, is_small: bool
) -> None:
    """Write the ``row`` structs of the chunks to a single Parquet file.

    Small files skip statistics and dictionary encoding, which would double their size without
    speeding up reads.
    """
    batches = (pa.RecordBatch.from_struct_array(chunk["row"]) for chunk in chunks)
    first_batch = next(batches)
    with pq.ParquetWriter(
        stream,
        first_batch.schema,
        compression=COMPRESSION,
        store_schema=False,
        use_dictionary=not is_small,
        write_statistics=not is_small,
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def write_partition_dirs(rows: DataFrame, table: Location, keys: Sequence[str]) -> None:
    """Write a new table partitioned by ``keys``. It must not be read until this returns.

    Large partitions are split across tasks, and a retried task overwrites its own files. Falls
    back to Spark's writer on file systems that only Hadoop can access.
    """
    clustered_df = repartition_for_write(rows, keys)
    if not _is_executor_accessible(table):
        clustered_df.write.partitionBy(*keys).parquet(
            table.uri, compression=COMPRESSION
        )
        return
    table.make_folder()
    uri = table.qualified()
    manifest_schema = to_arrow_schema(StructType.fromDDL(_FILE_LIST_SCHEMA))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = task_file_system(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.{COMPRESSION}.parquet"

        def write_file(chunks: Iterator[pa.RecordBatch]) -> dict:
            # Even a small partition can span two batches.
            head = list(islice(chunks, 3))
            key_values = head[0]["keys"][0].as_py()
            path = posixpath.join(
                *map(_partition_dir_name, keys, key_values), file_name
            )
            if len(head) < 3 and sum(map(len, head)) <= _SMALL_FILE_ROWS:
                _write_parquet(head, buffer := pa.BufferOutputStream(), is_small=True)
                write_unpublished(files, root, path, buffer.getvalue().to_pybytes())
            else:
                require_folder(files, root)
                with (
                    task_output(files, f"{root}/{path}") as stream,
                    pa.BufferedOutputStream(stream, 1 << 16) as buffered,
                ):
                    _write_parquet(chain(head, chunks), buffered, is_small=False)
            return {"path": path, "keys": key_values}

        groups = (
            map(itemgetter(1), group)
            for _, group in groupby(_split_by_partition(batches), itemgetter(0))
        )
        for entries in batched(map(write_file, groups), _BATCH_PIECES):
            yield pa.RecordBatch.from_pylist(list(entries), manifest_schema)

    key_strings = F.array(
        *(F.nullif(column(key).cast("string"), F.lit("")) for key in keys)
    )
    sorted_df = clustered_df.select(
        F.to_json(key_strings).alias("folder"),
        key_strings.alias("keys"),
        F.struct(*map(column, rows.drop(*keys).columns)).alias("row"),
    ).sortWithinPartitions("folder")
    manifest_df = sorted_df.mapInArrow(write_batches, _FILE_LIST_SCHEMA)
    manifest_df.write.json((table / _FILE_LIST).uri)


def read_partition_dirs(
    table: Location, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read the columns in ``schema`` from every file of a partitioned table."""
    spark, manifest = table.spark, table / _FILE_LIST
    if not (
        set(schema.names) - set(keys)
        and manifest.exists()
        and _is_executor_accessible(table)
    ):
        table_df = spark.read.schema(schema).parquet(escape_glob(table.uri))
        return table_df.select(*map(column, schema.names))
    uri, schema = table.qualified(), schema.toNullable()
    data_schema = StructType([field for field in schema if field.name not in keys])
    manifest_df = spark.read.json(escape_glob(manifest.uri), _FILE_LIST_SCHEMA)
    output_schema = StructType([manifest_df.schema["keys"]]).add("row", data_schema)
    keys_type, row_type = to_arrow_schema(output_schema).types

    def concat_chunks(
        chunks: list[pa.RecordBatch], key_values: list[list[str]]
    ) -> pa.RecordBatch:
        rows = pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])
        return pa.record_batch(
            {"keys": pa.array(key_values, keys_type), "row": rows.cast(row_type)}
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = task_file_system(uri)
        chunks, key_values, buffered_bytes = [], [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_input_file(files, f"{root}/{entry['path']}") as stream:
                file = pq.ParquetFile(stream)
                for row_group in range(file.num_row_groups):
                    rows = file.read_row_group(
                        row_group, data_schema.names, use_threads=False
                    )
                    chunks += rows.to_batches()
                    key_values += [entry["keys"]] * rows.num_rows
                    buffered_bytes += rows.get_total_buffer_size()
                    if buffered_bytes >= _BATCH_BYTES or len(chunks) >= _BATCH_PIECES:
                        yield concat_chunks(chunks, key_values)
                        chunks, key_values, buffered_bytes = [], [], 0
        if chunks:
            yield concat_chunks(chunks, key_values)

    columns = {name: F.col("row")[name] for name in data_schema.names}
    columns |= {key: F.col("keys")[index] for index, key in enumerate(keys)}
    scanned_df = manifest_df.repartition(task_count(manifest_df), "path").mapInArrow(
        read_files, output_schema
    )
    return scanned_df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
