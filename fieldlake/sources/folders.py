"""Read directory trees as file tables: ``path``, ``modified_at``, text ``body`` and ``content``.

Jobs take a file table as input, so they work the same on a real directory and on an object store
compacted into Parquet, which is much cheaper to scan than millions of small files.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from fieldlake.session import configure, materialize, task_count
from fieldlake.storage import Location, escape_glob, task_file_system

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Directories down to this depth are distributed across tasks, which then list them recursively.
_REPARTITION_DEPTH = 2
_ENTRIES_PER_BATCH = 10_000


def _expand_folders(
    base: str, recursive: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents, passing file entries through."""
    files, root = task_file_system(base)
    root = f"{root.rstrip('/')}/"

    def expand_entry(entry: dict) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        for info in files.get_file_info(
            fs.FileSelector(root + entry["path"], recursive=recursive)
        ):
            path = info.path.removeprefix(root)
            is_folder = info.type == fs.FileType.Directory
            yield {"path": path, "modified_at": info.mtime, "is_folder": is_folder}

    entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _read_file_bytes(uri: str) -> bytes:
    files, path = task_file_system(uri)
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read the directory tree or single file at ``root`` as a file table, with each full ``uri``.

    Paths are relative to the root, with ``prefix`` prepended. Unlike Spark's file sources, this
    includes empty files and names starting with ``_``; only Hadoop checksum files are skipped.
    ``body`` is null for files that are not valid UTF-8. A query opens only the files that match its
    filters on the other columns, and none if it uses neither ``body`` nor ``content``.
    """
    location = Location(configure(spark), root)
    base = (location if location.is_folder() else location.parent()).qualified().rstrip(
        "/"
    ) + "/"
    entries_df = spark.range(1, numPartitions=1).select(
        F.lit(location.qualified()[len(base) :]).alias("path"),
        F.timestamp_millis(F.lit(location.modified_millis())).alias("modified_at"),
        F.lit(location.is_folder()).alias("is_folder"),
    )
    schema = entries_df.schema.toNullable()
    for depth in range(_REPARTITION_DEPTH + 1):
        expand = partial(
            _expand_folders, base, depth == _REPARTITION_DEPTH, to_arrow_schema(schema)
        )
        entries_df = entries_df.mapInArrow(expand, schema).repartition(
            task_count(entries_df), "path"
        )
    files_df = materialize(
        entries_df.where(r"NOT is_folder AND NOT path RLIKE r'(^|/)\.[^/]*\.crc$'")
    )
    uri = F.concat(F.lit(base), "path")
    # Disable Arrow: one batch of short paths would load 10,000 entire files into memory at once.
    content = F.udf(_read_file_bytes, "binary", useArrow=False)(uri)
    return files_df.select(
        F.concat(F.lit(prefix), "path").alias("path"),
        "modified_at",
        F.try_validate_utf8(content.cast("string")).alias("body"),
        content.alias("content"),
        uri.alias("uri"),
    )


def stream_folder(
    spark: SparkSession, root: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming file table that ingests each file once, as it lands under ``root``.

    Empty files and names starting with ``_`` or ``.`` are treated as in-progress writes.
    """
    location = Location(spark, root)
    base = (
        (location if location.is_folder() else location.parent())
        .plain_path()
        .rstrip("/")
    )
    plain_path = F.regexp_replace("path", r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    files_df = stream_reader(spark, max_bytes_per_batch).load(
        escape_glob(root), "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    return files_df.select(
        F.substr(plain_path, F.lit(len(base) + 2)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        "content",
    )


def stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. The optional byte limit splits a backlog into micro-batches."""
    reader = configure(spark).readStream
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def filter_files_by_glob(files_df: DataFrame, pattern: str) -> DataFrame:
    """Filter files by a path glob in which ``*`` does not match directory separators.

    The pattern's literal prefix is pushed down to the scan.
    """
    literals = pattern.split("*")
    regex = "^" + "[^/]*".join(rf"\Q{literal}\E" for literal in literals) + r"\z"
    return files_df.where(
        F.col("path").startswith(literals[0]) & F.col("path").rlike(regex)
    )


def file_stem(path: Column | str = "path") -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_extract(path, r"([^/]*)\.[^./]*\z", 1)
