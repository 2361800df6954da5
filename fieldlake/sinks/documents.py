"""Write documents as files: one file per row, or a single file from many ordered rows."""

import posixpath
import shutil
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.session import run_on_executors, materialize, task_count
from fieldlake.storage import Location, task_file_system, task_output


def _try_write_file(
    filesystem: fs.FileSystem, root: str, path: str | None, content: bytes | None
) -> str | None:
    """Write one file and return an error message, or ``None`` on success."""
    if not path or content is None:
        return "no path" if not path else "no content"
    if ".." in path.split("/"):
        return "the path leaves the output folder"
    try:
        with task_output(filesystem, posixpath.normpath(f"{root}/{path}")) as stream:
            stream.write(content)
    except (OSError, ValueError) as error:
        return str(error)
    return None


def write_documents(
    documents: DataFrame, folder: str, deal_out: bool = True
) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``folder``, from the executors.

    Returns the rows with ``content`` replaced by ``error``, which is null on success. A failed write
    does not stop the others. Paths must be unique. Files are overwritten in full, so task retries
    and reruns are idempotent. ``deal_out`` repartitions the input, which shuffles every document;
    disable it if the rows are already well distributed.
    """
    root = Location(documents.sparkSession, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = task_file_system(root)
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["content"].to_pylist())
            errors = [
                _try_write_file(filesystem, base_path, path, content)
                for path, content in rows
            ]
            yield batch.drop_columns("content").append_column(
                "error", pa.array(errors, "string")
            )

    schema = (
        documents.drop("content").withColumn("error", F.lit(None).cast("string")).schema
    )
    binary_df = documents.withColumn("content", F.col("content").cast("binary"))
    if deal_out:
        binary_df = binary_df.repartition(task_count(binary_df))
    return materialize(binary_df.mapInArrow(write_partition, schema))


def _concat_part_files(folder: str, target: str, head: str, tail: str) -> None:
    filesystem, parts_path = task_file_system(folder)
    names = [
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(parts_path))
    ]
    part_files = sorted(
        (int(name.split("-")[1]), name) for name in names if name.startswith("part-")
    )
    with task_output(*task_file_system(target)) as output_stream:
        output_stream.write(head.encode())
        for _, name in part_files:
            with filesystem.open_input_stream(f"{parts_path}/{name}") as input_stream:
                shutil.copyfileobj(input_stream, output_stream)
        output_stream.write(tail.encode())


def write_ordered_lines(
    lines: DataFrame,
    order_by: Sequence[Column | str],
    path: str,
    head: str = "",
    tail: str = "",
) -> None:
    """Overwrite one text file with ``head``, the ``line`` column in the given order, and ``tail``.

    The executors render, sort and write the lines as part files. A single task then concatenates
    them through a fixed-size buffer, so no process holds the whole document in memory.
    """
    target = Location(lines.sparkSession, path)
    with target.parent().temporary() as parts_dir:
        lines.orderBy(*order_by).select("line").write.text(parts_dir.uri)
        concat_parts = partial(
            _concat_part_files, parts_dir.qualified(), target.qualified(), head, tail
        )
        run_on_executors(lines.sparkSession, [concat_parts])
