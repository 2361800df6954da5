"""Extract large ZIP archive members so that Spark can read them in parallel."""

import shutil
import zipfile
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from fieldlake.session import run_on_executors, scratch_folder
from fieldlake.storage import Location, task_file_system, task_output


def extract_members(spark: SparkSession, archive: str, members: Sequence[str]) -> str:
    """Extract the members to a new directory in shared scratch storage and return its path.

    Each member is streamed by one task, so neither the archive nor a member has to fit in memory.
    """
    output_dir = scratch_folder(spark, "unzipped")
    source_uri, target_uri = (
        Location(spark, uri).qualified() for uri in (archive, output_dir)
    )

    def extract_member(name: str) -> None:
        source_fs, source_path = task_file_system(source_uri)
        target_fs, target_path = task_file_system(target_uri)
        with (
            source_fs.open_input_file(source_path) as archive_stream,
            zipfile.ZipFile(archive_stream).open(name) as member_stream,
            task_output(target_fs, f"{target_path}/{name}") as output_stream,
        ):
            shutil.copyfileobj(member_stream, output_stream)

    run_on_executors(spark, [partial(extract_member, name) for name in members])
    return output_dir
