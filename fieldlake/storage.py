"""Manage small control files alongside the data, on any file system Spark is configured to use."""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


def new_run_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def task_file_system(qualified: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified), safe=":/@")
    )


@contextmanager
def task_output(files: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Open a stream that writes a file atomically from a task, even if the task runs twice."""
    # Object stores expose only complete objects; file systems need a temporary file and a rename.
    if files.type_name not in ("local", "hdfs"):
        with files.open_output_stream(path, compression=None) as stream:
            yield stream
        return
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    files.create_dir(parent_dir)
    stream = files.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        files.move(temp_path, path)
    except BaseException:
        files.delete_file(temp_path)
        raise


def write_unpublished(
    files: fs.FileSystem, root: str, path: str, content: bytes
) -> None:
    """Write a small file under ``root``, which must not be read until the job has succeeded.

    Makes fewer file system calls than :func:`task_output`. On local disk, the first task attempt
    writes in place and later attempts replace the file atomically, so none truncates another's file.
    """
    if files.type_name == "local":
        parent_dir = root
        for name in path.split("/")[:-1]:
            with suppress(FileExistsError):
                os.mkdir(parent_dir := f"{parent_dir}/{name}")
        with suppress(FileExistsError), open(f"{root}/{path}", "xb") as stream:
            stream.write(content)
            return
    else:
        require_folder(files, root)
    with task_output(files, f"{root}/{path}") as stream:
        stream.write(content)


def require_folder(files: fs.FileSystem, path: str) -> None:
    """Raise if ``path`` is missing, so a straggler task attempt cannot recreate a moved directory."""
    if files.get_file_info(path).type == fs.FileType.NotFound:
        raise FileNotFoundError(path)


class Location:
    """A file or directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        if not uri:
            raise ValueError("A location must not be empty")
        self.spark = spark
        self.uri = uri
        self._path = self._java("org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def parent(self) -> "Location":
        """Return the parent directory."""
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def plain_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def skip_checksum_files(self) -> None:
        """Disable writing ``.crc`` sidecar files on this file system.

        Without its native library, Hadoop spawns a process for every local file it creates.
        """
        self._files.setWriteChecksum(False)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._files.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this location, interpreted as a glob, matches any path."""
        return bool(self._files.globStatus(self._path))

    def is_folder(self) -> bool:
        """Return whether this location is a directory."""
        return self._files.isDirectory(self._path)

    def modified_millis(self) -> int:
        """Return the modification time in epoch milliseconds. The location must exist."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def _visible_names(self) -> Iterator[str]:
        entries = self._files.listStatusIterator(self._path) if self.exists() else None
        while entries and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        """Return whether :meth:`names` would be empty, stopping at the first visible entry."""
        return next(self._visible_names(), None) is None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, chunks: Iterable[str | bytes], overwrite: bool = True) -> None:
        """Atomically write a small file from string or byte chunks."""
        with self.parent().temporary() as temp_file:
            stream = self._files.create(temp_file._path)
            try:
                for chunk in chunks:
                    stream.write(chunk.encode() if isinstance(chunk, str) else chunk)
            finally:
                stream.close()
            if overwrite or self._files.getScheme() != "file":
                self._take_over(temp_file, overwrite)
            else:
                # Hadoop's local rename has a check-then-act race, so two writers could both succeed.
                os.link(temp_file.plain_path(), self.plain_path())

    def move_once(self, target: "Location") -> None:
        """Rename this location to ``target``; no-op if the target exists or the source is missing."""
        if target.exists() or not self.exists():
            return
        self._files.mkdirs(target._path.getParent())
        try:
            target._take_over(self, overwrite=False)
        except Py4JJavaError:
            if not target.exists():
                raise

    def _take_over(self, source: "Location", overwrite: bool) -> None:
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(source._path, self._path, options)

    @contextmanager
    def temporary(
        self, name: str | None = None, keep_on_error: bool = False
    ) -> Iterator["Location"]:
        """Yield a temporary location in this directory and delete it on exit.

        The default name is unique and hidden. An existing name raises ``FileExistsError``, so only
        files written by the block are deleted. ``keep_on_error`` skips cleanup if the block raises.
        """
        temp_location = self / (name or f"_{new_run_id()}")
        if temp_location.exists():
            raise FileExistsError(temp_location.uri)
        succeeded = False
        try:
            yield temp_location
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._files.delete(temp_location._path, True)


class StateLog:
    """An append-only log of small job state, such as a cursor, stored as numbered JSON files.

    The latest version is the current state. Entries are written atomically, and if two runs race
    for the same version, only one succeeds.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def _last(self) -> tuple[int, dict]:
        """Return the latest version and its state.

        Versions are contiguous, so an exponential search avoids listing the directory.
        """
        version, step = 0, 1
        while step:
            if self._entry(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version, json.loads(self._entry(version).read_text()) if version else {}

    def latest(self) -> dict:
        """Return the latest saved state, or an empty dict if there is none."""
        return self._last()[1]

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply ``update_fn`` to the latest state and save the result, retrying on write conflicts."""
        while True:
            version, state = self._last()
            new_state = update_fn(state)
            entry = self._entry(version + 1)
            try:
                entry.write([json.dumps(new_state)], overwrite=False)
                return new_state
            except (Py4JJavaError, FileExistsError):
                if not entry.exists():
                    raise

    def save(self, state: dict) -> None:
        """Append ``state`` as the latest version."""
        self.update(lambda _: state)
