"""Reconcile manually authored documents in ``outbox/`` with the server state in ``live/``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import concat
from fieldlake.plans.documents import apply_plan, plan_collections, plan_records
from fieldlake.sinks.documents import write_documents
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.folders import file_stem, filter_files_by_glob


@dataclass(frozen=True)
class DocumentKind:
    """The folder, file extension and change planner for one server's documents."""

    folder: str
    extension: str
    plan: Callable[[DataFrame, DataFrame], DataFrame]

    def _read(self, files: DataFrame, root: str) -> DataFrame:
        matched_files = filter_files_by_glob(
            files, f"{root}/{self.folder}/*.{self.extension}"
        )
        return matched_files.select(
            file_stem().alias("id"), F.col("body").alias("document")
        )

    def waiting(self, files: DataFrame) -> DataFrame:
        """Return the pending documents in the outbox."""
        return self._read(files, "outbox")

    def live(self, files: DataFrame) -> DataFrame:
        """Return the documents currently published on the server."""
        return self._read(files, "live")


COLLECTIONS = DocumentKind("collections", "json", plan_collections)
RECORDS = DocumentKind("records", "xml", plan_records)


def reconcile_outbox(files: DataFrame, kind: DocumentKind, output_dir: str) -> Release:
    """Write the change ``plan`` for one document kind and apply it to a copy of the live folder.

    The copy is ``{output_dir}/live``; replanning against it is a no-op. A record's delete and
    insert are applied as a single file overwrite, so the job cannot be interrupted between them.
    """
    live = kind.live(files)
    release = publish(
        f"{output_dir}/{kind.folder}", {"plan": kind.plan(kind.waiting(files), live)}
    )
    updated_files = apply_plan(live, release["plan"]).select(
        concat(f"live/{kind.folder}/", F.col("id"), f".{kind.extension}").alias("path"),
        F.coalesce("document", F.lit("")).alias("content"),
    )
    if (
        failure := write_documents(updated_files, output_dir)
        .where("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"Could not write {failure.path}: {failure.error}")
    return release
