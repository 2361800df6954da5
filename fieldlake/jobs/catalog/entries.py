"""Upsert fields and insert defaults for jobs that register catalog entries."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.plans.upserts import UpsertSpec

# Curators edit a registered dataset's project and metadata manually, so upserts preserve them.
DATASET_UPSERT = UpsertSpec(fields=("title", "version"))


def new_dataset_defaults(project_id: str) -> dict[str, Column]:
    """Return the default column values for a dataset inserted by a job."""
    return {"project_id": F.lit(project_id), "metadata": F.lit("{}")}


def new_resource_defaults(access_type: str, run_date: date) -> dict[str, Column]:
    """Return the default column values for a new resource. The source row must have a ``kind``."""
    created_at = F.lit(run_date).cast("timestamp")
    return {
        "kind": F.col("kind"),
        "access_type": F.lit(access_type),
        "role": F.lit("data"),
        "created_at": created_at,
        "last_modified_at": created_at,
    }
