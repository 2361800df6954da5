"""Plan changes to sync a server's documents. Both inputs have ``id`` and ``document`` columns.

Documents are compared by fingerprint, so live document bodies are not shuffled. Live documents
that are absent from ``wanted`` are left unchanged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.fingerprints import json_fingerprint, xml_fingerprint


def _diff_documents(
    wanted: DataFrame, live: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Classify each ``wanted`` document as ``unreadable``, ``new``, ``same`` or ``changed``."""
    digest = fingerprint(F.col("document"))
    live_digests_df = live.select(
        "id", digest.alias("live_digest"), F.lit(True).alias("is_live")
    )
    state_sql = """CASE WHEN id IS NULL OR digest IS NULL THEN 'unreadable'
                    WHEN is_live IS NULL THEN 'new'
                    WHEN digest = live_digest THEN 'same'
                    ELSE 'changed' END"""
    return (
        wanted.select("id", "document", digest.alias("digest"))
        .join(live_digests_df, "id", "left")
        .select("id", "document", F.expr(state_sql).alias("state"))
    )


def plan_collections(wanted: DataFrame, live: DataFrame) -> DataFrame:
    """Plan a ``post``, ``put``, ``skip`` or ``reject`` action for each JSON configuration.

    The map server reorders arrays, so the comparison ignores element order and duplicates. The plan
    includes the document for each post and put.
    """
    diff_df = _diff_documents(
        wanted, live, partial(json_fingerprint, lists_as_sets=True)
    )
    return diff_df.selectExpr(
        "id",
        """CASE state WHEN 'new' THEN 'post' WHEN 'changed' THEN 'put'
                      WHEN 'same' THEN 'skip' ELSE 'reject' END AS action""",
        "if(state IN ('new', 'changed'), document, NULL) AS document",
    )


def plan_records(wanted: DataFrame, live: DataFrame) -> DataFrame:
    """Plan numbered steps (``insert``, ``delete``, ``skip``, ``reject``) for each XML record.

    The metadata server does not support updates, so a changed record is deleted and reinserted.
    Formatting differences are ignored. The plan includes the document for each insert.
    """
    actions_sql = """CASE state WHEN 'new' THEN array('insert')
                            WHEN 'changed' THEN array('delete', 'insert')
                            WHEN 'same' THEN array('skip') ELSE array('reject') END"""
    return (
        _diff_documents(wanted, live, xml_fingerprint)
        .selectExpr(
            "id", "document", f"posexplode({actions_sql}) AS (position, action)"
        )
        .selectExpr(
            "id",
            "position + 1 AS step",
            "action",
            "if(action = 'insert', document, NULL) AS document",
        )
    )


def apply_plan(live: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents the server would hold after applying a plan, or a prefix of its steps."""
    removed_df = plan.where("action IN ('put', 'delete')").select("id")
    added_df = plan.where("action IN ('post', 'put', 'insert')").select(
        "id", "document"
    )
    return (
        live.select("id", "document")
        .join(removed_df, "id", "left_anti")
        .unionByName(added_df)
    )
