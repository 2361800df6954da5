"""Traverse graphs where each node has at most one successor, such as a parent, synonym or next page.

Each function takes unique ``node`` values with a nullable ``next``. They use pointer doubling
(Wyllie, 1979): each iteration replaces a node's link with its successor's link, so a chain of length
n takes log2(n) iterations. Iterations are checkpointed, and chain length is unlimited.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize, materialize_with_counts


def _with_target(nodes: DataFrame, state: DataFrame, how: str) -> DataFrame:
    """Join each node to its successor's row in ``state``, added as the ``target`` struct."""
    targets = state.select(F.col("node").alias("next"), F.struct("*").alias("target"))
    return skew_join(nodes, targets, ["next"], how)


def _init_paths(links: DataFrame) -> DataFrame:
    initial_outcome = F.when(F.col("next").isNull(), "ended")
    return links.withColumns({"path": F.array("node"), "outcome": initial_outcome})


def _extend_paths(nodes: DataFrame, first_of: Sequence[str]) -> DataFrame:
    """Extend each node's path with the path of its ``target``."""
    path = F.coalesce(F.array_union("path", "target.path"), "path")
    outcome = (
        F.when(F.col("target").isNull(), "dangling")
        .when(F.array_contains(path, F.col("target.next")), "cycle")
        .otherwise(F.col("target.outcome"))
    )
    return nodes.select(
        "node",
        "target.next",
        path.alias("path"),
        F.coalesce("outcome", outcome).alias("outcome"),
        *(F.coalesce(name, f"target.{name}").alias(name) for name in first_of),
    )


def resolve_chain_paths(links: DataFrame, first_of: Sequence[str] = ()) -> DataFrame:
    """Return each node's ``path``, starting with the node itself, and the traversal's ``outcome``.

    ``outcome`` is ``ended`` at a null link, ``dangling`` at an unknown node (omitted from the path)
    or ``cycle`` at an already visited node. Each ``first_of`` column takes the first non-null value
    along the path.

    Most nodes of a tree are leaves, which appear only in their own path. They are excluded from the
    iterations, and a final join extends every node with its successor's resolved path.
    """
    is_active = F.col("outcome").isNull()
    links = links.select("node", "next", *first_of)
    successors = links.selectExpr("next AS node").distinct()
    state = _init_paths(materialize(links.join(successors, "node", "left_semi")))
    while True:
        updated = _extend_paths(
            _with_target(state.where(is_active), state, "left"), first_of
        )
        state, counts = materialize_with_counts(
            state.where(~is_active).unionByName(updated), walking=is_active
        )
        if not counts["walking"]:
            all_nodes = _init_paths(_with_target(links, state, "left"))
            return _extend_paths(all_nodes, first_of).drop("next")


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Return the ``last`` value of each node's chain and the ``hops`` to it, or nulls for a cycle.

    Every row must have a ``next``. A chain ends at the first value that is not itself a node.
    """
    is_active = ~F.col("arrived")
    state = links.selectExpr("node", "next", "1L AS hops", "false AS arrived")
    prev_active_count = None
    while True:
        updated = _with_target(state.where(is_active), state, "left").selectExpr(
            "node",
            "coalesce(target.next, next) AS next",
            "hops + coalesce(target.hops, 0) AS hops",
            "coalesce(target.arrived, true) AS arrived",
        )
        state, counts = materialize_with_counts(
            state.where(~is_active).unionByName(updated), walking=is_active
        )
        # Acyclic chains resolve at least one node per iteration; no progress means only cycles remain.
        if counts["walking"] in (0, prev_active_count):
            return state.selectExpr(
                "node",
                "if(arrived, next, NULL) AS last",
                "if(arrived, hops, NULL) AS hops",
            )
        prev_active_count = counts["walking"]


def find_reachable_nodes(links: DataFrame) -> DataFrame:
    """Return every ``node`` on the chains that begin at rows where ``start`` is true."""
    state = links.selectExpr("node", "next", "start AS reached")
    while True:
        reached_successors = (
            state.where("reached")
            .selectExpr("next AS node", "true AS landed")
            .distinct()
        )
        doubled_links = _with_target(state, state, "left").select(
            "node", "target.next", "reached"
        )
        updated = doubled_links.join(reached_successors, "node", "left").selectExpr(
            "node",
            "next",
            "reached OR landed IS NOT NULL AS reached",
            "NOT reached AND landed IS NOT NULL AS new",
        )
        state, counts = materialize_with_counts(
            updated, new=F.col("new"), onward=F.expr("reached AND next IS NOT NULL")
        )
        if not counts["new"] or not counts["onward"]:
            return state.where("reached").select("node")
