"""Operators for groups of any size, represented as distinct ``(group, member)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import skew_join
from fieldlake.session import task_count

MEMBERS_PER_BLOCK = 128


def _with_blocks(memberships: DataFrame, min_members: int) -> DataFrame:
    """Hash each member into a ``block``; the number of ``blocks`` scales with the group size."""
    group_sizes = (
        memberships.groupBy("group").count().where(F.col("count") >= min_members)
    )
    return (
        skew_join(memberships, group_sizes, ["group"])
        .withColumn("blocks", F.ceil(F.col("count") / MEMBERS_PER_BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    )


def member_blocks(memberships: DataFrame) -> DataFrame:
    """Collect the ``members`` of each ``group``, splitting large groups across multiple rows."""
    blocks = _with_blocks(memberships, min_members=1).groupBy("group", "block")
    return blocks.agg(F.sort_array(F.collect_list("member")).alias("members")).drop(
        "block"
    )


def _build_block_pairs(memberships: DataFrame) -> DataFrame:
    """Return member arrays ``low`` and ``high`` for a group's block pairs, including self-pairs."""
    members_template = (
        "sort_array(collect_list(member) FILTER (WHERE block = {0}_block)) AS {0}"
    )
    return (
        _with_blocks(memberships, min_members=2)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .groupBy("group", "low_block", "high_block")
        .agg(*(F.expr(members_template.format(side)) for side in ("low", "high")))
        .selectExpr("low", "high", "low_block = high_block AS is_one_block")
    )


def count_shared_groups(memberships: DataFrame) -> DataFrame:
    """Count the ``groups`` shared by each co-occurring pair, where ``member_a < member_b``.

    Only pairs that share a group are generated. Large groups are hashed into blocks, and any task
    can explode a block pair, so no task has to collect a whole group. Identical block pairs, such as
    those of a team that co-authored many papers, are exploded only once.
    """
    block_pairs = _build_block_pairs(memberships)
    return (
        block_pairs.groupBy(*block_pairs.columns)
        .count()
        .repartition(task_count(block_pairs))
        .withColumn("one", F.explode("low"))
        .withColumn("another", F.explode("high"))
        .where("one < another OR NOT is_one_block")
        .groupBy(
            F.least("one", "another").alias("member_a"),
            F.greatest("one", "another").alias("member_b"),
        )
        .agg(F.sum("count").alias("groups"))
    )
