"""Pairwise comparison within groups of any size, in bounded tasks and without a row per pair.

A large group is hash-partitioned into stripes, and each pair of stripes forms a tile. Every pair of
members is compared in exactly one tile. For each member, a task emits only its edge count and one
edge that connects it to its component.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesweave.llm.corpus import materialize, get_shuffle_partitions, bloom_prefilter
from salesweave.llm.tile_tasks import BOTH, LEFT, RIGHT
from salesweave.operators.graph import connected_components
from salesweave.operators.joins import salted_join

STRIPE_MEMBERS = 1000


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Return the group columns, ``tile`` and ``side`` for each ``node`` in a group of two or more.

    ``weight`` is the fraction of a stripe's capacity that a member uses.
    """
    group_sizes = members.groupBy(*group_cols).agg(
        count("*").alias("members"), ceil(F.sum(weight)).alias("stripes")
    )
    groups = materialize(group_sizes.filter(col("members") > 1).drop("members"))
    stripe_pairs = salted_join(
        bloom_prefilter(members.select("node", *group_cols), groups, group_cols),
        groups,
        group_cols,
    ).select(
        "node",
        *group_cols,
        pmod(xxhash64("node"), col("stripes")).alias("own"),
        explode(sequence(lit(0), col("stripes") - 1)).alias("other"),
    )
    own, other = col("own"), col("other")
    tile = concat_ws(" ", *group_cols, least(own, other), greatest(own, other))
    side = when(own < other, LEFT).when(own > other, RIGHT).otherwise(BOTH)
    return stripe_pairs.select(
        "node", *group_cols, tile.alias("tile"), side.alias("side")
    )


def partition_by_tile(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition by tile and sort each tile by ``sort_cols``, for ``iter_complete_tiles``."""
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", *sort_cols)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component``, given ``edges`` from ``node`` to ``root``."""
    labels = connected_components(
        edges.select(col("node").alias("a"), col("root").alias("b"))
    )
    labelled = nodes.join(labels, "node", "left")
    return materialize(labelled.withColumn("component", coalesce("component", "node")))


def with_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``n_links`` and its component's ``leader`` (``first_id`` and ``digest``).

    A node represents ``copies`` identical rows, which count as linked to each other. The leader is
    the node with the lowest id, with nulls ordered last.
    """
    leader = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
    leaders = nodes.groupBy("component").agg(leader.alias("leader"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    joined = salted_join(nodes, leaders, ["component"]).join(degrees, "node", "left")
    return joined.withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
