"""Connected components and pointer chain resolution in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from salesweave.operators.joins import lookup_join, measure_size_bytes
from salesweave.sources.scratch import stage

# Number of Arrow batches a task processes at a time, which is a million edges by default.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` with an edge (``a``, ``b``) to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration ranks the nodes
    by a newly seeded hash and merges every node into the lowest-ranked node it is connected to
    within any one task. The graph shrinks by at least a constant fraction each time, and no step
    collects all of a node's neighbours in one place. The label is one of the component's nodes.
    """
    contractions = []
    for seed in count():
        edges = _deduplicate_edges(edges)
        # There are at most two nodes per edge, and a node row is as wide as an edge row.
        size_bytes = 2 * measure_size_bytes(edges)
        if contractions and not size_bytes:
            break
        mapping = stage(_label_local_components(edges, seed))
        contractions.append((mapping, size_bytes))
        edges = _relabel(
            _relabel(edges, "a", mapping, size_bytes), "b", mapping, size_bytes
        )

    labels, size_bytes = contractions.pop()
    for prev_labels, prev_size_bytes in reversed(contractions):
        labels = _relabel(prev_labels, "component", labels, size_bytes)
        size_bytes = prev_size_bytes
    return labels


def find_terminal_nodes(pointers: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` and return the ``end`` node and the number of ``hops``.

    A path ends at a node whose ``next`` is null or refers to a missing node. Both results are null
    for a path that enters a cycle. Uses pointer jumping: each iteration doubles the stride of the
    unfinished paths. Once no finished path needs the full stride, no longer one can exist, and all
    remaining paths lead into cycles.
    """
    edges = pointers.where(col("next").isNotNull())
    targets = pointers.select(col("node").alias("next"))
    valid_edges = stage(lookup_join(edges, targets, ["next"], "semi"))
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    terminals = pointers.join(valid_edges, "node", "anti").select(
        "node", col("node").alias("end"), zero.alias("hops")
    )

    paths = valid_edges.select(
        "node", col("next").alias("end"), one.alias("hops"), lit(False).alias("done")
    )
    size_bytes = 2 * measure_size_bytes(paths)
    hop_limit = max_hops = 0
    while max_hops == hop_limit:
        paths = stage(_extend_paths(paths, size_bytes))
        hop_limit = 2 * hop_limit + 1
        max_hops = paths.where("done").agg(F.max("hops")).first()[0]

    done = col("done")
    non_terminals = paths.select(
        "node",
        when(done, col("end")).alias("end"),
        when(done, col("hops")).alias("hops"),
    )
    return terminals.unionByName(non_terminals)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("a") != col("b"))
    normalized = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(normalized.distinct())


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the lowest-ranked node it is connected to within any one task."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edges_pdf = pd.concat(chunk)
            endpoints = np.concatenate([edges_pdf["a"], edges_pdf["b"]])
            ranks = np.concatenate([edges_pdf["a_rank"], edges_pdf["b_rank"]])
            nodes = pd.Index(endpoints[ranks.argsort()]).unique()
            a, b = nodes.get_indexer(endpoints).reshape(2, -1)
            root = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                a, b = root[a], root[b]
            yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    ranked = edges.withColumns({"a_rank": rank("a"), "b_rank": rank("b")})
    labels = ranked.mapInPandas(label_partition, edges.toDF("node", "component").schema)
    return labels.groupBy("node").agg(
        min_by("component", rank("component")).alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup_join(df, lookup, [column], size=size_bytes)
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _extend_paths(paths: DataFrame, size_bytes: int) -> DataFrame:
    """Extend each unfinished path with the path that starts at its ``end``, if there is one."""
    next_paths = paths.select(
        col("node").alias("end"), struct("end", "hops", "done").alias("onward")
    )
    extended = lookup_join(
        paths.where(~col("done")), next_paths, ["end"], size=size_bytes
    ).select(
        "node",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.done", lit(True)).alias("done"),
    )
    return paths.where("done").unionByName(extended).hint("rebalance")
