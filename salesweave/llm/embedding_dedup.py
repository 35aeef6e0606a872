"""Near-duplicate embedding detection using a sharded proximity graph.

Each label's vectors are partitioned by k-means into overlapping shards. Every shard builds a graph
with robust pruning, and each vector's adjacency lists are merged across its shards. A range search
then runs for every vector, and the candidates are verified in double precision. The verified links
define connected components, within which links are counted exactly. An audit compares the counts
with brute-force ground truth, and the search is retried with wider settings if recall is too low.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from salesweave.errors import IntegrityError, ParameterError, require_positive
from salesweave.llm import proximity_graph, tiles
from salesweave.llm.arrays import (
    to_list_array,
    to_matrix,
    to_struct_array,
    label_connected_components,
    counts_to_offsets,
)
from salesweave.llm.corpus import (
    hash_key,
    materialize,
    get_shuffle_partitions,
    deterministic_uniform,
)
from salesweave.llm.tile_tasks import (
    LEFT,
    LINK_SCHEMA,
    RIGHT,
    to_link_batch,
    summarise_links,
    iter_complete_tiles,
)
from salesweave.operators.joins import lookup_join, salted_join
from salesweave.sources.tables import create_small_dataframe

_DEGREE = 16
_NUM_MEDOIDS = 4
_QUERIES_PER_BATCH = 32
_AUDIT_BATCH_SIZE = 1000
# This many linked vectors estimate a recall of 0.9 with a standard error of about 0.015.
_MIN_LINKED_SAMPLES = 400
# (shard overlap, beam width) for each attempt.
_ATTEMPTS = ((2, 16), (3, 32), (5, 64))
_MOST_CENTRES, _CENTRE_SAMPLE = 64, 4096
# Number of a vector's nearest edges that a search may follow outside its shard.
_HALO_EDGES = 4
# The search runs in single precision, so relax its threshold slightly to allow for rounding error.
_SEARCH_MARGIN = 1e-4


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.9,
    shard_vectors: int = 4000,
    audited_vectors: int = 2000,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``recall`` per row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold``. A component's id is its lowest ``vec_id``, and that vector is marked
    ``kept``. Centroids are fitted on samples of about 4,096 vectors, but every vector is indexed
    and searched.

    Recall counts only links between distinct vectors, as exact duplicates need no search. Blocks of
    about ``audited_vectors`` are compared with all rows until 400 vectors with such a link are
    found or every vector has been compared. Raises ``IntegrityError`` if recall stays below
    ``min_recall``. Recall is null if the table has no such link.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each
    other, null ids sort last, and other columns are ignored.
    """
    if shard_vectors < 16:
        raise ParameterError(f"shard_vectors must be at least 16, not {shard_vectors}")
    require_positive("audited_vectors", audited_vectors)
    rows = _with_digests(embeddings)
    nodes = materialize(
        rows.where(col("digest").isNotNull())
        .groupBy("digest", "group")
        .agg(
            first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    ground_truth = _true_link_counts(nodes, threshold, audited_vectors)

    search_results = []
    for overlap, beam in _ATTEMPTS:
        search_results.append(
            _search(
                nodes,
                _partition_into_shards(nodes, shard_vectors, overlap),
                threshold,
                beam,
            )
        )
        components = tiles.with_components(
            nodes.drop("embedding"), reduce(DataFrame.union, search_results)
        )
        classes = materialize(
            tiles.with_classes(components, _count_links(nodes, components, threshold))
        )
        recall = _estimate_recall(classes, ground_truth)
        if recall is None or recall >= min_recall:
            break
    else:
        raise IntegrityError(
            f"recall is only {recall:.3f}; try more than {shard_vectors} a shard"
        )

    results = classes.select("digest", "leader", "n_links")
    joined = salted_join(rows.select("vec_id", "digest"), results, ["digest"], "left")
    component_id = coalesce("leader.first_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("recall"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a ``group`` key for comparable vectors and a ``digest`` that is null for invalid rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    group = hash_key("label", size(vector))
    digest = hash_key(group, xxhash64(vector), xxhash64(lit(1), vector))
    return embeddings.select(
        col("vec_id").cast("long"),
        vector,
        F.hex(group).alias("group"),
        when(is_valid, digest).alias("digest"),
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    return proximity_graph.unit_vectors(to_matrix(table["embedding"]))


def _apply_per_shard(rows: DataFrame, func: partial, schema: str) -> DataFrame:
    """Apply ``func`` to each shard, sorting by digest so row order is independent of the shuffle."""
    shards = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(lambda table: func(table.sort_by("digest")), schema)


def _partition_into_shards(nodes: DataFrame, most: int, overlap: int) -> DataFrame:
    """Return one row per node and assigned ``shard``, marking the nearest shard as ``home``.

    Shards with more than ``most`` nodes are split again by parallel tasks that share the centroids.
    """
    assignments = nodes.select(
        "node",
        "digest",
        "embedding",
        col("group").alias("shard"),
        lit(True).alias("home"),
    )
    final_shards = []
    for level in count():
        oversized_counts = materialize(
            assignments.groupBy("shard").count().where(col("count") > most)
        )
        if oversized_counts.isEmpty():
            return reduce(DataFrame.union, final_shards, assignments)
        with_counts = lookup_join(assignments, oversized_counts, ["shard"])
        final_shards.append(with_counts.where(col("count").isNull()).drop("count"))
        oversized = with_counts.where(col("count").isNotNull())

        sample = oversized.where(
            deterministic_uniform("digest", "shard") < _CENTRE_SAMPLE / col("count")
        )
        fit = partial(_fit_centroids, most, overlap)
        centroids = _apply_per_shard(
            sample, fit, "shard string, count long, centres binary"
        )
        num_slices = ceil(col("count") / most)
        sliced = oversized.withColumn("slice", pmod(xxhash64("digest"), num_slices))
        replicated = materialize(centroids).withColumn(
            "slice", explode(sequence(lit(0), num_slices - 1))
        )
        cogrouped = sliced.groupBy("shard", "slice").cogroup(
            replicated.groupBy("shard", "slice")
        )
        assign = partial(_assign_to_shards, level, overlap)
        assignments = materialize(
            cogrouped.applyInArrow(lambda a, b: assign(a, b), assignments.schema)
        )


def _fit_centroids(most: int, overlap: int, sample: pa.Table) -> pa.Table:
    num_centroids = min(
        2 * overlap * sample["count"][0].as_py() // most + 1, _MOST_CENTRES
    )
    centroids = proximity_graph.compute_centroids(
        _to_unit_vectors(sample), num_centroids
    )
    return (
        sample[:1]
        .select(["shard", "count"])
        .append_column("centres", [[centroids.tobytes()]])
    )


def _assign_to_shards(
    level: int, overlap: int, rows: pa.Table, fitted: pa.Table
) -> pa.Table:
    rows = rows.drop_columns(["count", "slice"]).sort_by("digest")
    if not len(rows):
        return rows
    vectors = _to_unit_vectors(rows)
    scores = (
        vectors
        @ np.frombuffer(fitted["centres"][0].as_py()).reshape(-1, vectors.shape[1]).T
    )
    # Add jitter that grows with each level, to split vectors the centroids cannot distinguish.
    scores += np.random.default_rng(level).random(scores.shape) * 10.0 ** (level - 10)
    nearest = np.argsort(-scores, axis=1)[:, :overlap]
    replicated = rows.take(np.arange(nearest.size) // nearest.shape[1])
    centroid_ids = pa.array(nearest.ravel()).cast(pa.string())
    is_nearest = pa.array(np.arange(nearest.size) % nearest.shape[1] == 0)
    return (
        replicated.drop_columns(["shard", "home"])
        .append_column(
            "shard", pc.binary_join_element_wise(replicated["shard"], centroid_ids, "/")
        )
        .append_column("home", pc.and_(replicated["home"], is_nearest))
    )


def _search(
    nodes: DataFrame, shards: DataFrame, threshold: float, beam: int
) -> DataFrame:
    """Build, merge and search the shard graphs, returning ``(node, root)`` for verified links."""
    schema = "node long, edges array<struct<cosine:float, node:long>>"
    edges = sort_array(flatten(collect_list("edges")), asc=False)
    graph = materialize(
        _apply_per_shard(shards, partial(_build_shard_graph, _DEGREE), schema)
        .groupBy("node")
        .agg(array_distinct(edges.node).alias("neighbours"))
        .join(nodes.select("node", "digest", "embedding"), "node")
    )
    members = shards.select("shard", "node", "home")
    nearest = explode(F.slice("neighbours", 1, _HALO_EDGES))
    halo = (
        members.where("home").join(graph, "node").select("shard", nearest, lit(False))
    )
    search_areas = (
        members.union(halo).groupBy("shard", "node").agg(F.max("home").alias("home"))
    )
    search = partial(_search_area, threshold, beam)
    return materialize(
        _apply_per_shard(
            search_areas.join(graph, "node"), search, "node long, root long"
        )
    )


def _build_shard_graph(degree: int, shard: pa.Table) -> pa.Table:
    graph, cosines = proximity_graph.build_graph(
        _to_unit_vectors(shard).astype(np.float32), degree
    )
    edges = to_struct_array(
        cosine=cosines, node=shard["node"].to_numpy()[graph.targets]
    )
    return pa.table(
        {"node": shard["node"], "edges": to_list_array(graph.offsets, edges)}
    )


def _search_area(threshold: float, beam: int, area: pa.Table) -> pa.Table:
    nodes = area["node"].to_numpy()
    vectors = _to_unit_vectors(area)
    adjacency = area["neighbours"]
    targets = pd.Index(nodes).get_indexer(pc.list_flatten(adjacency).to_numpy())
    offsets = counts_to_offsets(targets >= 0)[
        counts_to_offsets(pc.list_value_length(adjacency).to_numpy())
    ]
    graph = proximity_graph.Graph(offsets, targets[targets >= 0])
    vectors_f32 = vectors.astype(np.float32)
    entry_points = proximity_graph.medoids(vectors_f32, _NUM_MEDOIDS)

    home_indices = np.flatnonzero(area["home"].to_numpy())
    root = np.arange(len(nodes))
    for start in range(0, len(home_indices), _QUERIES_PER_BATCH):
        queries = home_indices[start : start + _QUERIES_PER_BATCH]
        query_indices, dst = proximity_graph.range_search(
            vectors_f32, graph, queries, entry_points, threshold - _SEARCH_MARGIN, beam
        )
        crosses_components = root[queries[query_indices]] != root[dst]
        src = queries[query_indices[crosses_components]]
        dst = dst[crosses_components]
        is_verified = (
            proximity_graph.cosine_similarities(vectors, src, dst) >= threshold
        )
        root = label_connected_components(
            len(nodes), root[src[is_verified]], root[dst[is_verified]]
        )[root]
    is_non_root = nodes[root] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[root[is_non_root]]})


def _count_links(
    nodes: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Count links by comparing all pairs within each component, which may span many shards."""
    tile_assignments = tiles.assign_tiles(
        components, ["component"], lit(1 / tiles.STRIPE_MEMBERS)
    )
    members = tile_assignments.join(nodes.select("node", "copies", "embedding"), "node")
    compare = partial(_compare_tile_members, threshold)
    return tiles.partition_by_tile(members, "side").mapInArrow(compare, LINK_SCHEMA)


def _compare_tile_members(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compare_tile(tile: pa.Table) -> np.ndarray:
        vectors = _to_unit_vectors(tile)
        side = tile["side"].to_numpy()
        src, dst = np.nonzero(
            vectors[side != RIGHT] @ vectors[side != LEFT].T >= threshold
        )
        dst = dst + np.count_nonzero(side == LEFT)
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        return summarise_links(ids, copies, src[src < dst], dst[src < dst])

    for table, bounds in iter_complete_tiles(batches):
        yield to_link_batch(
            [compare_tile(table[start:stop]) for start, stop in pairwise(bounds)]
        )


def _true_link_counts(nodes: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Compute ``true_links``, each node's exact number of links to other nodes' rows.

    Stops once enough linked nodes have been sampled or every node has been checked.
    """
    num_blocks = -(-nodes.count() // block_size)
    linked_nodes = []
    for block in range(num_blocks):
        sample = nodes.where(
            floor(deterministic_uniform("digest") * num_blocks) == block
        ).toArrow()
        queries = {
            group: (group_table["node"].to_numpy(), _to_unit_vectors(group_table))
            for group, group_table in _split_by_group(sample).items()
        }
        compare = partial(_brute_force_link_counts, queries, threshold)
        partial_counts = nodes.mapInArrow(compare, "node long, rows long").where(
            "rows > 0"
        )
        linked_nodes += partial_counts.groupBy("node").sum("rows").collect()
        if len(linked_nodes) >= _MIN_LINKED_SAMPLES:
            break
    return create_small_dataframe(
        nodes.sparkSession, linked_nodes, "node long, true_links long"
    )


def _brute_force_link_counts(
    queries: dict[str, tuple], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {
        group: np.zeros(len(ids), np.int64) for group, (ids, _) in queries.items()
    }
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_AUDIT_BATCH_SIZE):
            for group, group_table in _split_by_group(pa.table(chunk)).items():
                if group in queries:
                    ids, vectors = queries[group]
                    in_range = vectors @ _to_unit_vectors(group_table).T >= threshold
                    in_range &= ids[:, None] != group_table["node"].to_numpy()
                    totals[group] += in_range @ group_table["copies"].to_numpy()
    for group, (ids, _) in queries.items():
        yield pa.record_batch({"node": ids, "rows": totals[group]})


def _split_by_group(table: pa.Table) -> dict[str, pa.Table]:
    sorted_table = table.sort_by("group")
    runs = pc.run_end_encode(sorted_table["group"].combine_chunks())
    bounds = pairwise([0, *runs.run_ends.to_pylist()])
    return {
        group: sorted_table[start:stop]
        for group, (start, stop) in zip(runs.values.to_pylist(), bounds)
    }


def _estimate_recall(classes: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of per-link and per-vector recall, so large clusters cannot mask misses."""
    found_links = least(col("n_links") - (col("copies") - 1), "true_links")
    recalls = F.sum(found_links) / F.sum("true_links"), avg(
        found_links / col("true_links")
    )
    return ground_truth.join(classes, "node").agg(least(*recalls)).first()[0]
