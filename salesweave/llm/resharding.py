"""Change the number or capacities of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. Each retains as much data as its new capacity allows. A
minimum-cost flow assigns the surpluses, as blocks of consecutive documents, to shards with spare
capacity. Only files split by a block boundary are rewritten, and no text is shuffled. The plan has
entries per shard and per file, never per document.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from salesweave.errors import ParameterError
from salesweave.llm.min_cost_flow import min_cost_flow, decompose_flow
from salesweave.operators.joins import lookup_join
from salesweave.operators.ordered_groups import with_running_sums
from salesweave.sources.folders import escape_glob_path
from salesweave.sources.lake import Lake
from salesweave.sources.scratch import stage
from salesweave.sources.tables import create_small_dataframe

_ROW_OVERHEAD_BYTES = 16
_ROW_BITS = 36
_FILE_SCHEMA = "path string, shard int, rows long"


class ShardFile(NamedTuple):
    """A data file's URI, shard and row count."""

    path: str
    shard: int
    rows: int


class Layout(NamedTuple):
    """The schema of a sharded table and its files, in slot order within each shard."""

    schema: StructType
    files: list[ShardFile]


class Transfer(NamedTuple):
    """A block of bytes moved between shards, or left in place if origin equals destination."""

    origin: int
    destination: int
    size: int


def document_size() -> Column:
    """Return a document's size in bytes, including row overhead. Null text counts as empty."""
    return (coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES).cast("long")


def files_as_shards(df: DataFrame) -> Layout:
    """Build a layout with one shard per non-empty file. ``df`` must come directly from Parquet."""
    counts = sorted(df.groupBy(_place(df).file_path).count().collect())
    return Layout(
        df.schema,
        [ShardFile(path, i, n_rows) for i, (path, n_rows) in enumerate(counts)],
    )


def load_layout(lake: Lake, schema: StructType) -> Layout:
    """Load the latest layout that ``reshard`` wrote to ``lake``."""
    manifest = lake.read("layout").orderBy("place").drop("place").collect()
    return Layout(schema, [ShardFile(*row) for row in manifest])


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all documents, adding their ``shard`` and zero-based ``slot`` within it."""
    row_counts, file_offsets = Counter(), []
    for file in layout.files:
        file_offsets.append((file.shard, row_counts[file.shard]))
        row_counts[file.shard] += file.rows
    df = _read(spark, layout, file_offsets, "shard int, first_slot long")
    slot = col("first_slot") + col("row")
    document = col("document").withField("shard", col("shard")).withField("slot", slot)
    return df.select(document.alias("document")).select("document.*")


def reshard(
    layout: Layout,
    capacities: Sequence[float],
    lake: Lake,
    zones: Mapping[int, str] | None = None,
) -> tuple[Layout, list[Transfer]]:
    """Rebalance shards 0, 1, ... in proportion to ``capacities``; return the layout and transfers.

    Shards beyond ``capacities`` are drained. Transfers across ``zones`` cost twice as much per byte
    as transfers within a zone. Documents are never split, so a shard can miss its target by about
    the size of the largest one, and shards stay empty if there are too few. Every row is assigned
    exactly once with all its columns, including nulls and duplicates. New files are written to
    ``lake`` first and the layout last. Existing files are never modified, so an interrupted run
    leaves the old layout valid.
    """
    if min(capacities, default=0) < 0 or not any(capacities):
        raise ParameterError(
            "capacities must not be negative, and one must be positive"
        )
    offsets_df = _with_byte_offsets(lake.spark, layout)
    shard_sizes = dict(offsets_df.groupBy("shard").agg(F.sum("size")).collect())
    target_sizes = _apportion(sum(shard_sizes.values()), capacities)

    within_target = col("middle") < get(_long_array_literal(target_sizes), col("shard"))
    retained_sizes = Counter(
        dict(
            offsets_df.filter(within_target)
            .groupBy("shard")
            .agg(F.sum("size"))
            .collect()
        )
    )
    surpluses = {
        shard: size - retained_sizes[shard]
        for shard, size in sorted(shard_sizes.items())
    }
    free_bytes = [
        max(target - shard_sizes.get(shard, 0), 0)
        for shard, target in enumerate(target_sizes)
    ]
    transfers = plan_transfers(
        surpluses, _apportion(sum(surpluses.values()), free_bytes), zones or {}
    )

    retained_blocks = [
        Transfer(shard, shard, size) for shard, size in retained_sizes.items()
    ]
    blocks = sorted([*retained_blocks, *transfers], key=lambda block: block.origin)
    files = _rewrite_split_files(
        layout, _plan_file_splits(offsets_df, shard_sizes, blocks), lake
    )
    manifest = [(position, *file) for position, file in enumerate(files)]
    lake.write(
        "layout",
        create_small_dataframe(lake.spark, manifest, f"place long, {_FILE_SCHEMA}"),
    )
    return Layout(layout.schema, files), transfers


def plan_transfers(
    surpluses: Mapping[int, int], shortfalls: Sequence[int], zones: Mapping[int, str]
) -> list[Transfer]:
    """Compute the minimum-cost transfers that rebalance the shards.

    Shards connect to their zone and zones to a single backbone, so the flow network grows linearly
    rather than quadratically with the number of shards.
    """
    balances = Counter(surpluses)
    balances.subtract(dict(enumerate(shortfalls)))
    costs = {}
    for shard in sorted(balances):
        zone = ("zone", zones.get(shard))
        for edge in (
            (shard, zone),
            (zone, shard),
            (zone, "backbone"),
            ("backbone", zone),
        ):
            costs[edge] = 1
    route_flows = decompose_flow(balances, min_cost_flow(balances, costs))
    return sorted(Transfer(*route, size) for route, size in route_flows.items())


def _with_byte_offsets(spark: SparkSession, layout: Layout) -> DataFrame:
    """Compute each document's ``size`` and the offset of its ``middle`` byte within its shard."""
    file_metadata = [
        (file_idx, file.shard) for file_idx, file in enumerate(layout.files)
    ]
    df = _read(spark, layout, file_metadata, "file long, shard int").select(
        "*", "document.text"
    )
    sizes_df = stage(df.select("shard", "file", "row", document_size().alias("size")))
    cumulative_df = with_running_sums(
        sizes_df, ["file", "row"], {"end": col("size")}, ["shard"]
    )
    midpoint = col("end") - shiftright("size", 1)
    return stage(cumulative_df.select(*sizes_df.columns, midpoint.alias("middle")))


def _plan_file_splits(
    offsets_df: DataFrame, shard_sizes: Mapping[int, int], blocks: Sequence[Transfer]
) -> list[tuple[int, int, int]]:
    """Return the (file index, first row, destination shard) of each split the blocks produce."""
    shards = range(max(shard_sizes, default=0))
    shard_starts = _long_array_literal(
        [0, *accumulate(shard_sizes.get(shard, 0) for shard in shards)]
    )
    block_starts = [0, *accumulate(block.size for block in blocks)]
    block = _binary_search_floor(
        block_starts, shard_starts[col("shard")] + col("middle")
    )
    splits_df = (
        offsets_df.select("file", "row", block.alias("block"))
        .groupBy("file", "block")
        .min("row")
    )
    return sorted(
        (file, row, blocks[i].destination) for file, i, row in splits_df.collect()
    )


def _rewrite_split_files(
    layout: Layout, splits: list[tuple[int, int, int]], lake: Lake
) -> list[ShardFile]:
    """Rewrite the files that have multiple splits, and return all files in the new layout."""
    split_counts = Counter(file for file, _, _ in splits)
    indexed_files = [
        (split_idx, layout.files[file]._replace(shard=shard))
        for split_idx, (file, _, shard) in enumerate(splits)
        if split_counts[file] == 1
    ]
    if files_to_split := [file for file, count in split_counts.items() if count > 1]:
        affected_layout = layout._replace(
            files=[layout.files[file] for file in files_to_split]
        )
        df = _read(
            lake.spark,
            affected_layout,
            [(file,) for file in files_to_split],
            "file long",
        )
        split_starts = [(file << _ROW_BITS) + row for file, row, _ in splits]
        split_idx = _binary_search_floor(
            split_starts, shiftleft("file", _ROW_BITS) + col("row")
        )
        name = f"piece_{uuid4().hex}"
        lake.write(
            name, df.select("document.*", split_idx.alias(name)), partition_by=[name]
        )
        written_df = lake.read(name)
        new_files = (
            written_df.groupBy(name, _place(written_df).file_path).count().collect()
        )
        indexed_files += [
            (i, ShardFile(path, splits[i][2], count)) for i, path, count in new_files
        ]

    def slot_sort_key(split_idx: int, file: ShardFile) -> tuple:
        has_moved = layout.files[splits[split_idx][0]].shard != file.shard
        return file.shard, has_moved, split_idx, file.path

    return [
        file
        for _, file in sorted(indexed_files, key=lambda entry: slot_sort_key(*entry))
    ]


def _read(
    spark: SparkSession,
    layout: Layout,
    file_metadata: list[tuple],
    metadata_schema: str,
) -> DataFrame:
    """Read each ``document`` with its ``row`` index in its file, joined to ``file_metadata``."""
    if layout.files:
        paths = [escape_glob_path(file.path) for file in layout.files]
        df = spark.read.schema(layout.schema).parquet(*paths)
        path = _place(df).file_path
        row = _place(df).row_index
    else:
        df = create_small_dataframe(spark, [], layout.schema)
        path = lit("")
        row = lit(0).cast("long")
    docs = df.select(
        struct("*").alias("document"), path.alias("path"), row.alias("row")
    )
    lookup_rows = [
        (file.path, *metadata) for file, metadata in zip(layout.files, file_metadata)
    ]
    return lookup_join(
        docs,
        create_small_dataframe(spark, lookup_rows, f"path string, {metadata_schema}"),
        ["path"],
    )


def _place(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")


def _apportion(total: int, weights: Sequence[float]) -> list[int]:
    """Split ``total`` into integer shares proportional to ``weights``."""
    cumulative_weights = [0, *accumulate(map(Fraction, weights))]
    bounds = [
        total * weight // (cumulative_weights[-1] or 1) for weight in cumulative_weights
    ]
    return [end - start for start, end in pairwise(bounds)]


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<long>")


def _binary_search_floor(starts: Sequence[int], value: Column) -> Column:
    """Binary search the ascending ``starts`` for the index of the last element <= ``value``."""
    starts_array = _long_array_literal(starts)
    strides = [1 << power for power in reversed(range(len(starts).bit_length()))]

    def advance(idx: Column, stride: Column) -> Column:
        return when(get(starts_array, idx + stride) <= value, idx + stride).otherwise(
            idx
        )

    return aggregate(lit(strides), lit(0), advance)
