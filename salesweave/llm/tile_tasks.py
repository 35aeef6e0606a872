"""Executor-side helpers for ``tiles``: read complete tiles and aggregate their links."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesweave.llm.arrays import label_connected_components

# The side of a tile that a member is on. In a single-stripe tile, all pairs are compared.
BOTH, LEFT, RIGHT = 0, 1, 2

LINK_SCHEMA = "node long, root long, links long"


def iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches into tables of complete tiles, and yield each with its tile boundaries."""

    def concat_batches(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        ends = pc.run_end_encode(table["tile"].combine_chunks()).run_ends.to_numpy()
        return table, np.append(0, ends)

    buffer = []
    for batch in batches:
        last_tile_start = pc.index(batch["tile"], batch["tile"][-1]).as_py()
        if last_tile_start or (buffer and buffer[-1]["tile"][-1] != batch["tile"][0]):
            yield concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield concat_batches(buffer)


def summarise_links(
    nodes: np.ndarray, copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute a tile's ``LINK_SCHEMA`` columns from the links between members ``src`` and ``dst``."""
    n_nodes = len(nodes)
    link_counts = np.bincount(src, copy_counts[dst], n_nodes) + np.bincount(
        dst, copy_counts[src], n_nodes
    )
    columns = [
        nodes,
        nodes[label_connected_components(n_nodes, src, dst)],
        link_counts.astype(np.int64),
    ]
    return np.stack(columns)[:, link_counts > 0]


def to_link_batch(summaries: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Concatenate per-tile summaries into a record batch matching ``LINK_SCHEMA``."""
    return pa.record_batch(
        list(np.concatenate(summaries, axis=1)), ["node", "root", "links"]
    )
