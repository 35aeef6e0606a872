"""NumPy building blocks for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number in the ranges of ``counts`` numbers from ``starts``, after its range's index."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return (
        owner,
        np.arange(len(owner)) + (starts - counts_to_offsets(counts)[:-1])[owner],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or else hold a single item."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different ``values`` in ascending order."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def group_rows(
    key: np.ndarray, *tie_breakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first of the rows with each different value, in ascending order, and each row's group.

    ``tie_breakers`` should seldom part rows with one ``key``, for only those are sorted again.
    """
    order, is_new = _argsort_with_group_starts(key, *tie_breakers)
    groups = np.empty(len(key), np.int64)
    groups[order] = _run_ids(is_new)
    return order.compress(is_new), groups


def first_row_indices(key: np.ndarray, *tie_breakers: np.ndarray) -> np.ndarray:
    """The first rows of ``group_rows`` alone."""
    order, is_new = _argsort_with_group_starts(key, *tie_breakers)
    return order.compress(is_new)


def sort_key(columns: Iterable[np.ndarray], in_runs: bool = False) -> np.ndarray:
    """One number for each row that orders and tells apart the rows as unsigned ``columns`` do.

    ``in_runs`` says that the rows are a few sorted runs, which are then merged instead of sorted.
    """

    def ranks(values: np.ndarray) -> np.ndarray:
        if in_runs:
            order = values.argsort(stable=True)
            is_new = changes(values[order])
        else:
            order, is_new = _argsort_with_group_starts(values)
        ranked = np.empty(len(values), np.int64)
        ranked[order] = _run_ids(is_new)
        return ranked.view(np.uint64)

    key, width = None, 0
    for column in columns:
        values = column.astype(np.uint64)
        values -= values.min() if len(values) else 0
        more = _max_bit_length(values)
        if key is not None:
            if width + more > 64:
                key, width = ranks(key), len(key).bit_length()
            if width + more > 64:
                values, more = ranks(values), len(key).bit_length()
            key <<= more
            values |= key
        key, width = values, width + more
    return key


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of each value: the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def label_connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the links ``a`` to ``b`` lead to."""
    root = np.arange(count)
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    return root


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column in which row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """An Arrow column in which row ``i`` holds the bytes of ``values[cuts[i]:cuts[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(cuts * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of lists that are equally long, with one row of the matrix for each."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _argsort_with_group_starts(
    key: np.ndarray, *tie_breakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of the rows, and whether each row in it differs from the one before."""
    # Sorting values is several times as fast as sorting their indexes. So the index goes into the
    # value, and the key's lowest bits, if they have to make room for it, break ties instead.
    tagged = key.astype(np.uint64)
    index_bits = len(key).bit_length()
    if key.dtype.kind == "i":
        tagged -= key.min(initial=0).astype(np.uint64)
    if (surplus := _max_bit_length(tagged) + index_bits - 64) > 0:
        tie_breakers = (tagged & ((1 << surplus) - 1), *tie_breakers)
        tagged >>= surplus
    tagged <<= index_bits
    tagged |= np.arange(len(key), dtype=np.uint64)
    tagged.sort()
    order = (tagged & ((1 << index_bits) - 1)).view(np.int64)
    tagged >>= index_bits
    is_new = changes(tagged)
    if not tie_breakers:
        return order, is_new

    repeats = np.flatnonzero(~is_new)
    later = order[repeats]
    earlier = order[repeats - 1]
    differs = np.zeros(len(repeats), bool)
    for column in tie_breakers:
        differs |= column[later] != column[earlier]
    if len(mixed := distinct(tagged[repeats[differs]])):
        starts = np.searchsorted(tagged, mixed)
        runs, places = expand_ranges(
            starts, np.searchsorted(tagged, mixed, "right") - starts
        )
        rows = order[places]
        finer, is_new[places] = _argsort_with_group_starts(
            sort_key([runs, *(each[rows] for each in tie_breakers)])
        )
        order[places] = rows[finer]
    return order, is_new


def _run_ids(is_new: np.ndarray) -> np.ndarray:
    numbers = is_new.astype(np.int64)
    numbers[:1] = 0
    return np.cumsum(numbers, out=numbers)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
