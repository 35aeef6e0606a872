"""Distributed suffix sorting across all blocks, using the difference cover modulo 3.

Implements DC3 (Kärkkäinen and Sanders, 2003), running each sort as a distributed sample sort:

1. Sort the triples at positions 1 and 2 modulo 3 and replace each with its rank.
2. Recurse on the resulting string of ranks to rank the sampled suffixes.
3. Merge the remaining suffixes with the sampled ones. Any two suffixes reach sampled positions
   within two steps, so a few symbols and one rank are enough to compare them.
4. Compare adjacent suffixes in the merged order and give those with equal prefixes the same rank.

Suffixes are ordered by a prefix of fixed ``depth``, which limits the recursion to a few levels
regardless of repeat length. Ranks cover slightly less than the full depth and each record also
carries the trailing symbols, so ties are exact and no hashing is needed. A prefix that crosses a
piece boundary cannot be part of a prefix contained in one piece, so every level skips it.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesweave.llm.arrays import (
    changes,
    expand_ranges,
    first_row_indices,
    group_rows,
    counts_to_offsets,
    sort_key,
)
from salesweave.llm.blocks import (
    Responses,
    Block,
    Blocks,
    WorkTable,
    encode_responses,
    encode_packets,
    decode_packets,
)

Columns = dict[str, np.ndarray]


class Table(NamedTuple):
    """Columnar records, with a mask marking those whose text lies within a single piece."""

    columns: Columns
    fits: np.ndarray

    def keys(self, residue: int, rows: np.ndarray) -> list[np.ndarray]:
        """Return the sort keys for ``rows``, given as indices or a boolean mask."""
        return _sort_keys(self.columns, residue, rows)


# Returns a block's string at one recursion level, or one value per symbol of that string.
SymbolsFn = Callable[[Block], np.ndarray]
# Returns a block's records to sort: a single table, or one per residue modulo 3.
TablesFn = Callable[[Block], list[Table]]


class Sort(NamedTuple):
    """A distributed sort stage: its input records and the stack index that stores their ranks."""

    tables: TablesFn
    height: int


MIN_DEPTH = 5
_SAMPLES_PER_BUCKET = 24
# Ranks are delta-encoded as uint16. This value is a continuation marker that splits larger deltas.
_STRIDE = 2**16 - 1

# Offsets from a suffix of each residue to its two nearest sampled suffixes.
_SAMPLE_OFFSETS = ((1, 2), (0, 1), (0, 2))
# Entry [a][b] lists the fields used to compare a suffix of residue a with one of residue b.
_COMPARISON_KEYS = (
    (("first", "near"), ("first", "near"), ("first", "second", "far")),
    (("first", "far"), ("near",), ("near",)),
    (("first", "second", "far"), ("near",), ("near",)),
)


def find_duplicate_suffixes(
    blocks: Blocks, depth: int, change: Callable[[Block, np.ndarray], Block]
) -> Blocks:
    """Apply ``change`` to each block and the positions of its duplicate suffixes.

    A position is a duplicate if its next ``depth`` bytes lie within one piece and also occur
    earlier. Releases the work table of ``blocks`` as a side effect.
    """
    # Packed byte triples already sort correctly, so the first level needs no sort to rank them.
    remaining_fn = partial(_sampled_remaining_lengths, partial(_room, depth))
    sorts = _plan_ranking_sorts(
        _byte_triples, remaining_fn, _sampled_depth(depth), height=0, free=0
    )
    tables = partial(_build_byte_suffix_tables, depth)
    samples = blocks.draw(
        partial(_sample_records, sorts[0].tables, _sampling_rate(blocks))
    )
    for sort, next_tables in zip(
        sorts, [*(stage.tables for stage in sorts[1:]), tables]
    ):
        blocks = _rank_records(blocks, sort, samples, next_tables)
        samples = blocks.samples()

    def apply_duplicate_flags(block: Block, responses: Responses) -> Block:
        is_duplicate = np.zeros(len(block.pieces.data), bool)
        offset = 0
        for residue, table in enumerate(tables(block)):
            first_rows = first_row_indices(*table.keys(residue, table.fits))
            earliest = first_rows[
                responses.data[offset : offset + len(first_rows)].view(bool)
            ]
            is_duplicate[residue::3][: len(table.fits)] = table.fits
            is_duplicate[table.columns["place"][table.fits][earliest]] = False
            offset += len(first_rows)
        return change(block, np.flatnonzero(is_duplicate))

    updated_blocks = blocks.revise(
        _sample_sort(blocks, tables, samples, _flag_first_occurrences),
        apply_duplicate_flags,
    )
    blocks.table.release()
    return updated_blocks


def _sampled_depth(depth: int) -> int:
    """Return how many triples fit in a prefix after skipping two symbols to a sampled position."""
    return (depth - 2) // 3


def _room(depth: int, block: Block) -> np.ndarray:
    """Return the number of bytes from each position to the end of its piece, capped at ``depth``.

    Positions in pieces shorter than ``depth`` get 0.
    """
    ends = block.pieces.bounds[1:]
    sizes = np.diff(block.pieces.bounds)
    tail_lengths = np.arange(depth, 0, -1).astype(np.min_scalar_type(depth))
    remaining = np.repeat((sizes >= depth) * tail_lengths[0], sizes)
    remaining[ends[sizes >= depth, None] - tail_lengths] = tail_lengths
    return remaining


def _sampled_remaining_lengths(room: SymbolsFn, block: Block) -> np.ndarray:
    """Return the remaining lengths (``room``) at the sampled positions, measured in triples."""
    remaining = room(block)[:-2]
    return np.concatenate([remaining[1::3], remaining[2::3]]) // 3


def _plan_ranking_sorts(
    symbols_fn: SymbolsFn, room: SymbolsFn, depth: int, height: int, free: int
) -> list[Sort]:
    """Plan the sequence of sorts that ranks the suffixes of the string from ``symbols_fn``.

    The ranks are stored at stack index ``height``. Indices from ``free`` upward are not needed by
    ``symbols_fn`` and serve as scratch space for the deeper recursion levels.
    """
    sampled_remaining_fn = partial(_sampled_remaining_lengths, room)

    def build_prefixes(block: Block) -> list[Table]:
        columns = _prefixes(symbols_fn(block), depth)
        return [Table(columns, room(block)[: len(columns["symbol0"])] >= depth)]

    def build_triples(block: Block) -> list[Table]:
        return [
            Table(_sampled_triples(symbols_fn(block)), sampled_remaining_fn(block) > 0)
        ]

    def build_suffixes(block: Block) -> list[Table]:
        return _build_suffix_tables(
            symbols_fn(block), room(block), block.stack[free], depth
        )

    if depth < MIN_DEPTH:
        return [Sort(build_prefixes, height)]
    recursive_sorts = _plan_ranking_sorts(
        lambda block: block.stack[free],
        sampled_remaining_fn,
        _sampled_depth(depth),
        free,
        free + 1,
    )
    return [Sort(build_triples, free), *recursive_sorts, Sort(build_suffixes, height)]


def _prefixes(symbols: np.ndarray, depth: int) -> Columns:
    count = max(len(symbols) - depth + 1, 0)
    return {
        f"symbol{offset}": symbols[offset : offset + count] for offset in range(depth)
    }


def _sampled_triples(symbols: np.ndarray) -> Columns:
    triples = _prefixes(symbols, 3).items()
    return {
        name: np.concatenate([column[1::3], column[2::3]]) for name, column in triples
    }


def _byte_triples(block: Block) -> np.ndarray:
    packed = _pack_four_bytes(block.pieces.data)[:-2]
    return np.concatenate([packed[1::3], packed[2::3]], dtype=np.uint32) >> 8


def _pack_four_bytes(data: np.ndarray) -> np.ndarray:
    """Pack the four bytes at each position into a big-endian uint32, zero-padding the end."""
    return np.ndarray(
        len(data), ">u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    )


def _build_suffix_tables(
    symbols: np.ndarray, room: np.ndarray, ranks: np.ndarray, depth: int
) -> list[Table]:
    """Build one table of comparison keys per residue, for suffixes of at least ``depth`` symbols.

    The keys are the ``first`` and ``second`` symbols, the ranks of the ``near`` and ``far`` sampled
    suffixes, and the trailing symbols of the prefix.
    """
    rank_starts = {1: 0, 2: len(range(1, len(symbols) - 2, 3))}
    trailing_offsets = range(3 * _sampled_depth(depth), depth)
    symbol_offsets = {
        "first": 0,
        "second": 1,
        **{f"symbol{offset}": offset for offset in trailing_offsets},
    }
    tables = []
    for residue, sample_offsets in enumerate(_SAMPLE_OFFSETS):
        count = len(range(residue, len(symbols) - depth + 1, 3))
        columns = {
            name: symbols[residue + offset :: 3][:count]
            for name, offset in symbol_offsets.items()
        }
        for name, offset in zip(("near", "far"), sample_offsets):
            triple_index, sampled_residue = divmod(residue + offset, 3)
            columns[name] = ranks[rank_starts[sampled_residue] + triple_index :][:count]
        tables.append(Table(columns, room[residue::3][:count] >= depth))
    return tables


def _build_byte_suffix_tables(depth: int, block: Block) -> list[Table]:
    """Build a block's byte-level suffix tables, with positions (``place``) and packed tail bytes."""
    data, tables = block.pieces.data, []
    packed_tails = _pack_four_bytes(data)[depth - 4 :]
    for residue, table in enumerate(
        _build_suffix_tables(data, _room(depth, block), block.stack[0], depth)
    ):
        columns = {
            name: table.columns[name] for name in ("near", "far", "first", "second")
        }
        stop = residue + 3 * len(table.fits)
        extra_columns = {
            "symbols": packed_tails[residue:stop:3].astype(np.uint32),
            "place": np.arange(residue, stop, 3, dtype=np.uint32),
        }
        tables.append(Table(extra_columns | columns, table.fits))
    return tables


def _fields(names: Sequence[str], residue: int, other_residue: int) -> list[str]:
    """Return the fields used to compare a record of ``residue`` with one of ``other_residue``."""
    leading_fields = _COMPARISON_KEYS[residue][other_residue] if "near" in names else ()
    return [*leading_fields, *(name for name in names if name.startswith("symbol"))]


def _sort_keys(
    table: Columns, residue: int, rows: np.ndarray | slice = slice(None)
) -> list[np.ndarray]:
    """Return the sort keys for one residue's records.

    When the records include a rank, the first key resolves nearly all comparisons.
    """
    columns = [table[name][rows] for name in _fields(list(table), residue, residue)]
    num_leading = (
        len(_COMPARISON_KEYS[residue][residue]) if "near" in table else len(columns)
    )
    return [sort_key(columns[:num_leading]), *columns[num_leading:]]


def _to_records(table: Columns, rows: np.ndarray) -> np.ndarray:
    columns = [column[rows] for column in table.values()]
    return np.rec.fromarrays(columns, names=list(table)).view(np.ndarray)


def _rank_records(
    blocks: Blocks, sort: Sort, samples: list[np.ndarray], next_tables: TablesFn
) -> Blocks:
    """Compute the global dense rank of each record in ``sort`` and store it on its block's stack.

    Each block also samples ``next_tables``, so the next sort needs no separate sampling pass.
    """
    (tables, height), rate = sort, _sampling_rate(blocks)
    response_table = _sample_sort(blocks, tables, samples, _compute_rank_responses)
    counts = dict(response_table.rows.select("bucket", "names").distinct().collect())
    bucket_offsets = counts_to_offsets(
        [counts.get(bucket, 0) for bucket in range(max(counts, default=0) + 1)]
    )
    bucket_offsets = bucket_offsets.astype(np.min_scalar_type(bucket_offsets[-1]))

    def apply_ranks(block: Block, responses: Responses) -> Block:
        ranks = _decode_ranks(responses, bucket_offsets)
        all_tables = tables(block)
        record_ranks = np.zeros(
            sum(len(table.fits) for table in all_tables), bucket_offsets.dtype
        )
        for residue, table in enumerate(all_tables):
            first_rows, group_ids = group_rows(*table.keys(residue, table.fits))
            record_ranks[residue :: len(all_tables)][table.fits] = ranks[group_ids]
            ranks = ranks[len(first_rows) :]
        ranked = block._replace(stack=(*block.stack[:height], record_ranks))
        return ranked._replace(sample=_sample_records(next_tables, rate, ranked))

    ranked_blocks = blocks.revise(response_table, apply_ranks)
    blocks.table.release()
    return ranked_blocks


def _sampling_rate(blocks: Blocks) -> float:
    return min(_SAMPLES_PER_BUCKET / blocks.sizes.bucket_records, 1 / 3)


def _sample_records(tables: TablesFn, rate: float, block: Block) -> np.ndarray:
    """Randomly sample records of residue 0, whose suffixes are comparable with any residue's."""
    all_tables = tables(block)
    rng = np.random.default_rng(block.number)
    columns, in_bounds = all_tables[0]
    count = np.count_nonzero(in_bounds)
    rows = rng.integers(max(count, 1), size=rng.binomial(count, rate * len(all_tables)))
    return _to_records(columns, np.flatnonzero(in_bounds)[rows])


def _sample_sort(
    blocks: Blocks,
    tables: TablesFn,
    samples: list[np.ndarray],
    answer: Callable[..., pa.Table],
) -> WorkTable:
    """Range-partition each block's distinct records into buckets and store the bucket responses.

    ``samples`` provides the splitters and a total size estimate, which sets the number of waves.
    """
    if not samples:
        return blocks.ask([], answer)
    dtype = samples[0].dtype
    rate = _sampling_rate(blocks)
    sample = np.concatenate(samples, dtype=dtype)
    order = np.lexsort([sample[name] for name in reversed(_fields(dtype.names, 0, 0))])
    splitters = sample[order][_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET].copy()

    num_waves = int(sample.nbytes / rate) // blocks.wave_bytes + 1
    wave_bounds = np.unique(
        np.linspace(0, len(splitters) + 1, num_waves + 1).astype(int)
    )
    partitioners = [
        partial(_partition_records, tables, splitters, *bucket_range)
        for bucket_range in pairwise(wave_bounds)
    ]
    return blocks.ask(partitioners, partial(answer, dtype))


def _partition_records(
    tables: TablesFn, splitters: np.ndarray, first: int, stop: int, block: Block
) -> pa.RecordBatch:
    """Partition a block's distinct records into packets for the buckets in ``[first, stop)``."""
    packets = []
    for residue, table in enumerate(tables(block)):
        fields = list(table.columns)
        record_fields, splitter_fields = _fields(fields, residue, 0), _fields(
            fields, 0, residue
        )
        leading_key = np.ascontiguousarray(table.columns[record_fields[0]])
        key_bounds = [
            0,
            *splitters[record_fields[0]].tolist(),
            np.iinfo(leading_key.dtype).max,
        ]
        in_wave = (
            table.fits
            & (leading_key >= key_bounds[first])
            & (leading_key <= key_bounds[stop])
        )
        rows = np.flatnonzero(in_wave)
        records = _to_records(
            table.columns, rows[first_row_indices(*table.keys(residue, rows))]
        )
        bucket_bounds = np.searchsorted(
            np.rec.fromarrays([records[name] for name in record_fields]),
            np.rec.fromarrays([splitters[name] for name in splitter_fields]),
        )
        bucket_bounds = np.concatenate([[0], bucket_bounds, [len(records)]])
        packets.append(
            encode_packets(
                block.number,
                residue,
                records,
                bucket_bounds.clip(*bucket_bounds[[first, stop]]),
            )
        )
    return pa.concat_batches(packets)


def _merge_and_rank(
    records: np.ndarray, residues: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Dense-rank records by merging the residues and comparing each suffix with its predecessor."""
    fields = records.dtype.names
    if not residues.any():
        return group_rows(*_sort_keys({name: records[name] for name in fields}, 0))[1]
    bounds = counts_to_offsets(counts)[
        np.searchsorted(residues, np.arange(residues[-1] + 2))
    ]
    sorted_runs, run_group_ids = [], []
    for residue, (start, stop) in enumerate(pairwise(bounds)):
        residue_records = records[start:stop]
        first_rows, group_ids = group_rows(
            *_sort_keys({name: residue_records[name] for name in fields}, residue)
        )
        sorted_runs.append(residue_records.take(first_rows))
        run_group_ids.append(group_ids)

    merged_positions = [np.arange(len(run)) for run in sorted_runs]
    ties_with_previous = [np.zeros(len(run), bool) for run in sorted_runs]
    for a, b in combinations(range(len(sorted_runs)), 2):
        left = [sorted_runs[a][name] for name in _fields(fields, a, b)]
        right = [sorted_runs[b][name] for name in _fields(fields, b, a)]
        insertion_points, is_tie = _searchsorted_rows(
            left, right, len(_COMPARISON_KEYS[a][b])
        )
        merged_positions[a] += np.bincount(
            insertion_points, minlength=len(sorted_runs[a]) + 1
        ).cumsum()[:-1]
        merged_positions[b] += insertion_points
        ties_with_previous[b] |= is_tie

    is_new_rank = np.empty(sum(map(len, sorted_runs)), bool)
    is_new_rank[np.concatenate(merged_positions)] = ~np.concatenate(ties_with_previous)
    ranks = np.cumsum(is_new_rank) - 1
    return np.concatenate(
        [
            ranks[positions][group_ids]
            for positions, group_ids in zip(merged_positions, run_group_ids)
        ]
    )


def _searchsorted_rows(
    left: list[np.ndarray], right: list[np.ndarray], num_leading: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``right`` row, return the number of ``left`` rows <= it and whether one equals it.

    Both inputs are the columns of distinct rows sorted in ascending order. The search uses the
    first ``num_leading`` columns and falls back to all columns only for rows that remain ambiguous.
    """
    key = sort_key(
        map(np.concatenate, zip(left[:num_leading], right[:num_leading])), in_runs=True
    )
    left_key, right_key = np.split(key, [len(left[0])])
    insertion_points = np.searchsorted(left_key, right_key, "right")
    is_tie = (insertion_points > 0) & (key[insertion_points - 1] == right_key)

    right_ties = np.flatnonzero(is_tie)
    left_ties = insertion_points[right_ties] - 1
    has_mismatch = np.zeros(len(right_ties), bool)
    for left_column, right_column in zip(left[num_leading:], right[num_leading:]):
        has_mismatch |= left_column[left_ties] != right_column[right_ties]
    if len(ambiguous := right_ties[has_mismatch]):
        starts = np.searchsorted(left_key, right_key[ambiguous])
        is_first = changes(starts)
        _, candidates = expand_ranges(
            starts[is_first], (insertion_points[ambiguous] - starts)[is_first]
        )
        candidate_offsets, is_tie[ambiguous] = _searchsorted_rows(
            [column[candidates] for column in left],
            [column[ambiguous] for column in right],
            len(left),
        )
        insertion_points[ambiguous] = (
            starts + candidate_offsets - np.searchsorted(candidates, starts)
        )
    return insertion_points, is_tie


def _compute_rank_responses(dtype: np.dtype, packets: pa.Table) -> pa.Table:
    """Compute each record's rank within its bucket and encode the responses.

    Ranks ascend within a packet, so delta encoding keeps the values small.
    """
    packets = packets.sort_by("kind")
    records, counts = decode_packets(packets, dtype)
    ranks = _merge_and_rank(records, packets["kind"].to_numpy(), counts)
    bounds = counts_to_offsets(counts)
    deltas = np.diff(ranks, prepend=0)
    deltas[bounds[:-1]] = ranks[bounds[:-1]]
    overflow_indices = np.flatnonzero(deltas >= _STRIDE)
    marker_counts, deltas[overflow_indices] = np.divmod(
        deltas[overflow_indices], _STRIDE
    )
    marker_positions = np.repeat(overflow_indices, marker_counts)
    encoded = np.insert(deltas.astype(np.uint16), marker_positions, _STRIDE)
    lengths = counts + np.diff(np.searchsorted(marker_positions, bounds))
    return encode_responses(packets, encoded, lengths, ranks.max() + 1)


def _decode_ranks(responses: Responses, bucket_offsets: np.ndarray) -> np.ndarray:
    """Decode ``_compute_rank_responses`` output and add ``bucket_offsets`` to get global ranks."""
    encoded = responses.data.view(np.uint16)
    lengths = responses.sizes // 2
    prefix_sums = counts_to_offsets(encoded)
    bases = (
        bucket_offsets[responses.buckets].astype(np.int64)
        - prefix_sums[counts_to_offsets(lengths)[:-1]]
    )
    return (prefix_sums[1:] + np.repeat(bases, lengths)).astype(bucket_offsets.dtype)[
        encoded != _STRIDE
    ]


def _flag_first_occurrences(dtype: np.dtype, packets: pa.Table) -> pa.Table:
    """Flag the earliest suffix in each group of suffixes with an equal prefix."""
    packets = packets.sort_by("kind")
    records, counts = decode_packets(packets, dtype)
    ranks = _merge_and_rank(records, packets["kind"].to_numpy(), counts)
    _, block_order = group_rows(packets["block"].to_numpy())
    positions = np.repeat(block_order << 32, counts) + records["place"]
    earliest = np.full(ranks.max() + 1, positions.max())
    np.minimum.at(earliest, ranks, positions)
    return encode_responses(
        packets, earliest[ranks] == positions, counts, len(earliest)
    )
