"""A self-join of documents on the Jaccard similarity of their word n-grams.

Texts that share a MinHash band are candidate pairs. Their signatures are compared incrementally,
and a pair is pruned as soon as the posterior probability that it reaches the threshold falls below
a tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). Texts are fetched only for the
remaining pairs, which are verified by the exact Jaccard similarity of their n-gram sets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from salesweave.errors import ParameterError, require_positive
from salesweave.llm import tiles
from salesweave.llm.arrays import (
    to_list_array,
    to_matrix,
    changes,
    expand_ranges,
    counts_to_offsets,
    slice_by_weight,
)
from salesweave.llm.corpus import (
    select_id_and_text,
    iter_chunks,
    hash_key,
    materialize,
    bloom_prefilter,
    text_digest,
    with_computed_columns,
)
from salesweave.llm.tile_tasks import (
    LEFT,
    LINK_SCHEMA,
    RIGHT,
    to_link_batch,
    summarise_links,
    iter_complete_tiles,
)
from salesweave.llm.words import (
    TextBuffer,
    hash_windows,
    hash_words,
    split_on_whitespace,
    to_text_buffer,
)
from salesweave.operators.joins import salted_join

# Each MinHash value is reduced to 16 bits, so that a band fits in one 64-bit integer.
_VALUES_PER_BAND = 4
_BANDS_PER_STEP = 8
_STRIPE_BYTES = 4 * 1024**2
_PAIRS_PER_BATCH = 200_000
_MATRIX_CELLS = 4_000_000


def similarity_classes(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """Group documents into classes of near-duplicates.

    Returns ``doc_id``, ``class_id``, ``n_links``, ``kept`` and the text ``digest`` for each row.

    Two rows are linked if their sets of ``words`` consecutive lowercase words have a Jaccard
    similarity of at least ``threshold``. Each connected component is a class, identified by its
    lowest document id; that document is marked ``kept``. ``tolerance`` is the approximate false
    negative rate for pairs exactly at the threshold. Pairs below the threshold are never linked.

    A text with fewer than ``words`` words is a single n-gram. Null texts and texts without words
    are never linked. Duplicate rows link to each other and get the same result. Null ids sort last.
    """
    require_positive("words", words)
    if not (0 < threshold < 1 and 0 < tolerance < 1):
        raise ParameterError("threshold and tolerance must lie between 0 and 1")
    rows = select_id_and_text(docs)
    least_matches = min_matches_per_step(threshold, tolerance)
    texts = _compute_signatures(rows, words, len(least_matches) * _BANDS_PER_STEP)
    candidates = _find_candidate_pairs(texts, least_matches)

    prefiltered = bloom_prefilter(
        texts.select("node", "copies", "text"), candidates, ["node"]
    )
    candidate_texts = candidates.join(prefiltered, "node")
    verify = partial(_verify_pairs, words, threshold)
    links = materialize(
        tiles.partition_by_tile(candidate_texts, "slot").mapInArrow(verify, LINK_SCHEMA)
    )

    nodes = tiles.with_components(
        texts.select("node", "digest", "first_id", "copies"), links
    )
    classes = tiles.with_classes(nodes, links).select("digest", "leader", "n_links")
    digests = materialize(rows.select("doc_id", text_digest().alias("digest")))
    leader = col("leader")
    is_singleton = col("leader").isNull()
    is_leader = leader.first_id.eqNullSafe(col("doc_id")) & (
        leader.digest == col("digest")
    )
    return salted_join(digests, classes, ["digest"], "left").select(
        "doc_id",
        when(is_singleton, col("doc_id")).otherwise(leader.first_id).alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (is_singleton | is_leader).alias("kept"),
        "digest",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one unchanged row per ``similarity_classes`` class, also dropping exact duplicates."""
    classes = similarity_classes(docs, **options)
    leader_keys = classes.filter("kept").select(
        hash_key("doc_id", "digest").alias("key")
    )
    keyed = docs.select(
        hash_key("doc_id", text_digest()).alias("key"), struct("*").alias("row")
    )
    return (
        keyed.dropDuplicates(["key"]).join(leader_keys, "key", "semi").select("row.*")
    )


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the cumulative MinHash matches a pair needs after each step to remain a candidate.

    There are enough steps for a pair at the threshold to share a band with probability at least
    ``1 - tolerance``. With a uniform prior and ``m`` matches in ``n`` values, the similarity has a
    beta posterior, whose mass above the threshold is the binomial CDF at ``m`` for ``n + 1`` trials.
    """
    num_bands = math.log(tolerance) / math.log1p(-(threshold**_VALUES_PER_BAND))
    min_matches = []
    for step in range(math.ceil(num_bands / _BANDS_PER_STEP)):
        trials = (step + 1) * _BANDS_PER_STEP * _VALUES_PER_BAND + 1
        posteriors = accumulate(
            math.exp(
                math.log(math.comb(trials, matches))
                + matches * math.log(threshold)
                + (trials - matches) * math.log1p(-threshold)
            )
            for matches in range(trials - 1)
        )
        min_matches.append(sum(posterior < tolerance for posterior in posteriors))
    return min_matches


def _shingles(column: pa.Array, ngram_size: int) -> TextBuffer:
    """Hash every word n-gram of each text, padding shorter texts to a single n-gram."""
    texts = to_text_buffer(pc.utf8_lower(column))
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.bounds)
    offsets = counts_to_offsets(word_counts + ngram_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[expand_ranges(offsets[:-1], word_counts)[1]] = hash_words(texts.data, words)
    shingle_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    _, positions = expand_ranges(offsets[:-1], shingle_counts)
    return TextBuffer(
        hash_windows(padded, ngram_size)[positions], counts_to_offsets(shingle_counts)
    )


def _compute_signatures(df: DataFrame, words: int, num_bands: int) -> DataFrame:
    """Return a ``node`` id, ``copies`` count and ``signature`` per distinct text that has words."""
    # Multiplying by an odd number permutes the 32-bit hashes.
    factors = (
        np.random.default_rng(0).integers(
            0, 2**32, num_bands * _VALUES_PER_BAND, np.uint32
        )
        | 1
    )

    def compute_minhash(column: pa.Array) -> list[pa.Array]:
        shingles, bounds = _shingles(column, words)
        has_words = np.diff(bounds) > 0
        hashes = (shingles >> 32).astype(np.uint32)
        starts = bounds[:-1][has_words]
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors], axis=1
        )
        values = ((minhashes * 0x9E3779B1) >> 16).astype(np.uint16)
        return [
            to_list_array(
                counts_to_offsets(has_words * num_bands), values.ravel().view(np.int64)
            )
        ]

    copies = count("*").alias("copies")
    first_id = F.min("doc_id").alias("first_id")
    texts = df.groupBy("text").agg(copies, first_id)
    signatures = with_computed_columns(
        texts, compute_minhash, "signature array<long>"
    ).withColumns(
        {
            "node": monotonically_increasing_id(),
            "digest": text_digest(),
            "bytes": octet_length("text"),
        }
    )
    return materialize(signatures, compression="zstd").filter(size("signature") > 0)


def _find_candidate_pairs(texts: DataFrame, least_matches: list[int]) -> DataFrame:
    """Return the nodes to verify per ``tile``, each with its ``slot`` and its ``partners`` slots."""
    banded = texts.select(
        "node", "bytes", posexplode("signature").alias("band", "bucket")
    )
    size_load = least(col("bytes") / _STRIPE_BYTES, lit(1))
    load = greatest(size_load, lit(1 / tiles.STRIPE_MEMBERS))
    tiled = tiles.assign_tiles(banded, ["band", "bucket"], load)
    members = tiled.drop("bucket").join(texts.select("node", "signature"), "node")
    prune = partial(_prune_pairs, least_matches)
    schema = "tile string, node long, slot long, partners array<int>"
    return materialize(
        tiles.partition_by_tile(members, "side", "node").mapInArrow(prune, schema)
    )


def _prune_pairs(
    least_matches: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs in bounded batches and yield the nodes of the remaining pairs."""
    for table, bounds in iter_complete_tiles(batches):
        signatures = to_matrix(table["signature"])
        side = table["side"].to_numpy()
        tile, row = expand_ranges(bounds[:-1], np.diff(bounds))
        right_starts = bounds[:-1] + np.bincount(
            tile[side == LEFT], minlength=len(bounds) - 1
        )
        partner_starts = np.where(side == LEFT, right_starts[tile], row + 1)
        pair_counts = np.where(side == RIGHT, 0, bounds[1:][tile] - partner_starts)

        for tile_slice in slice_by_weight(
            np.add.reduceat(pair_counts, bounds[:-1]), _PAIRS_PER_BATCH
        ):
            tile_rows = row[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            pairs = []
            for chunk in slice_by_weight(pair_counts[tile_rows], _PAIRS_PER_BATCH):
                idx, b = expand_ranges(
                    partner_starts[tile_rows[chunk]], pair_counts[tile_rows[chunk]]
                )
                a, b = _deduplicate_band_pairs(
                    signatures, table["band"].to_numpy(), tile_rows[chunk][idx], b
                )
                pairs.append(_filter_by_posterior(signatures, a, b, least_matches))
            a, b = np.concatenate(pairs, axis=1)
            partner_counts = np.bincount(a, minlength=len(row))
            paired_rows = np.flatnonzero(
                partner_counts + np.bincount(b, minlength=len(row))
            )
            if len(paired_rows):
                slots = row - bounds[tile]
                yield pa.record_batch(
                    {
                        "tile": table["tile"].take(paired_rows).combine_chunks(),
                        "node": table["node"].to_numpy()[paired_rows],
                        "slot": slots[paired_rows],
                        "partners": to_list_array(
                            counts_to_offsets(partner_counts[paired_rows]),
                            slots[b].astype("i4"),
                        ),
                    }
                )


def _deduplicate_band_pairs(
    signatures: np.ndarray, bands: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that match on an earlier band, so that each is processed in only one bucket."""
    for band, buckets in enumerate(signatures.T[: bands[a].max(initial=0)]):
        keep_mask = (buckets[a] != buckets[b]) | (bands[a] <= band)
        a, b = a[keep_mask], b[keep_mask]
    return a, b


def _filter_by_posterior(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, least_matches: list[int]
) -> np.ndarray:
    """Return the pairs whose posterior probability stays above the tolerance at every step."""
    matches = np.zeros(len(a), np.int64)
    steps = np.split(signatures.view(np.uint16), len(least_matches), axis=1)
    for values, required_matches in zip(steps, least_matches):
        matches += np.count_nonzero(values[a] == values[b], axis=1)
        is_candidate = matches >= required_matches
        a = a[is_candidate]
        b = b[is_candidate]
        matches = matches[is_candidate]
    return np.stack([a, b])


def _verify_pairs(
    words: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs by exact Jaccard similarity and summarise the links."""
    for table, bounds in iter_complete_tiles(iter_chunks(batches)):
        shingles, shingle_bounds = _shingles(table["text"].combine_chunks(), words)
        nodes, copies, slots = (
            table[name].to_numpy() for name in ("node", "copies", "slot")
        )
        partner_lists = table["partners"].combine_chunks()
        partners = partner_lists.flatten().to_numpy()
        counts = partner_lists.value_lengths().to_numpy()
        partner_bounds = counts_to_offsets(counts)
        summaries = []
        for start, stop in pairwise(bounds):
            rows = slice(start, stop)
            overlaps = _count_shared_shingles(
                shingles, shingle_bounds[start : stop + 1]
            )
            a = np.repeat(np.arange(stop - start), counts[rows])
            b = np.searchsorted(
                slots[rows], partners[partner_bounds[start] : partner_bounds[stop]]
            )
            intersection = overlaps[a, b]
            sizes = overlaps.diagonal()
            is_match = intersection / (sizes[a] + sizes[b] - intersection) >= threshold
            summaries.append(
                summarise_links(nodes[rows], copies[rows], a[is_match], b[is_match])
            )
        yield to_link_batch(summaries)


def _count_shared_shingles(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the distinct n-grams shared by each pair of the texts delimited by ``bounds``."""
    num_texts = len(bounds) - 1
    hashes = shingles[bounds[0] : bounds[-1]]
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    text_ids = np.repeat(np.arange(num_texts), np.diff(bounds))[order]
    is_distinct = changes(hashes, text_ids)
    hashes = hashes[is_distinct]
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=num_texts)

    is_first = changes(hashes)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    text_ids = text_ids[is_shared]
    overlaps = np.zeros((num_texts, num_texts))
    width = max(_MATRIX_CELLS // num_texts, 1)
    for start in range(0, columns.max(initial=-1) + 1, width):
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((num_texts, columns[block][-1] - start + 1), np.float32)
        incidence[text_ids[block], columns[block] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps
