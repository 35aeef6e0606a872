"""Synthetic test corpora and brute-force reference implementations."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from salesweave.sources.tables import create_small_dataframe

SYLLABLES = {
    "en": "th he in er an re on st ing tion ly".split(),
    "de": "sch ein ung keit ver ü ß pf zu lich ge".split(),
    "es": "ción que ñ os ll rr ado ez í ja bo".split(),
    "ru": "ст но то на ен ов ни ра во ко пр".split(),
}

# Nulls, blank text, duplicate rows, a duplicate id, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (None, "a text without an id"),
    (None, None),
    (903, "twice the very same row"),
    (903, "twice the very same row"),
    (904, "one id"),
    (904, "with two texts"),
    (-5, "naïve 東京 \U0001f600 a b \x00 end"),
]

_INTERNAL_COLUMN_NAMES = (
    "key row node digest size shard slot score spans secrets copies block count position tile "
    "rate target class_id kept start path _slice _salt _metadata a.b"
).split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` random words replaced by unique tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition documents DataFrame with columns that clash with internal names."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_clashing_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_columns = {name: lit("clutter") for name in _INTERNAL_COLUMN_NAMES}
    return df.withColumns({**clashing_columns, "tags": create_map(lit("a"), lit(1))})


def sort_in_corpus_order(rows: list[tuple]) -> list[tuple[int | None, bytes]]:
    """Return (id, UTF-8 text) pairs sorted by id (nulls last), then by text checksum."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return sorted(
        encoded, key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32(row[1]))
    )


def expected_components(ids: list[int | None], adjacency: np.ndarray) -> Counter:
    """Count (id, minimum id in the connected component, degree) tuples, ignoring self-loops."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    components = [
        [ids[i] for i in np.flatnonzero(row) if ids[i] is not None] for row in reachable
    ]
    min_ids = [min(component, default=None) for component in components]
    return Counter(zip(ids, min_ids, adjacency.sum(axis=1).tolist()))


def mark_repeated_windows(
    sequences: Iterable[Sequence], window_size: int
) -> list[list[bool]]:
    """Return a mask per sequence, True for items in a window already seen in any sequence."""
    seen, masks = set(), []
    for sequence in sequences:
        masks.append([False] * len(sequence))
        for i in range(len(sequence) - window_size + 1):
            if (window := sequence[i : i + window_size]) in seen:
                masks[-1][i : i + window_size] = [True] * window_size
            seen.add(window)
    return masks


def find_marked_spans(mask: list[bool]) -> tuple:
    """Return the half-open (start, end) span of each run of True values."""
    bounds = [
        i
        for i, pair in enumerate(zip([False, *mask], [*mask, False]))
        if sum(pair) == 1
    ]
    return tuple(zip(bounds[::2], bounds[1::2]))
