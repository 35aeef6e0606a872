"""Test the generic operators' large-table and skew-handling paths against brute-force results."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import accumulate, groupby, pairwise, product

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    sort_array,
    spark_partition_id,
)

from salesweave.operators.concurrency import repartition_if_few_files
from salesweave.operators.fuzzy_join import edit_distance_join
from salesweave.operators.gaps import find_gaps
from salesweave.operators.graph import find_terminal_nodes, connected_components
from salesweave.operators.joins import (
    BROADCAST_BYTES_SETTING,
    find_hot_keys,
    grid_join,
    lookup_join,
    salted_join,
)
from salesweave.operators.median import exact_median, with_median
from salesweave.operators.ordered_groups import with_adjacent_value, with_running_sums
from salesweave.operators.ranking import top_k_per_key
from salesweave.sources.scratch import stage
from salesweave.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, id, amount) rows sorted by key; a third share a hot key, a third a null key."""
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", None, f"k{rng.randrange(40)}"]), n, rng.randint(-9, 9))
        for n in range(900)
    ]
    return sorted(rows, key=lambda row: (str(row[0]), row[1]))


@pytest.fixture
def skewed_table(spark, skewed, as_if_large):
    return create_small_dataframe(
        spark, skewed, "key string, id long, amount long"
    ).repartition(4, "id")


def group_by_first_column(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_does_not_drop_or_duplicate_rows(
    spark, skewed, skewed_table, how
):
    names = {"hot": "H", None: "N", "k1": "one", "unused": "U"}
    lookup_df = create_small_dataframe(
        spark, list(names.items()), "key string, name string"
    )
    expected = {
        "left": [(*row, names.get(row[0])) for row in skewed],
        "inner": [(*row, names[row[0]]) for row in skewed if row[0] in names],
        "semi": [row for row in skewed if row[0] in names],
        "anti": [row for row in skewed if row[0] not in names],
    }
    assert_same_rows(
        collect_rows(lookup_join(skewed_table, lookup_df, ["key"], how)), expected[how]
    )


def test_hot_keys_are_detected_and_spread_across_partitions(spark, skewed_table):
    assert {row.key for row in find_hot_keys(skewed_table, ["key"]).collect()} == {
        "hot",
        None,
    }
    assert find_hot_keys(skewed_table, ["id"]) is None
    joined_df = lookup_join(
        skewed_table,
        create_small_dataframe(spark, [("hot", 1)], "key string, value int"),
        ["key"],
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("value").alias("rows"))
        .collect()
    )
    assert (
        max(p.rows for p in partition_counts)
        < sum(p.rows for p in partition_counts) / 2
    )


@pytest.mark.parametrize("join", [salted_join, partial(grid_join, block=100)])
def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large, join):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        floor(col("id") / 4000).alias("key")
    )
    joined_df = join(
        duplicates_df,
        create_small_dataframe(spark, [(0, 1)], "key long, value int"),
        ["key"],
    )
    partition_counts = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert partition_counts.total() == 4000 and max(partition_counts.values()) < 2000


def test_lookup_join_adds_broadcast_hint_only_within_size_limit(spark):
    def has_broadcast_hint() -> bool:
        joined_df = lookup_join(spark.range(10), spark.range(1000), ["id"])
        return (
            "strategy=broadcast"
            in joined_df._jdf.queryExecution().analyzed().toString()
        )

    assert has_broadcast_hint()
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert not has_broadcast_hint()


def test_grid_join_spreads_two_sided_skew_across_partitions(skewed, skewed_table):
    left_df = skewed_table.filter("id % 2 = 0").select("key", "id")
    right_df = skewed_table.filter("id % 3 = 0").select("key", col("id").alias("other"))
    joined_df = grid_join(left_df, right_df, ["key"], block=16).withColumn(
        "task", spark_partition_id()
    )
    pairs = collect_rows(joined_df)
    expected = [
        (left_key, left_id, right_id)
        for (left_key, left_id, _), (right_key, right_id, _) in product(skewed, skewed)
        if left_key is not None
        and left_key == right_key
        and left_id % 2 == 0
        and right_id % 3 == 0
    ]
    assert_same_rows([pair[:3] for pair in pairs], expected)
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 3


def test_repartitions_only_tables_with_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        stage(spark.range(0, 100 * cores, 1, n)) for n in (1, cores)
    )
    assert (
        repartition_if_few_files(single_file_df, "id").rdd.getNumPartitions() == cores
    )
    assert repartition_if_few_files(multi_file_df, "id") is multi_file_df


def test_sharded_top_k_is_exact_for_large_k(spark):
    df = spark.range(5000).withColumn("key", col("id") < 10)
    top_k_df = top_k_per_key(df, ["key"], [desc("id")], 1500).filter("NOT key")
    assert sorted(collect_rows(top_k_df.drop("key"))) == [
        (n, 5000 - n) for n in range(1, 1501)
    ]


def test_running_sums_carry_across_slice_boundaries(skewed, skewed_table):
    expected = [
        (*row, running_sum, sum(member[2] for member in group))
        for group in group_by_first_column(skewed)
        for row, running_sum in zip(group, accumulate(member[2] for member in group))
    ]
    assert_same_rows(
        collect_rows(
            with_running_sums(skewed_table, ["id"], {"sum": col("amount")}, ["key"])
        ),
        expected,
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_lag_and_lead_work_across_slice_boundaries(skewed, skewed_table, step):
    expected = [
        (*row, group[i + step][2] if 0 <= i + step < len(group) else None)
        for group in group_by_first_column(skewed)
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        collect_rows(
            with_adjacent_value(skewed_table, ["key"], ["id"], "amount", "other", step)
        ),
        expected,
    )


@pytest.mark.parametrize("column", ["id", "amount"])
def test_medians_are_exact(skewed, skewed_table, column):
    column_index = skewed_table.columns.index(column)
    expected = [
        (
            group[0][0],
            len(group),
            Decimal(statistics.median(row[column_index] for row in group)),
        )
        for group in group_by_first_column(skewed)
    ]
    assert set(collect_rows(exact_median(skewed_table, ["key"], column))) == set(
        expected
    )


def test_with_median_handles_hot_and_regular_keys(skewed, skewed_table):
    expected = [
        (*row, len(group), statistics.median(member[2] for member in group))
        for group in group_by_first_column(skewed)
        for row in group
    ]
    assert Counter(
        collect_rows(with_median(skewed_table, ["key"], "amount"))
    ) == Counter(expected)


def test_gaps_are_found_within_and_between_blocks(spark):
    rng = random.Random(4)
    boundaries = [
        2**bits + offset
        for bits in (6, 7, 21, 22, 42, 43, 62)
        for offset in (-2, -1, 0, 1)
    ]
    series = {
        "dense": [*rng.choices(range(600), k=900), *range(1000, 1300)],
        "edges": [0, *rng.sample(boundaries, 20), 2**63 - 1],
        "sparse": [rng.randrange(10**18) for _ in range(50)],
        "single": [5, 5],
    }
    df = create_small_dataframe(
        spark,
        [(key, n) for key, numbers in series.items() for n in numbers],
        "key string, n long",
    )
    expected = [
        (key, a + 1, b - 1)
        for key, numbers in series.items()
        for a, b in pairwise(sorted(numbers))
        if b > a + 1
    ]
    assert_same_rows(collect_rows(find_gaps(df, ["key"], "n")), expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark, as_if_large):
    nodes = random.Random(5).sample(range(-500, 500), 150)
    path = nodes[:60]
    star = nodes[60:140]
    cycle = nodes[140:149]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        (nodes[149],) * 2,
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    )
    components = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (path, star, cycle))
    )
    assert all(label in members for label, members in components)


@pytest.mark.parametrize("length", [1, 7, 8])
def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(spark, length):
    chain = [(node, node + 1) for node in range(length + 1)]
    other_edges = [(100, 101), (101, 100), (102, 100), (103, 103), (104, None)]
    expected = [(node, length, length - node) for node, _ in chain]
    expected += [*((node, None, None) for node in range(100, 104)), (104, 104, 0)]
    assert_same_rows(
        collect_rows(
            find_terminal_nodes(
                create_small_dataframe(
                    spark, chain + other_edges, "node long, next long"
                )
            )
        ),
        expected,
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, crowd):
    # Synthetic random strings with random typos.
    rng = random.Random(6)
    alphabet = "abé\N{GRINNING FACE}"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *alphabet])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        return text

    references = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 24))) for _ in range(70)
    }
    references |= {
        "".join(rng.choices(alphabet, k=5)) + " the same long tail" for _ in range(40)
    }
    probes = {add_typos(text) for text in sorted(references) * 3}
    pairs_df = edit_distance_join(
        create_small_dataframe(
            spark,
            [(key, text) for text in probes for key in (1, 2)],
            "key int, text string",
        ),
        create_small_dataframe(
            spark, [(1, text) for text in references], "key int, match string"
        ),
        ["key"],
        crowd,
    )
    candidates = [
        (1, a, b, edit_distance(a, b))
        for a in probes
        for b in references
        if abs(len(a) - len(b)) <= 2
    ]
    assert_same_rows(
        collect_rows(pairs_df), [pair for pair in candidates if pair[3] <= 2]
    )
