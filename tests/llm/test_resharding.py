"""Test that resharding preserves all rows, balances shard sizes and minimizes data movement."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq

from salesweave.llm.min_cost_flow import min_cost_flow
from salesweave.llm.resharding import (
    Transfer,
    files_as_shards,
    load_layout,
    plan_transfers,
    read_shards,
    reshard,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def size(row) -> int:
    return len((row.text or "").encode()) + 16


def written(spark, base_dir, rows, num_files):
    documents(spark, rows).repartition(num_files).write.parquet(
        str(base_dir / "old shards")
    )
    return files_as_shards(spark.read.parquet(str(base_dir / "old shards")))


def test_min_cost_flow_matches_optimal_assignment_cost():
    rng = random.Random(4)
    for _ in range(60):
        origins, destinations = rng.choices("abc", k=6), rng.choices("xyz", k=6)
        costs = {(a, b): rng.randint(1, 9) for a in "abc" for b in "xyz"}
        balances = Counter(origins)
        balances.subtract(destinations)
        flows = min_cost_flow(balances, costs)
        min_cost = min(
            sum(map(costs.get, zip(origins, perm)))
            for perm in permutations(destinations)
        )
        assert sum(costs[edge] * amount for edge, amount in flows.items()) == min_cost


def test_transfers_prefer_same_zone():
    transfers = plan_transfers({0: 10, 1: 5}, [0, 0, 8, 7], {0: "east", 3: "east"})
    assert transfers == [Transfer(0, 2, 3), Transfer(0, 3, 7), Transfer(1, 2, 5)]


def test_adding_and_removing_shards_moves_only_surplus(spark, lake, tmp_path):
    rows = [*((n, generate_text(n, 5 + n % 30)) for n in range(600)), *EDGE_CASE_ROWS]
    layout = written(spark, tmp_path, rows, 12)
    layout = layout._replace(
        files=[file._replace(shard=file.shard % 3) for file in layout.files]
    )
    for capacities in ([1, 1, 1, 1, 1], [2, 0, 1]):
        before = {
            row[:2]: (row.shard, row.slot)
            for row in read_shards(spark, layout).collect()
        }
        old_paths = {file.path for file in layout.files}
        layout, transfers = reshard(layout, capacities, lake)
        result = read_shards(spark, layout).collect()

        assert Counter(row[:2] for row in result) == Counter(rows)
        assert all(row["a.b"] == row.path == "clutter" for row in result)
        total_size = sum(map(size, result))
        max_size = max(map(size, result))
        for shard, capacity in enumerate(capacities):
            shard_rows = [row for row in result if row.shard == shard]
            assert sorted(row.slot for row in shard_rows) == list(
                range(len(shard_rows))
            )
            assert (
                abs(
                    sum(map(size, shard_rows)) - total_size * capacity / sum(capacities)
                )
                <= max_size
            )
        assert not {t.origin for t in transfers} & {t.destination for t in transfers}
        unmoved = [
            row
            for row in result
            if row.doc_id != 903 and before[row[:2]][0] == row.shard
        ]
        assert all(before[row[:2]][1] == row.slot for row in unmoved)
        assert len(old_paths - {file.path for file in layout.files}) <= len(transfers)
        assert load_layout(lake, layout.schema) == layout


def test_more_shards_than_documents(spark, lake, tmp_path):
    layout = written(spark, tmp_path, [(1, "x" * 2_000_000), (2, None)], 1)
    result = read_shards(spark, reshard(layout, [1] * 40, lake)[0]).collect()
    assert sorted((row.doc_id, row.slot) for row in result) == [(1, 0), (2, 0)]


def test_file_names_are_not_treated_as_glob_patterns(spark, lake, tmp_path):
    (tmp_path / "old").mkdir()
    for doc_id, name in enumerate(["part[1]", "part1", "part{a,b} 5%"]):
        table = pa.table({"doc_id": [doc_id] * 3, "text": ["a", "b", "c"]})
        pq.write_table(table, tmp_path / "old" / f"{name}.parquet")
    layout, _ = reshard(
        files_as_shards(spark.read.parquet(str(tmp_path / "old"))), [1, 1], lake
    )
    assert Counter(row.doc_id for row in read_shards(spark, layout).collect()) == {
        0: 3,
        1: 3,
        2: 3,
    }


def test_empty_input_produces_no_files(spark, lake, tmp_path):
    layout, transfers = reshard(written(spark, tmp_path, [], 1), [1, 1], lake)
    assert layout.files == transfers == read_shards(spark, layout).collect() == []
