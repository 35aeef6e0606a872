"""Test end to end that each stage feeds the next and the token store holds the final output."""

from collections import Counter

import corpus_pipeline
from salesweave.llm.token_store import read_tokens
from salesweave.sources.lake import Lake
from salesweave.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

# The benchmark item is synthetic, like the documents.
BENCHMARK_ITEM = f"{generate_text('question', 20)}? {generate_text('answer', 8)}."


def write_data_dir(spark, data_dir, rows) -> str:
    docs_df = documents(spark, rows, "lang string, source string")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    items_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, lake):
    clean_rows = [
        (n, generate_text(n, 120, "de" if n % 2 else "en")) for n in range(60)
    ]
    bad_rows = [
        (100, "1234 5678"),
        (101, clean_rows[0][1]),
        (102, replace_random_words(clean_rows[2][1], 1, 0)),
        clean_rows[4],
        (103, f"{generate_text('leak', 50)} {BENCHMARK_ITEM}"),
    ]
    rows = [
        (*row, "de" if row[0] % 2 else "en", "abc"[row[0] % 3]) for row in clean_rows
    ]
    rows += [
        (*row, None, None)
        for row in (*bad_rows, *EDGE_CASE_ROWS, (60, generate_text("long", 60_000)))
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    stored_rows = corpus_pipeline.run(spark, data_dir, lake.root).collect()

    id_counts = {}
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            lake.read(stage).schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        assert {row.score for row in lake.read(stage).select("score").collect()} == {
            "clutter"
        }
        id_counts[stage] = Counter(
            row.doc_id for row in lake.read(stage).select("doc_id").collect()
        )
    assert [id_counts["language_id"][n] for n in (100, 900, 901, 4, 101, 102)] == [
        0,
        0,
        0,
        2,
        1,
        1,
    ]
    assert [id_counts["jaccard_join"][n] for n in (4, 101, 102, 103)] == [1, 0, 0, 1]
    assert id_counts["jaccard_join"] - id_counts["decontamination"] == {103: 1}
    assert all(id_counts["decontamination"][n] == 1 for n in range(61))
    assert (
        set(id_counts["mixing"]) <= set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert Counter(row.doc_id for row in stored_rows) == id_counts["mixing"]
    assert read_tokens(Lake(spark, lake.path("token_store"))).count() == len(
        stored_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
