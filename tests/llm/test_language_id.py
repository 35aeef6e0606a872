"""Test language identification on unseen text and Viterbi span segmentation."""

import numpy as np
import pytest

from salesweave.llm.language_id import identify_languages, train_language_model
from salesweave.llm.queries import run_language_id
from salesweave.llm.viterbi import best_spans
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(15)
    ]
    rows += [(1, None, "en"), (2, "no label", None), (3, "123", "digits")]
    return train_language_model(documents(spark, rows, "lang string"))


def predict_languages(spark, model, rows):
    return identify_languages(documents(spark, rows), model).collect()


@pytest.mark.parametrize("spread, penalty", [(30, 25), (2, 400), (10, 0)])
def test_path_score_matches_reference_viterbi(spread, penalty):
    scores = np.random.default_rng(1).integers(-spread, 1, (3, 700)).astype(np.int32)
    restarts = np.array([0, 1, 64, 300])
    starts, labels = best_spans(scores, restarts, penalty)

    state = np.zeros(3)
    for i, column in enumerate(scores.T):
        state = (
            np.maximum(state, state.max() - (0 if i in restarts else penalty)) + column
        )
    path = np.repeat(labels, np.diff([*starts, 700]))
    assert set(restarts) <= set(starts)
    assert (
        scores[path, np.arange(700)].sum() - penalty * (len(starts) - 4) == state.max()
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [("en", 60), ("de", 20), ("ru", 1), ("es", 20)]
    texts = [generate_text("unseen", num_words, lang) for lang, num_words in segments]
    [row] = predict_languages(spark, model, [(1, "\U0001f600 " + ". ".join(texts))])
    actual = [(span.lang, row.text[span.start : span.end]) for span in row.spans]
    assert actual == [(lang, text) for (lang, _), text in zip(segments, texts)]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.7


def test_single_loanword_does_not_start_new_span(spark, model):
    [row] = predict_languages(
        spark,
        model,
        [(1, f"{generate_text('a', 30)} verschung {generate_text('b', 30)}")],
    )
    assert [span.lang for span in row.spans] == ["en"] and row.score > 0.99


@pytest.mark.parametrize(
    "filler", [generate_text(0, 30, "de"), None], ids=["copies", "nulls"]
)
def test_duplicate_and_null_texts_do_not_shrink_training_sample(spark, filler):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for lang in ("de", "en")
        for n in range(40)
    ]
    baseline, skewed = (
        train_language_model(
            documents(spark, training_rows, "lang string"), texts_per_language=20
        )
        for training_rows in (rows, rows + [(0, filler, "de")] * 5000)
    )
    assert skewed.languages == baseline.languages == ["de", "en"]
    assert np.array_equal(skewed.weights, baseline.weights)


def test_combining_marks_attach_to_preceding_letter(spark):
    # Two synthetic languages that have the same consonants and differ only in their vowel signs.
    words = {"aa": "काला माना", "ii": "कीली मीनीं"}
    rows = [(n, f"{text} " * 20, lang) for n, (lang, text) in enumerate(words.items())]
    model = train_language_model(documents(spark, rows, "lang string"))
    texts = [*words.values(), "\u0940\u0902", "1\u0301 \u0301"]
    single_partition_df = (
        documents(spark, list(enumerate(texts))).orderBy("doc_id").coalesce(1)
    )
    result = identify_languages(single_partition_df, model).collect()
    assert [row.lang_pred for row in result] == ["aa", "ii", "und", "und"]
    assert [span.end for row in result for span in row.spans] == list(
        map(len, words.values())
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3"),
        (2, "東京都"),
        (3, generate_text(0, 150_000, "de")),
    ]
    result = predict_languages(spark, model, rows)
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(rows) and all(row["a.b"] == "clutter" for row in result)
    assert {predictions[doc_id] for doc_id in (900, 901, 902, 1)} == {("und", 0)}
    assert predictions[2] == ("de", 0) and predictions[3] == ("de", 1)


def test_handles_empty_model_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, [], "lang string"))
    assert [
        row.lang_pred for row in predict_languages(spark, empty_model, [(1, "words")])
    ] == ["und"]
    assert predict_languages(spark, model, []) == []


def test_accuracy_on_held_out_documents(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out_df = (
        run_language_id(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.98
