"""Test that the secret scanner reports exact offsets. All credentials here are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from salesweave.llm.queries import run_secret_scan
from salesweave.llm.secret_scan import (
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_secrets_by_regex(text: str) -> tuple:
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [
        *(("assign", *m.span()) for m in assignments if len(m[2]) >= 6),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, generate_text(n, 300)) for n in range(40)), *EDGE_CASE_ROWS]
    )
    return train_randomness_model(generate_training_samples(docs_df))


def test_detected_spans_match_reference_regexes(spark, model):
    fragments = [
        "Token",
        "API_key",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é\U0001f600",
        "abc",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "passwd=", "ſecret=", "toKen="]
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(fragments, k=120))) for n in range(150)]
    rows += [*EDGE_CASE_ROWS, (7, "é token=abcdef " * 5000)]
    actual = Counter(
        (
            row.doc_id,
            tuple((s.kind, s.start, s.end) for s in row.secrets if s.kind != "random"),
        )
        for row in scan_secrets(documents(spark, rows), model).collect()
    )
    assert actual == Counter(
        (doc_id, find_secrets_by_regex(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    identifiers = [
        generate_text(f"name {n}", 8).title().replace(" ", "_" * (n % 2))
        for n in range(100)
    ]
    rows = [
        (n, f"é {name} is {key}.")
        for n, (name, key) in enumerate(zip(identifiers, keys))
    ]
    for row in scan_secrets(documents(spark, rows), model).collect():
        actual = [
            (secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets
        ]
        assert actual == [("random", keys[row.doc_id])]


def test_pattern_match_is_not_also_reported_as_random(spark, model):
    text = f'token = "{hashlib.sha1(b"made up").hexdigest()}"'
    [row] = scan_secrets(documents(spark, [(1, text)]), model).collect()
    assert [secret.kind for secret in row.secrets] == ["assign", "hex"]


def test_empty_input_produces_neutral_model(spark):
    neutral_model = train_randomness_model(
        generate_training_samples(documents(spark, []))
    )
    assert not neutral_model.log_ratios.any()
    assert scan_secrets(documents(spark, []), neutral_model).collect() == []


def test_scans_sample_corpus_without_python_udfs(spark, data_root):
    result_df = run_secret_scan(spark, f"{data_root}/sf0.01")
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    for row in result_df.join(docs_df, "doc_id").collect():
        expected = ",".join(
            ":".join(map(str, span)) for span in find_secrets_by_regex(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
