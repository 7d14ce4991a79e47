"""Test secret spans against Python's re module, and the Markov models on unseen tokens.

All credentials in this file are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan
from tillworks.llm.jobs import secret_spans
from tillworks.llm.secret_scan import find_secrets, fit_randomness_model, label_tokens

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        label_tokens(
            documents(
                spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(8)]
            )
        )
    )


def scan_texts(spark, model, texts) -> list[list[tuple]]:
    rows = find_secrets(documents(spark, enumerate(texts)), model).collect()
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "A1" * 8, "c0ffee" * 2]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=token : abcdefg", f"token={'ab' * 12}"]
    texts += [
        "😀 secret = 'abcdef' " * 3000,
        *(text for _, text in make_edge_case_documents()),
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, model, texts)
    ]
    assert actual == [find_pattern_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(PATTERNS)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    text = f"😀 Token = '{'ab' * 12}', secret=short"
    row = secret_spans(
        spark, write_corpus(tmp_path, documents=[{"doc_id": 1, "text": text}])
    ).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(20, 44)))
        for i in range(300)
    ]
    detections = scan_texts(spark, model, [f"é use {key}, please" for key in keys])
    assert sum(
        ("random", 6, 6 + len(key)) in spans for key, spans in zip(keys, detections)
    ) >= 0.95 * len(keys)

    benign_text = (
        "getCustomerOrderHistory MAXIMUM_CONNECTION_POOL internationalization render_template_fragment "
        "docs/getting-started/installation Geschwindigkeitsbegrenzung 4111222233334444 release-notes-2024-03-15"
    )
    assert scan_texts(spark, model, [benign_text]) == [[]]


def test_scan_preserves_rows_and_columns_without_python_udfs_or_shuffles(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result = find_secrets(docs, model)
    assert result.drop("secrets").collect() == docs.collect()
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    assert find_secrets(documents(spark, []), model).collect() == []


def test_model_without_valid_training_samples_detects_nothing(spark):
    empty_model = fit_randomness_model(
        make_df(spark, "token string, is_random boolean", [(None, True), ("abc", None)])
    )
    assert scan_texts(spark, empty_model, ["xK9qT2vLp0ZrW8mN4bYc"]) == [[]]


def test_job_hashes_pattern_spans(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in stored(sample_dir, "documents").to_pylist()
    }
    rows = secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_pattern_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
