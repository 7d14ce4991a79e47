"""Test the SVD and longest common subsequence (LCS) against brute force, and leak detection on injected leaks.

The benchmark items and their paraphrases are synthetic.
"""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, tuples
from tillworks.llm import decontamination, latent_space
from tillworks.llm.decontamination import (
    LeakConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from tillworks.llm.jobs import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for i, other_word in enumerate(second):
            row.append(
                prev_row[i] + 1 if word == other_word else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(first, second) == row[-1]


def test_distributed_svd_finds_leading_singular_values(spark):
    texts = [f"{generate_text(i % 4, 28)} {generate_text(i, 4)}" for i in range(80)]
    tokenized = latent_space.plain_words(pa.array(texts))
    vocabulary = tokenized.vocabulary
    docs = documents(spark, enumerate(texts)).repartition(3)
    idf = latent_space.compute_idf(docs, vocabulary)
    singular_values, basis = latent_space.randomized_svd(
        docs.withColumn("share", lit(1.0)), vocabulary, idf, rank=4
    )

    passages = latent_space.split_passages(
        tokenized, tokenized.codes, len(vocabulary)
    ).weighted(idf)
    matrix = passages.times(np.eye(len(vocabulary) + 1, dtype=np.float32))
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:4], rel=1e-3
    )
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


def test_latent_space_spans_full_corpus(spark):
    item = [f"term{i}" for i in range(24)]
    texts = [" ".join(item[:3])] * 2000 + item[3:]
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item), None)])
    (index,) = decontamination.build_indexes(
        docs.repartition(3), benchmark, LeakConfig()
    )

    # Each trailing single-word text is orthogonal to all other texts.
    tokenized = latent_space.plain_words(pa.array([" ".join(item), *texts]))
    passages = latent_space.split_passages(
        tokenized, tokenized.codes, len(item)
    ).weighted(index._idf)
    assert index._basis.shape[1] == len(set(texts))
    assert np.linalg.norm(passages.times(index._basis), axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_detects_quotes_and_paraphrases_without_false_positives(spark):
    rng = random.Random(5)
    items = {
        item_id: words(f"item {item_id}", rng.randint(14, 70)) for item_id in range(60)
    }

    def paraphrase(item: list[str], stride: int) -> str:
        return " ".join(
            f"other{i}" if i % stride == 1 else word for i, word in enumerate(item)
        )

    leaks = [(item_id, ", ".join(item).upper()) for item_id, item in items.items()]
    leaks += [(item_id, paraphrase(item, 4)) for item_id, item in items.items()]
    leaks += [
        (item_id, f"{paraphrase(items[item_id], 2)} so it is Answer-{item_id}.")
        for item_id in range(10)
    ]
    negatives = [paraphrase(items[item_id], 2) for item_id in range(10)] + [
        f"answer {item_id}" for item_id in range(10)
    ]
    negatives += [" ".join(sorted(item)) for item in items.values()] + [""] * 100
    snippets = enumerate([text for _, text in leaks] + negatives)
    docs = [
        (
            i,
            f"{generate_text(i, rng.randint(0, 200))} {text} {generate_text(-i, i % 3 * 50)}",
        )
        for i, text in snippets
    ]

    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (item_id, " ".join(item), f"answer {item_id}")
            for item_id, item in items.items()
        ],
    )
    actual = set(
        tuples(
            find_leaks(documents(spark, docs), benchmark, LeakConfig(rank=64)).select(
                "doc_id", "item_id"
            )
        )
    )
    expected = {(doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)}
    assert {pair for pair in expected if pair[0] < 120} <= actual <= expected
    assert len(actual) >= len(expected) - 1


def test_rare_word_paraphrase_detection_matches_brute_force_window_scan(spark):
    items = {item_id: words(f"item {item_id}", 16 + item_id) for item_id in range(17)}
    word_counts = Counter(words("usual", 50_000))
    texts = []
    for (item_id, item), fraction, has_answer in product(
        items.items(), (0.35, 0.4, 0.5, 0.55, 0.6), (False, True)
    ):
        rarest_positions = sorted(range(len(item)), key=lambda i: word_counts[item[i]])[
            : int(fraction * len(item))
        ]
        paraphrase = [
            f"other{i}" if i in rarest_positions else word
            for i, word in enumerate(item)
        ]
        prefix = words(len(texts), len(texts) % 37)
        suffix = words(-len(texts), len(texts) % 3 * 20)
        texts.append(prefix + paraphrase + [f"answer{item_id}"] * has_answer + suffix)

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), items.items()):
        window_size = len(item) * 3 // 2 + 4
        max_lcs = max(
            lcs_length(item, text[start : start + window_size])
            for start in range(len(text))
        )
        if max_lcs >= 7 and max_lcs / len(item) >= (
            0.45 if f"answer{item_id}" in text else 0.6
        ):
            expected.append((doc_id, item_id, max_lcs / len(item)))
    assert 100 < len(expected) < len(texts)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (item_id, " ".join(item), f"answer{item_id}")
            for item_id, item in items.items()
        ],
    )
    actual = find_leaks(documents(spark, enumerate(map(" ".join, texts))), benchmark)
    assert_same_rows(actual.select("doc_id", "item_id", "overlap"), expected)


def test_latent_search_alone_detects_quotes_paraphrases_and_reordered_items_with_answers(
    spark,
):
    items = {item_id: [f"term{item_id}x{i}" for i in range(24)] for item_id in range(8)}
    texts, expected = [], []
    for item_id, item in items.items():
        paraphrase = [
            f"other{i}" if i % 4 == 1 else word for i, word in enumerate(item)
        ]
        leaks, negatives = [item, paraphrase, [*item[::-1], f"answer{item_id}"]], [
            item[::-1],
            [f"answer{item_id}"],
        ]
        texts += [
            f"{generate_text(item_id, 7 * item_id)} {' '.join(snippet)} {generate_text(-item_id, 40)}"
            for snippet in leaks + negatives
        ]
        expected += [[item_id]] * len(leaks) + [[]] * len(negatives)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (item_id, " ".join(item), f"answer{item_id}")
            for item_id, item in items.items()
        ],
    )
    (index,) = decontamination.build_indexes(
        documents(spark, enumerate(texts)), benchmark, LeakConfig()
    )

    index._finder.stretches = lambda word_ids, offsets: []
    assert [
        [leak["item_id"] for leak in doc_leaks]
        for doc_leaks in index.search(pa.array(texts)).to_pylist()
    ] == expected


def test_detects_partial_quote_at_every_offset(spark):
    item = [f"term{i}" for i in range(75)]
    quotes = [
        item[start : start + size]
        for size in (12, 13, 19, 21)
        for start in range(len(item) - size + 1)
    ]
    docs = [
        (
            i,
            f"{generate_text(i, i % 40)} {' '.join(quote)} {generate_text(-i, i % 3 * 9)}",
        )
        for i, quote in enumerate(quotes)
    ]
    split_quote_docs = [
        (-1, " ".join([*item[:7], "other", *item[7:14]])),
        (-2, " ".join(item[:7])),
        (-3, " ".join(item[7:14])),
    ]
    actual = find_leaks(
        documents(spark, docs + split_quote_docs),
        make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item), "unsaid")]),
    )
    assert_same_rows(
        actual.select("doc_id"),
        [(i,) for i, quote in enumerate(quotes) if len(quote) >= 13],
    )


def test_short_and_unsegmented_items_require_full_match(spark):
    items = [
        (1, "Who founded Velmora?", "Queen Ilsabet"),
        (2, "Characterise thermoluminescent Velmoran ceramics", None),
        (3, "Red or blue?", "blue"),
        (4, "维尔莫拉王国的第一座桥，是在哪一年建成的？", None),
        (5, "桥有多长？", "三百米"),
        (
            6,
            "甲有三个，乙有四个，丙有五个，丁有六个，戊有七个，己有八个，共有几个？",
            None,
        ),
        (7, "Thank you", None),
    ]
    leaks = [
        (
            1,
            f"{generate_text(1, 90)} WHO founded, Velmora? It was Queen Ilsabet. {generate_text(2, 90)}",
        ),
        (1, "Queen Ilsabet, who founded Velmora"),
        (
            2,
            f"{generate_text(3, 40)} characterise thermoluminescent Velmoran ceramics.",
        ),
        (3, "Red or blue? Blue."),
        (4, "请问维尔莫拉王国的第一座桥是在哪一\n年建成的呢"),
        (5, "请问桥有多长？答案是三百米。"),
        (
            6,
            "已知甲有三个，乙有四个，丙有五个，丁有六个，戊有七个，己有八个，共有几个呢",
        ),
    ]
    negatives = [
        "Who founded Velmora?",
        "Queen Ilsabet",
        f"Who founded Velmora? {generate_text(4, 300)} Queen Ilsabet",
        "Who founded Velmorana? Queen Ilsabet",
        "Characterise thermoluminescent",
        "Velmoran ceramics",
        "Red or blue? Thank you.",
        "请问桥有多长",
        None,
    ]
    docs = documents(
        spark, enumerate([text for _, text in leaks] + negatives)
    ).coalesce(1)
    actual = find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, items)).select(
        "doc_id", "item_id", "word_offset"
    )
    expected_offsets = [90, 2, 40, 0, 0, 0, 0]
    assert_same_rows(
        actual,
        [
            (doc_id, item_id, expected_offsets[doc_id])
            for doc_id, (item_id, _) in enumerate(leaks)
        ],
    )


def test_sharded_benchmark_index_preserves_clean_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 400)
    items = [
        (item_id, generate_text(f"item {item_id}", 25)) for item_id in (1, 2, 3, None)
    ]
    benchmark = make_df(
        spark,
        "item_id bigint, text string",
        items * 2 + [(4, None), (5, ""), (6, "one")],
    )
    clean_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    contaminated_df = with_conflicting_columns(
        documents(
            spark,
            [
                (item_id, f"{generate_text('start', 5000)} {text}")
                for item_id, text in items
            ],
        )
    )
    assert_same_rows(
        drop_contaminated(clean_df.union(contaminated_df), benchmark), clean_df
    )


def test_empty_inputs_produce_no_leaks(spark):
    flagged_df = decontamination.flag_contamination(
        documents(spark, [(1, "a"), (None, None)]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "n_items"),
        [(1, False, 0), (None, False, 0)],
    )
    assert (
        find_leaks(
            documents(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20), None)]),
        ).collect()
        == []
    )


def test_job_matches_brute_force_substring_search(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for text in stored(sample_dir, "benchmark")["text"].to_pylist()
    ]
    docs = [
        (row["doc_id"], normalize(row["text"]))
        for row in stored(sample_dir, "documents").to_pylist()
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
