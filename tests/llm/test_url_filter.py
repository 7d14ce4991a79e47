"""Test URL rules against SQL, segmentation against brute force, and the classifier on unseen hosts."""

import math
from itertools import combinations, pairwise, product

import pytest

from tests.llm.corpus import (
    assert_job_matches_sql,
    write_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, tuples
from tillworks.llm.jobs import URL_RULES, url_verdicts
from tillworks.llm.url_filter import (
    UrlRule,
    Segmenter,
    fit_segmenter,
    fit_url_model,
    classify_urls,
    label_by_words,
)

BAD = ["casino", "bonus", "poker", "pills"]
GOOD = ["garden", "library", "river", "school"]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "https://EXAMPLE.org/es/x",
    "https://example.org",
    "https://example.org/en/12?q=/es/#f",
    "https://badexample.org/es/",
    "http://ÉCOLE.com:80/de/",
    "a?b://user@x.com/fr/://y.org/",
    "://com/de/\n😀",
    "https://" + "long" * 5000 + ".net/",
]


def test_segmenter_finds_min_cost_split():
    counts = {"a": 30, "ab": 9, "ba": 14, "b": 21, "abb": 11, "bab": 3}
    segmenter = Segmenter(counts)

    def compute_cost(parts) -> float:
        return sum(
            math.log(89 / counts[part]) if part in counts else math.inf
            for part in parts
        )

    for text in map("".join, product("ab", repeat=7)):
        splits = (
            offsets for size in range(7) for offsets in combinations(range(1, 7), size)
        )
        min_cost = min(
            compute_cost([text[start:end] for start, end in pairwise([0, *offsets, 7])])
            for offsets in splits
        )
        assert "".join(segmenter.split(text)) == text and compute_cost(
            segmenter.split(text)
        ) == pytest.approx(min_cost)


def test_segmenter_fits_on_visible_text_and_leaves_unknown_substrings_unsplit(spark):
    pages = make_df(
        spark,
        "html string",
        [('<p class="qzx">Best bonus</p>',), ("<b>best</b> river",), (None,)],
    )
    segmenter = fit_segmenter(pages, ["casino"])
    assert segmenter.words(["bestqzxcasinobonus-24.River", ""]) == [
        ["best", "qzx", "casino", "bonus", "river"],
        [],
    ]


def test_classifies_unseen_compound_hostnames(spark):
    def make_examples(words, blocked):
        return [
            (f"http://{first}{second}.net/", blocked)
            for first, second in combinations(words, 2)
        ]

    training = (
        make_examples(BAD, True)
        + make_examples(GOOD, False)
        + [(None, True), ("http://river.net/", None)]
    )
    unseen = make_examples(BAD[::-1], True) + make_examples(GOOD[::-1], False)
    segmenter = Segmenter(dict.fromkeys(BAD + GOOD, 10))
    model = fit_url_model(
        make_df(spark, "url string, blocked boolean", training), segmenter
    )
    pages = with_conflicting_columns(make_df(spark, "url string, host boolean", unseen))
    assert tuples(classify_urls(pages, model).select("verdict")) == [
        ("block" if blocked else "allow",) for _, blocked in unseen
    ]

    conflicting_rules = [UrlRule("allow", "net", "/"), UrlRule("block", "net", "/")]
    assert set(
        tuples(classify_urls(pages, model, conflicting_rules).select("rule", "verdict"))
    ) == {("net/", "block")}


def test_results_are_independent_of_broadcast_vocabulary_size(spark):
    pages = make_df(
        spark, "html string", [("garden school",)] * 9 + [("roads river poker école",)]
    )
    # Synthetic URLs. Without the rare word "roads" in the vocabulary, the first would match the blocked word "ads".
    addresses = [
        "roads.net/",
        "riverpoker.net/ÉCOLE7",
        "gardenads.net/roads",
        f"{'q' * 45}roads{'z' * 30}.net/",
    ]
    rows = list(enumerate([f"http://{address}" for address in addresses * 2] + [None]))
    urls = make_df(spark, "rare_words bigint, url string", rows)

    def label_and_score(broadcast_size: int) -> tuple[dict, list]:
        segmenter = fit_segmenter(pages, ["ads", "poker"], broadcast_size)
        labels = label_by_words(urls, segmenter)
        scored_df = classify_urls(urls, fit_url_model(labels, segmenter))
        assert scored_df.columns == [
            *urls.columns,
            "host",
            "path",
            "block_score",
            "rule",
            "verdict",
        ]
        return dict(tuples(labels)), [
            score
            for _, score in sorted(
                tuples(scored_df.select("rare_words", "block_score"))
            )
        ]

    (labels, scores), (expected_labels, expected_scores) = label_and_score(
        2
    ), label_and_score(100)
    assert (
        labels == expected_labels
        and not labels["http://roads.net/"]
        and labels["http://gardenads.net/roads"]
    )
    assert scores == pytest.approx(expected_scores) and len(scores) == len(rows)


def test_job_applies_rules_and_blocks_unwanted_hosts(spark, sample_dir):
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in assert_job_matches_sql(spark, url_verdicts, sample_dir).to_pylist():
        # In the sample data, only hosts that should be blocked contain a hyphen.
        assert row["verdict"] == verdicts.get(
            row["rule"], "block" if "-" in row["host"] else "allow"
        )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []], ids=["odd", "empty"])
def test_classifies_all_edge_case_urls(spark, tmp_path, urls):
    data_dir = write_corpus(
        tmp_path, pages=[(len(url) if url else None, url, None) for url in urls]
    )
    assert set(
        assert_job_matches_sql(spark, url_verdicts, data_dir)["verdict"].to_pylist()
    ) <= {"allow", "block"}
