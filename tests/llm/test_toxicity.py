"""Test the decoder against brute force, and the toxicity model on obfuscated and held-out texts.

The insults and their obfuscated forms are synthetic test data.
"""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df
from tillworks.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from tillworks.llm.jobs import toxicity_scores
from tillworks.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "fool"]
DEOBFUSCATION_CASES = {
    "You 1d10t!!": "you idiot",
    "$tup1d, l0s3r": "stupid loser",
    "the i d i o t": "the idiot",
    "a s t u p i d l.o.s.e.r": "a stupid loser",
    "idiooooot fooooool": "idiot fool",
    "st*pid id-iot": "stupid idiot",
    "idi\N{CYRILLIC SMALL LETTER O}t lo\N{ZERO WIDTH SPACE}ser": "idiot loser",
    "A well-known book, 2024": "a well known book",
    "привет 漢字": "привет 漢字",
    "... 1 2 3": "",
    "": "",
}


@pytest.fixture(scope="module")
def deobfuscator():
    english = "you are a stupid idiot and the loser is a fool with a well known book "
    return Deobfuscator(
        count_ngrams(pa.array([english * 20, generate_text("background", 2000)]))
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id: int) -> str:
        insults = (
            f"{INSULTS[doc_id // 4 % 4]} {INSULTS[doc_id // 16 % 4]}"
            if doc_id % 4 == 0
            else ""
        )
        return f"{generate_text(doc_id, 30)} {insults} {generate_text(-doc_id, 30)}"

    docs = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(100, 300)]
        + make_edge_case_documents(),
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 300)] + [
        (1, 0),
        (7, 0),
        (8, None),
        (None, 1),
    ]
    return fit_toxicity_model(docs, make_df(spark, "doc_id bigint, toxic int", labels))


def test_restores_obfuscated_words_and_preserves_plain_words(deobfuscator):
    assert deobfuscator.restore(
        pa.array(list(DEOBFUSCATION_CASES))
    ).joined().to_pylist() == list(DEOBFUSCATION_CASES.values())


def test_spaced_letters_are_not_joined_across_texts(deobfuscator):
    assert deobfuscator.restore(pa.array(["f o", "o l"])).joined().to_pylist() == [
        "f o",
        "o l",
    ]


@pytest.mark.parametrize(
    "written", ["1d10t", "f00l", "l o s e r", "$t*p1d", "b00kk-4", "we11"]
)
def test_decoder_finds_min_cost_lattice_path(deobfuscator, written):
    def score_path(path) -> tuple[float, str]:
        candidate = "".join(part for part, _ in path) + " "
        _, ngram_cost = deobfuscator.advance(
            0, [max(ord(char) - 96, 0) for char in candidate]
        )
        return ngram_cost + sum(penalty for _, penalty in path), " ".join(
            candidate.split()
        )

    assert (
        deobfuscator.decode(written)
        == min(map(score_path, product(*build_lattice(written))))[1]
    )


def test_obfuscated_and_plain_insults_score_equally(spark, model):
    phrases = [
        "idiot and stupid",
        "1d10t and $tupid",
        "i d i o t and s.t.u.p.i.d",
        "idiooot and stuuupid",
        "kind",
    ]
    docs = documents(
        spark, [(0, f"{generate_text('unseen', 50)} {phrase}") for phrase in phrases]
    )
    *toxic_scores, clean_score = (
        row.toxicity for row in score_toxicity(docs, model).collect()
    )
    assert len(set(toxic_scores)) == 1 and clean_score < 0.1 and toxic_scores[0] > 0.9


def test_drop_toxic_preserves_clean_edge_case_rows_and_columns(spark, model):
    clean_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    toxic_suffix_df = with_conflicting_columns(
        documents(
            spark, [(None, f"{generate_text('end', 3000)} {'idiot loser ' * 30}")]
        )
    )
    assert (
        drop_toxic(clean_df.union(toxic_suffix_df), model).collect()
        == clean_df.collect()
    )


def test_predicts_held_out_labels(spark, large_sample_dir):
    result = (
        toxicity_scores(spark, large_sample_dir)
        .toArrow()
        .join(stored(large_sample_dir, "labels"), "doc_id")
    )
    rows = result.to_pandas()
    assert (
        rows.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id]
    ).all()
    assert rows.score.between(0, 1).all()
    holdout = rows[rows.held_out]
    assert (
        np.mean(holdout.predicted[holdout.toxic == 1]) > 0.9
        and np.mean(holdout.predicted[holdout.toxic == 0]) < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = [
        {"doc_id": doc_id, "text": "idiot idiot" if doc_id % 2 else "kind words"}
        for doc_id in held_out_ids
    ]
    data_dir = write_corpus(
        tmp_path / "all",
        documents=docs,
        labels=[(doc_id, None, doc_id % 2) for doc_id in held_out_ids],
    )
    assert_same_rows(
        toxicity_scores(spark, data_dir).select("held_out", "predicted").distinct(),
        [(True, 0)],
    )
    assert toxicity_scores(spark, write_corpus(tmp_path / "empty")).collect() == []
