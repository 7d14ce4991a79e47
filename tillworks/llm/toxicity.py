"""Toxicity scoring that is robust to obfuscated spellings.

Each text is first deobfuscated by the noisy-channel decoder, then scored by logistic regression over its cues:
terms (words and word stems) that occur far more often in documents labelled toxic than in clean ones. There is
no built-in word list, so the model covers whatever languages the labels cover.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log

from tillworks.llm.boosted_trees import sigmoid
from tillworks.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from tillworks.llm.frames import broadcast_model, sample_labelled_docs
from tillworks.llm.words import (
    Words,
    count_pairs,
    lengths_to_offsets,
    iter_batch_bounds,
    split_words,
    make_text_udf,
)
from tillworks.sources.scratch import materialize, create_owned_scratch_dir

MAX_TRAINING_ROWS = 20_000
MAX_CUES = 5_000
STEM_LENGTHS = (5, 7)
# Minimum ratio of the fraction of toxic documents containing a cue to the fraction of clean documents containing it.
MIN_LIFT = 5.0
# A cue's G statistic must also exceed log(sample size), the BIC penalty per parameter, by this margin.
EVIDENCE_MARGIN = 2.0
# A cue below this G statistic may be spurious. It is kept only if it covers toxic texts that have no strong cue.
STRONG_EVIDENCE_THRESHOLD = 12.0
# A term that is harmless in isolation can be a cue when it is repeated and exceeds this fraction of a text's words.
HIGH_FREQUENCY_THRESHOLD = 0.005


class ToxicityModel(NamedTuple):
    """Toxicity classifier with one weight per cue, then three for the :func:`_build_design_matrix` summary features."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = self.deobfuscator.restore(texts)
        rows, columns, values = _build_design_matrix(
            *_count_cues(words, self.cues), words.counts, len(self.cues)
        )
        return pa.array(
            sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the ``labels.toxic`` classifier on at most ``max_rows`` of them.

    The sample is deterministic and is deduplicated by text and label. Only its cue counts are collected to the
    driver. If there are no labelled documents, no text is classified as toxic.
    """
    deobfuscator = fit_deobfuscator(docs)
    sample = deobfuscate_text(
        sample_labelled_docs(docs, labels, "toxic", max_rows), deobfuscator
    )
    scratch_dir = create_owned_scratch_dir(docs.sparkSession, "toxicity")
    sample = materialize(
        sample.groupBy("restored", "label").agg(F.min("doc_id").alias("doc_id")),
        scratch_dir,
    )
    cues, is_strong = _select_cues(sample)

    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        rows, cue_ids, counts = _count_cues(words, cues)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (cue_ids, counts)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, words.counts], ["cues", "counts", "words"]
        )

    features = make_text_udf(
        extract_features, "cues array<int>, counts array<int>, words bigint"
    )("restored").alias("described")
    table = (
        sample.select("doc_id", "label", features)
        .select("doc_id", "label", "described.*")
        .toArrow()
    )
    scratch_dir.remove()
    table = table.sort_by("doc_id")
    coo_arrays = [
        pc.list_parent_indices(table["cues"]),
        pc.list_flatten(table["cues"]),
        pc.list_flatten(table["counts"]),
    ]
    rows, cue_ids, counts = (array.to_numpy() for array in coo_arrays)
    is_toxic = table["label"].to_numpy()
    uncovered_toxic_rows = np.setdiff1d(
        np.flatnonzero(is_toxic), rows[is_strong[cue_ids]]
    )
    cue_mask = is_strong | (
        np.bincount(cue_ids[np.isin(rows, uncovered_toxic_rows)], minlength=len(cues))
        >= 2
    )
    cues, entry_mask, new_ids = (
        cues.filter(cue_mask),
        cue_mask[cue_ids],
        np.cumsum(cue_mask) - 1,
    )
    design_matrix = _build_design_matrix(
        rows[entry_mask],
        new_ids[cue_ids[entry_mask]],
        counts[entry_mask],
        table["words"].to_numpy(),
        len(cues),
    )
    return ToxicityModel(
        deobfuscator,
        cues,
        _fit_logistic_regression(*design_matrix, is_toxic, len(cues)),
    )


def deobfuscate_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add ``restored``: the lowercased, deobfuscated ``text`` without punctuation. Null becomes an empty string."""
    broadcast = broadcast_model(docs, deobfuscator)
    return docs.withColumn(
        "restored",
        make_text_udf(lambda texts: broadcast.value.restore(texts).joined(), "string")(
            "text"
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from the full ``text`` and without a shuffle.

    A null text is scored as an empty string, which has no cues. All rows are preserved, including duplicates,
    and an existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast = broadcast_model(docs, model)
    return make_text_udf(lambda texts: broadcast.value.score(texts), "double")("text")


def _get_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-suffixed stems. A stem is null if the word is shorter than the stem length."""
    word_lengths = pc.utf8_length(vocabulary)
    stems = [
        (size, pc.utf8_slice_codeunits(vocabulary, 0, size)) for size in STEM_LENGTHS
    ]
    suffixed = [
        (size, pc.binary_join_element_wise(stem, "-", "")) for size, stem in stems
    ]
    return [
        vocabulary,
        *(
            pc.if_else(pc.greater_equal(word_lengths, size), stem, None)
            for size, stem in suffixed
        ),
    ]


def _count_cues(
    words: Words, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count cue occurrences per text, returning parallel arrays of text index, cue index and count."""
    text_indices, rows, columns = words.owners, [], []
    for terms in _get_word_forms(words.vocabulary):
        cue_ids = pc.index_in(terms, cues).fill_null(-1).to_numpy()[words.codes]
        rows.append(text_indices[cue_ids >= 0])
        columns.append(cue_ids[cue_ids >= 0])
    return count_pairs(np.concatenate(rows), np.concatenate(columns))


def _select_cues(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms whose presence or high frequency is most associated with toxicity, and a mask of strong cues."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_batch_bounds(batch["restored"]):
                words = split_words(batch["restored"][start:stop])
                terms = (
                    pa.concat_arrays(_get_word_forms(words.vocabulary))
                    .drop_null()
                    .unique()
                )
                rows, term_ids, counts = _count_cues(words, terms)
                labels = batch["label"].to_numpy()[start + rows]
                for is_frequent, mask in enumerate(
                    [
                        counts > 0,
                        counts
                        > np.maximum(1, HIGH_FREQUENCY_THRESHOLD * words.counts[rows]),
                    ]
                ):
                    num_toxic, num_clean = (
                        np.bincount(
                            term_ids[mask & (labels == label)], None, len(terms)
                        )
                        for label in (1, 0)
                    )
                    columns = {
                        "form": terms,
                        "heavy": np.full(len(terms), is_frequent),
                        "toxic": num_toxic,
                        "clean": num_clean,
                    }
                    yield pa.record_batch(columns).filter(num_toxic + num_clean > 0)

    total_toxic, total_clean = sample.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not (total_toxic and total_clean):
        return pa.array([], pa.string()), np.zeros(0, bool)
    partial_counts = sample.mapInArrow(
        count_terms, "form string, heavy bigint, toxic bigint, clean bigint"
    )
    doc_freqs = partial_counts.groupBy("form", "heavy").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    num_toxic = col("toxic")
    num_clean = col("clean")
    toxic_prior = total_toxic / (total_toxic + total_clean)
    # Spark returns null for log(0), so coalesce those terms to 0.
    g_statistic = 2 * sum(
        coalesce(observed * log(observed / (num_toxic + num_clean) / prior), lit(0.0))
        for observed, prior in ((num_toxic, toxic_prior), (num_clean, 1 - toxic_prior))
    )
    is_significant = (
        g_statistic >= math.log(total_toxic + total_clean) + EVIDENCE_MARGIN
    )
    candidates = doc_freqs.filter(
        (num_toxic / total_toxic >= MIN_LIFT * num_clean / total_clean) & is_significant
    )
    top_cues = (
        candidates.orderBy(g_statistic.desc(), "form")
        .limit(MAX_CUES)
        .select("form", g_statistic)
        .collect()
    )
    cue_scores = dict(reversed(top_cues))
    return (
        pa.array(list(cue_scores), pa.string()),
        np.array(list(cue_scores.values())) >= STRONG_EVIDENCE_THRESHOLD,
    )


def _build_design_matrix(
    rows: np.ndarray,
    cue_ids: np.ndarray,
    counts: np.ndarray,
    word_counts: np.ndarray,
    num_cues: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse (COO) feature matrix: log-scaled cue counts, their total and density, then an intercept."""
    cue_totals = np.bincount(rows, counts, len(word_counts))
    density = cue_totals / (word_counts + 20)
    summary_features = [
        np.log1p(cue_totals),
        np.log1p(100 * density),
        np.ones(len(word_counts)),
    ]
    all_rows = np.arange(len(word_counts))
    return (
        np.concatenate([rows, *(all_rows for _ in summary_features)]),
        np.concatenate(
            [
                cue_ids,
                *(
                    np.full(len(word_counts), num_cues + i)
                    for i in range(len(summary_features))
                ),
            ]
        ),
        np.concatenate([np.log1p(counts), *summary_features]),
    )


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_cues: int,
) -> np.ndarray:
    """Fit L2-regularized logistic regression by accelerated projected gradient. Only the intercept can be negative."""
    num_features, l2 = num_cues + 3, 0.3
    initial_weights = np.append(np.zeros(num_features - 1), -3.0)
    lower_bounds = np.append(np.zeros(num_features - 1), -np.inf)
    # The row sums of the Hessian's upper bound give a safe step size for each weight.
    step_sizes = 1 / (
        0.25
        * np.bincount(
            columns, values * np.bincount(rows, values, len(labels))[rows], num_features
        )
        + l2
    )
    weights = lookahead = initial_weights
    for iteration in range(600):
        residuals = (
            sigmoid(np.bincount(rows, values * lookahead[columns], len(labels)))
            - labels
        )
        gradient = np.bincount(columns, values * residuals[rows], num_features) + l2 * (
            lookahead - initial_weights
        )
        weights, previous_weights = (
            np.maximum(lookahead - step_sizes * gradient, lower_bounds),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    return weights
