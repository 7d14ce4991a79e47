"""Document quality classifier using gradient-boosted trees over whole-text features.

The features describe structure rather than topic, so one model covers all whitespace-delimited languages.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.boosted_trees import Forest, fit_forest
from tillworks.llm.frames import sample_labelled_docs
from tillworks.llm.words import (
    count_pairs,
    to_numpy_mask,
    as_byte_view,
    split_words,
    segmented_sum,
    make_text_udf,
)

MAX_TRAINING_ROWS = 20_000

# Each byte of a text counts towards one of these classes, or towards "other".
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "blank": " \t",
    "line_end": "\n",
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "bracket": "()[]{}<>",
    "divider": "|/\\",
    "symbol": "#$%&*+=@^_~",
}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Fit a model of ``labels.quality`` (1 is good) on a deterministic sample of up to ``max_rows`` labelled documents.

    Only the sample's features are collected to the driver. With no labelled documents, every score is 0.5.
    """
    num_features = extract_document_features(pa.array([""])).shape[1]

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            extract_document_features(texts).ravel(), num_features
        ).cast(pa.list_(pa.float64()))

    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    features = sample.select(
        "doc_id",
        "label",
        make_text_udf(featurize, "array<double>")("text").alias("statistics"),
    )
    table = features.toArrow().sort_by("doc_id")
    return fit_forest(
        pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, num_features),
        table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1, computed only from the full ``text`` and without a shuffle.

    Null text is scored as an empty string. All rows are preserved, and any existing ``quality_score`` is replaced.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.predict(extract_document_features(texts))),
        "double",
    )
    return docs.withColumn("quality_score", score_udf("text"))


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Ratios with a zero denominator are 0."""
    return np.column_stack(
        [
            *_extract_byte_features(texts),
            *_extract_word_features(texts),
            *_extract_line_features(texts),
        ]
    )


def _extract_byte_features(texts: pa.Array) -> list[np.ndarray]:
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.int32)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    sizes = pc.binary_length(texts).to_numpy()
    bin_ids = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_classes, sizes)
        + byte_to_class[as_byte_view(texts)]
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return [sizes, *(_safe_ratio(column, sizes) for column in counts.T)]


def _extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    term_ids = words.codes
    row_ids = words.owners
    num_rows = len(texts)
    length = pc.utf8_length(words.vocabulary).to_numpy()
    term_features = [
        length,
        length <= 3,
        length > 20,
        to_numpy_mask(pc.utf8_is_alpha(words.vocabulary)),
        to_numpy_mask(pc.utf8_is_upper(words.vocabulary)),
        to_numpy_mask(pc.utf8_is_title(words.vocabulary)),
    ]
    totals = [
        segmented_sum(feature[term_ids], words.offsets) for feature in term_features
    ]

    term_row_ids, _, term_counts = count_pairs(row_ids, term_ids)
    max_term_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_term_counts, term_row_ids, term_counts)
    totals += [np.bincount(term_row_ids, minlength=num_rows), max_term_counts]
    for lag in (1, 2):
        is_repeat = (term_ids[lag:] == term_ids[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        totals.append(np.bincount(row_ids[lag:][is_repeat], minlength=num_rows))
    return [words.counts, *(_safe_ratio(total, words.counts) for total in totals)]


def _extract_line_features(texts: pa.Array) -> list[np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.values)
    num_rows = len(texts)
    sizes = pc.binary_length(lines).to_numpy()
    lines, row_ids, sizes = (
        lines.filter(sizes > 0),
        split.value_parent_indices().to_numpy()[sizes > 0],
        sizes[sizes > 0],
    )
    unique_line_row_ids, _, _ = count_pairs(
        row_ids, lines.dictionary_encode().indices.to_numpy()
    )
    has_end_punctuation = (
        pc.binary_length(pc.ascii_rtrim(lines, '.!?"')).to_numpy() < sizes
    )
    counts = np.bincount(row_ids, minlength=num_rows)
    totals = [
        np.bincount(row_ids, feature, num_rows)
        for feature in (sizes, sizes < 30, has_end_punctuation)
    ]
    return [
        counts,
        *(
            _safe_ratio(total, counts)
            for total in (*totals, np.bincount(unique_line_row_ids, minlength=num_rows))
        ),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
