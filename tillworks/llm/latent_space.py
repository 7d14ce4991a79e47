"""Latent semantic analysis: randomised SVD of the TF-IDF vectors of overlapping passages."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.frames import broadcast_model, sum_arrays
from tillworks.llm.words import Words, spans, split_words, iter_text_batches

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16

_PADDING = np.iinfo(np.int32).max
# Sized so that the term vectors for one batch of passages fit in the CPU cache.
_ROWS_PER_BATCH = 32
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_TOLERANCE = 1e-6
_OVERSAMPLING_DIMS = 10


class Passages(NamedTuple):
    """A sparse passage-by-term matrix with ``PASSAGE_WORDS`` entries per row, plus the location of each passage.

    All out-of-vocabulary (OOV) words have the term id ``len(vocabulary)``. Unused entries have the value 0.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Passages":
        """Apply IDF weights and L2-normalise each row."""
        values = self.values * idf[self.terms]
        return self._replace(
            values=values / np.linalg.norm(values, axis=1, keepdims=True)
        )

    def times(self, basis: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense term-by-dimension matrix."""
        # Terms are sorted within each row, so non-contributing entries come last. Batch rows of similar width together.
        widths = (self.terms < len(basis) - (not basis[-1].any())).sum(
            axis=1, dtype=np.uint8
        )
        order = np.argsort(widths, kind="stable")
        terms = self.terms[order]
        values = self.values[order, None]
        widths = widths[order].tolist()
        product = np.empty((len(terms), basis.shape[1]), np.float32)
        for start in range(0, len(product), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            width = widths[rows][-1]
            product[order[rows]] = (
                values[rows, :, :width] @ basis.take(terms[rows, :width], axis=0)
            )[:, 0]
        return product

    def add_transposed_times(self, vectors: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transpose by ``vectors`` (one per passage) and add the result to ``total`` (one row per term)."""
        flat_indices = np.flatnonzero((self.values > 0) & (self.terms < len(total)))
        packed_keys = np.sort(
            self.terms.take(flat_indices).astype(np.int64) << 32 | flat_indices
        )
        terms = packed_keys >> 32
        flat_indices = packed_keys & 0xFFFFFFFF
        rows = flat_indices // PASSAGE_WORDS
        values = self.values.take(flat_indices)
        term_starts = np.flatnonzero(np.diff(terms, prepend=-1))
        sums = np.empty((len(term_starts), vectors.shape[1]), np.float32)
        for i, (start, stop) in enumerate(
            pairwise([*term_starts.tolist(), len(terms)])
        ):
            sums[i] = values[start:stop].dot(vectors.take(rows[start:stop], axis=0))
        total[terms[term_starts]] += sums


def plain_words(texts: pa.Array) -> Words:
    """Tokenize each text into lowercase alphanumeric words."""
    words = split_words(texts)
    vocabulary = pc.ascii_rtrim(pc.utf8_lower(words.vocabulary), ".,")
    needs_cleaning = pc.invert(pc.utf8_is_alnum(vocabulary))
    cleaned = pc.replace_substring_regex(
        vocabulary.filter(needs_cleaning), r"[^\pL\pN\pM]+", " "
    )
    return words.respelled(pc.replace_with_mask(vocabulary, needs_cleaning, cleaned))


def to_term_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its vocabulary index. OOV words get distinct ids past the end of the vocabulary."""
    vocab_indices = pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
    return np.where(
        vocab_indices >= 0,
        vocab_indices,
        len(vocabulary) + np.arange(len(vocab_indices), dtype=np.int32),
    )[words.codes]


def split_passages(
    words: Words, term_ids: np.ndarray, vocabulary_size: int
) -> Passages:
    """Split each text into overlapping passages with sublinear term frequencies, ``1 + log(tf)``."""
    max_starts = np.maximum(words.counts - PASSAGE_WORDS, 0)
    passage_counts = np.where(words.counts > 0, -(-max_starts // PASSAGE_STRIDE) + 1, 0)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = words.offsets[text_indices] + np.minimum(
        spans(0, passage_counts) * PASSAGE_STRIDE, max_starts[text_indices]
    )
    lengths = np.minimum(words.counts[text_indices], PASSAGE_WORDS)

    terms = np.lib.stride_tricks.sliding_window_view(
        np.pad(term_ids, (0, PASSAGE_WORDS)), PASSAGE_WORDS
    )[starts]
    terms[np.arange(PASSAGE_WORDS) >= lengths[:, None]] = _PADDING
    terms.sort(axis=1)
    term_starts = np.flatnonzero(np.diff(terms, axis=1, prepend=np.int32(-1)) != 0)
    values = np.zeros(terms.shape, np.float32)
    values.ravel()[term_starts] = 1 + np.log(
        np.diff(term_starts, append=terms.size).astype(np.float32)
    )
    values[terms == _PADDING] = 0
    return Passages(
        text_indices, starts, lengths, np.minimum(terms, vocabulary_size), values
    )


def compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's passage-level IDF over ``docs``. The mean IDF is appended as the weight for OOV words."""
    return _idf_from_counts(_count_passage_frequencies(docs, vocabulary))


def randomized_svd(
    texts: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    rank: int,
    num_passes: int = 3,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and term-by-rank right singular vectors of the passage matrix ``A``.

    ``texts`` has the columns ``text`` and ``share``, the weight of the row's passages in ``A'A``. Uses the subspace
    iteration of Halko, Martinsson and Tropp (2011): in each pass, tasks multiply a broadcast basis by their rows of
    ``A`` and then by the transpose. Only the term-by-rank sum is collected, and ``A`` is never materialized.
    """
    product = _make_random_projection(len(vocabulary), rank, seed)
    for _ in range(num_passes):
        basis = np.linalg.qr(product).Q
        product, _ = _compute_gram_product(texts, vocabulary, idf, basis)
    return _nystrom_svd(basis, product, rank)


def fit_latent_space(
    items: DataFrame, corpus: DataFrame, vocabulary: pa.Array, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the corpus IDF and the singular vectors of the passages from both inputs in a single corpus scan.

    Both inputs have ``text`` and ``share`` columns. The small ``items`` table alone provides the initial basis and the
    IDF weights used to L2-normalise passages. The scan also counts terms, and its sum is reweighted by the corpus IDF.
    """
    initial_idf = compute_idf(items, vocabulary)
    _, item_basis = randomized_svd(items, vocabulary, initial_idf, rank)
    projection = _make_random_projection(len(vocabulary), rank, seed=1)
    projection[:, : item_basis.shape[1]] = item_basis[:-1]
    basis = np.linalg.qr(projection).Q
    product, counts = _compute_gram_product(
        items.union(corpus), vocabulary, initial_idf, basis
    )
    idf = _idf_from_counts(counts - _count_passage_frequencies(items, vocabulary))
    scale = (idf / initial_idf)[:-1, None]
    return idf, _nystrom_svd(basis / scale, product * scale, rank)[1]


def _count_passage_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Count the passages that contain each term. The last entry is the total number of passages."""
    vocabulary_broadcast = broadcast_model(docs, vocabulary)

    def count_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in _iter_passages(batch["text"], vocabulary_broadcast.value):
            _accumulate_counts(passages, total)

    return sum_arrays(docs.select("text"), (len(vocabulary) + 1,), count_batch)


def _accumulate_counts(passages: Passages, total: np.ndarray) -> None:
    total[:-1] += np.bincount(
        passages.terms[passages.values > 0], minlength=len(total)
    )[:-1]
    total[-1] += len(passages.terms)


def _idf_from_counts(counts: np.ndarray) -> np.ndarray:
    idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1))
    return np.append(idf, idf.mean()).astype(np.float32)


def _make_random_projection(num_terms: int, rank: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (num_terms, min(rank + _OVERSAMPLING_DIMS, num_terms))
    )


def _compute_gram_product(
    texts: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``A'A @ basis`` and the passage frequencies in a single scan."""
    model_broadcast = broadcast_model(
        texts, (vocabulary, idf, _pad_basis_for_oov(basis))
    )

    def accumulate_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
        terms, idf_weights, padded_basis = model_broadcast.value
        for sample_weight in batch["share"].unique():
            scaled_basis = padded_basis * sample_weight.as_py()
            for passages in _iter_passages(
                batch["text"].filter(pc.equal(batch["share"], sample_weight)), terms
            ):
                _accumulate_counts(passages, total[:, -1])
                passages = passages.weighted(idf_weights)
                passages.add_transposed_times(
                    passages.times(scaled_basis), total[:-1, :-1]
                )

    sums = sum_arrays(
        texts.select("text", "share"),
        (basis.shape[0] + 1, basis.shape[1] + 1),
        accumulate_product,
    )
    model_broadcast.destroy()
    return sums[:-1, :-1], sums[:, -1]


def _nystrom_svd(
    basis: np.ndarray, product: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute singular values and vectors from ``product = A'A @ basis``. The Nyström method avoids another scan."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > _NOISE_TOLERANCE * eigenvalues.max()
    vectors, values, _ = np.linalg.svd(
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return values[:rank], _pad_basis_for_oov(vectors[:, :rank])


def _iter_passages(texts: pa.Array, vocabulary: pa.Array) -> Iterator[Passages]:
    for words in map(plain_words, iter_text_batches(texts)):
        yield split_passages(words, to_term_ids(words, vocabulary), len(vocabulary))


def _pad_basis_for_oov(basis: np.ndarray) -> np.ndarray:
    """Append a zero row for OOV words, which contribute to a passage's norm but not to its projection."""
    return np.pad(basis, ((0, 1), (0, 0))).astype(np.float32, order="C")
