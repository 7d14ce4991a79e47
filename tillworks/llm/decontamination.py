"""Detect verbatim and paraphrased benchmark contamination in a corpus.

A latent semantic space is fitted on the benchmark passages, with the full corpus as background. Every document
passage is projected into that space and compared with the benchmark passages by cosine similarity. A candidate is a
leak if it contains most of the benchmark passage's words in order (longest common subsequence), if it meets a lower
overlap threshold and the item's answer is nearby, or if it shares a long n-gram with the item. Word order is ignored
for highly similar candidates with the answer nearby.

A paraphrase that replaces the rare words has near-zero cosine similarity, so an exact search then finds the in-order
matches that the similarity search missed. Short items, and those in scripts without spaces, must match in full.

The corpus is scanned three times and never shuffled. Only an index of bounded size is broadcast: a benchmark
larger than ``INDEX_CHARS`` is split into shards that are searched sequentially.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    inline,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillworks.llm.exact_quotes import QuoteFinder
from tillworks.llm.frames import broadcast_model
from tillworks.llm.latent_space import (
    PASSAGE_STRIDE,
    PASSAGE_WORDS,
    split_passages,
    fit_latent_space,
    plain_words,
    to_term_ids,
)
from tillworks.llm.stretch_search import WindowFinder, max_window_width
from tillworks.llm.words import Words, lengths_to_offsets, spans, make_text_udf
from tillworks.operators.aggregates import union_all
from tillworks.operators.joins import estimate_size_bytes
from tillworks.sources.readers import empty_table
from tillworks.sources.scratch import IterationState, materialize

INDEX_CHARS = 1_000_000
# An item without an answer is treated as a completion task, with its last words as the answer.
CLOSING_WORDS = 5

_LEAK_FIELDS = "overlap: double, item_id: bigint, similarity: double, answer_found: boolean, word_offset: bigint"
_LEAK_TYPE = pa.struct(
    {
        "overlap": pa.float64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "answer_found": pa.bool_(),
        "word_offset": pa.int64(),
    }
)
_SCORES_PER_BATCH = 1_000_000
_BACKGROUND_WEIGHT = 0.02
_BYTES_PER_FITTING_TASK = 64 * 1024 * 1024


class LeakConfig(NamedTuple):
    """Leak detection settings. Overlaps are fractions of a benchmark passage's words."""

    rank: int = 128
    # The fit uses all documents, but caps their total weight at this many so that they don't dominate the benchmark.
    background_documents: int = 200
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    # Matches with fewer words in common are treated as coincidental, so shorter items must match in full.
    min_words: int = 7
    # A shared n-gram of this length is a leak regardless of the overlap fraction.
    min_run: int = 13
    # A full match of a short item needs this many characters, unless the item's provided answer is next to it.
    min_chars: int = 30
    # Latent similarity thresholds for selecting a candidate and for ignoring word order, respectively.
    min_similarity: float = 0.25
    min_reordered_similarity: float = 0.6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item found anywhere in its ``text``. Other columns are ignored.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation. The result
    has ``doc_id`` and, for the item's best-matching passage, ``overlap``, ``item_id``, the latent ``similarity``,
    ``answer_found`` and the approximate starting ``word_offset``. Null and empty texts never match.
    """
    # Materialize each shard's result before starting the next, so that a worker holds one index at a time.
    indexes = build_indexes(docs, benchmark, config)
    leak_dfs = [
        materialize(docs.select("doc_id", inline(_leaks_column(docs, index))))
        for index in indexes
    ]
    return union_all(
        [
            empty_table(docs.sparkSession, f"struct<doc_id: bigint, {_LEAK_FIELDS}>"),
            *leak_dfs,
        ]
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and the fields of its highest-overlap leak.

    Leaks are aggregated by ``doc_id``, so rows with the same id, including null, get the same result.
    """
    leaks_df = find_leaks(docs, benchmark, config)
    join_key = struct("doc_id").alias("key")
    details = struct(*leaks_df.columns[1:])
    summary_df = leaks_df.groupBy(join_key).agg(
        count_distinct(struct("item_id")).alias("items"), F.max(details).alias("best")
    )
    joined_df = (
        docs.select(join_key)
        .join(materialize(summary_df), "key", "left")
        .fillna(0, ["items"])
    )
    return joined_df.selectExpr(
        "key.doc_id", "items > 0 AS contaminated", "items AS n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item, leaving the columns unchanged."""
    clean_df, state = docs, IterationState()
    for shard, index in enumerate(build_indexes(docs, benchmark, config)):
        clean_df = (state.advance(clean_df) if shard else clean_df).filter(
            F.size(_leaks_column(docs, index)) == 0
        )
    return clean_df


def build_indexes(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig
) -> Iterator["BenchmarkIndex"]:
    """Yield one index per benchmark shard of about ``INDEX_CHARS``, fitted on that shard and all ``docs``."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    )
    items_df = items_df.filter("text IS NOT NULL").distinct()
    num_shards = math.ceil(
        (items_df.agg(F.sum(length(concat_ws(" ", *items_df.columns)))).first()[0] or 0)
        / INDEX_CHARS
    )
    if not num_shards:
        return
    background_df = _build_background_corpus(docs, config)
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(num_shards)) == shard
        )
        table = shard_df.toArrow().sort_by(
            [(name, "ascending") for name in items_df.columns]
        )
        vocabulary = plain_words(
            table["text"].combine_chunks().cast(pa.string())
        ).vocabulary
        if len(vocabulary):
            texts_df = materialize(shard_df.select("text", lit(1.0).alias("share")))
            idf, basis = fit_latent_space(
                texts_df, background_df, vocabulary, config.rank
            )
            yield BenchmarkIndex(table, vocabulary, idf, basis, config)


def _build_background_corpus(docs: DataFrame, config: LeakConfig) -> DataFrame:
    """Return each ``text`` with its weight in the fit (``share``).

    Small partitions are coalesced because each task sends a full basis matrix.
    """
    weight = _BACKGROUND_WEIGHT * min(
        1.0, config.background_documents / max(1, docs.count())
    )
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(docs) // _BYTES_PER_FITTING_TASK,
    )
    return docs.select("text", lit(weight).alias("share")).coalesce(
        min(num_partitions, 2**31 - 1)
    )


class _Match(NamedTuple):
    """A benchmark passage matched in a text. ``start`` is a word offset from the start of the batch."""

    text: int
    passage: int
    start: int
    overlap: float
    answered: bool


class _Candidates(NamedTuple):
    """Pairs of a benchmark passage and a document passage (identified by start offset) with similar latent vectors."""

    passages: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    similarities: np.ndarray


class BenchmarkIndex:
    """A search index over a benchmark shard, with latent passage vectors and term ids for exact verification."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: pa.Array,
        idf: np.ndarray,
        basis: np.ndarray,
        config: LeakConfig,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._basis = basis
        self._rules = config
        words, answers = (
            plain_words(items[name].combine_chunks().cast(pa.string()))
            for name in ("text", "answer")
        )
        term_ids = to_term_ids(words, vocabulary)
        passages = split_passages(words, term_ids, len(vocabulary)).weighted(idf)
        vectors = passages.times(basis)
        # Rank truncation reduces a vector's norm, and a short item covers only part of a document passage.
        # Correct for both so that a verbatim match scores about 1 for any item.
        scale = np.maximum((vectors**2).sum(axis=1), 1e-9) * np.sqrt(
            passages.lengths / PASSAGE_WORDS
        )
        self._targets = (vectors / scale[:, None]).astype(np.float32)

        self._item_of = passages.texts.tolist()
        self._terms = [
            term_ids[start : start + size].tolist()
            for start, size in zip(passages.starts, passages.lengths)
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._item_words = words.counts.tolist()
        suffixes = (
            " ".join(text.split(" ")[-CLOSING_WORDS:])
            for text in words.joined().to_pylist()
        )
        self._answers = [
            answer or suffix
            for answer, suffix in zip(answers.joined().to_pylist(), suffixes)
        ]
        min_overlap = min(config.min_overlap, config.min_overlap_with_answer)
        self._needed = [
            max(1, config.min_words, _min_words_for_overlap(min_overlap, len(terms)))
            for terms in self._terms
        ]
        # Passages overlap enough that an n-gram of this size always fits within one, wherever it starts.
        ngram_size = min(config.min_run, PASSAGE_WORDS - PASSAGE_STRIDE + 1)
        self._finder = WindowFinder(
            self._terms, [min(min_words, ngram_size) for min_words in self._needed], idf
        )
        self._item_terms = [
            term_ids[start:stop].tolist() for start, stop in pairwise(words.offsets)
        ]
        self._quote_finder = QuoteFinder(
            words, answers, config.min_words, config.min_chars
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match for every benchmark item found in each text."""
        words = plain_words(texts)
        term_ids = to_term_ids(words, self._vocabulary)
        best: dict[tuple[int, int], _Match] = {}
        for match in self._matches(words, term_ids):
            key = match.text, self._item_of[match.passage]
            best[key] = max(
                best.get(key, match),
                match,
                key=lambda m: (m.overlap, m.answered, -m.passage, m.start),
            )

        matches = list(best.values())
        leaks_by_text: list[list] = [[] for _ in range(len(texts))]
        for match, similarity in zip(
            matches, self._similarities(words, term_ids, matches)
        ):
            item_id = self._item_ids[self._item_of[match.passage]]
            offset = match.start - int(words.offsets[match.text])
            leaks_by_text[match.text].append(
                (match.overlap, item_id, round(similarity, 3), match.answered, offset)
            )
        return pa.array(leaks_by_text, pa.list_(_LEAK_TYPE))

    def _matches(self, words: Words, term_ids: np.ndarray) -> Iterator[_Match]:
        """Yield the verified latent candidates, then the exact matches that the similarity search missed."""
        checked = set()
        for candidates in self._candidates(words, term_ids):
            windows = (
                set(self._finder.stretches_in(_regions(candidates, words), term_ids))
                - checked
            )
            yield from self._overlaps(words, term_ids, sorted(windows))
            yield from self._reorderings(words, term_ids, candidates)
            checked |= windows
        unchecked = (
            window
            for window in self._finder.stretches(term_ids, words.offsets)
            if window not in checked
        )
        yield from self._overlaps(words, term_ids, unchecked)
        yield from self._whole_quotes(words)

    def _candidates(self, words: Words, term_ids: np.ndarray) -> Iterator[_Candidates]:
        """Project every passage into the latent space and yield candidates by cosine similarity, in batches."""
        passages = split_passages(words, term_ids, len(self._vocabulary)).weighted(
            self._idf
        )
        vectors = passages.times(self._basis)
        batch_size = max(1, _SCORES_PER_BATCH // len(self._targets))
        for batch_start in range(0, len(vectors), batch_size):
            scores = vectors[batch_start : batch_start + batch_size] @ self._targets.T
            rows, targets = np.divmod(
                np.flatnonzero(scores >= self._rules.min_similarity), len(self._targets)
            )
            texts = passages.texts[batch_start + rows]
            starts = passages.starts[batch_start + rows]
            yield _Candidates(targets, texts, starts, scores[rows, targets])

    def _reorderings(
        self, words: Words, term_ids: np.ndarray, candidates: _Candidates
    ) -> Iterator[_Match]:
        """Yield highly similar candidates that have enough bag-of-words overlap and the answer nearby."""
        config = self._rules
        is_similar = candidates.similarities >= config.min_reordered_similarity
        for passage, text, start, _ in zip(
            *(column[is_similar].tolist() for column in candidates)
        ):
            passage_terms = self._terms[passage]
            window_terms = term_ids[
                start : min(start + PASSAGE_WORDS, words.offsets[text + 1])
            ].tolist()
            num_shared = (Counter(passage_terms) & Counter(window_terms)).total()
            if (
                num_shared < config.min_words
                or num_shared / len(passage_terms) < config.min_overlap
            ):
                continue
            # Candidates with enough words in order are handled by ``_overlaps``.
            lcs_len = lcs_length(passage_terms, window_terms)
            if lcs_len < self._needed[passage] and self._answered(
                words, self._item_of[passage], text, start
            ):
                yield _Match(text, passage, start, lcs_len / len(passage_terms), True)

    def _answered(self, words: Words, item: int, text: int, start: int) -> bool:
        """Check whether the item's answer appears near ``start`` in the text."""
        lookahead = (
            self._item_words[item] + self._answers[item].count(" ") + 4 * PASSAGE_WORDS
        )
        low = max(words.offsets[text], start - 2 * PASSAGE_WORDS)
        high = min(words.offsets[text + 1], start + lookahead)
        context = words.vocabulary.take(words.codes[low:high]).to_numpy(
            zero_copy_only=False
        )
        return f" {self._answers[item]} " in f" {' '.join(context)} "

    def _overlaps(
        self, words: Words, term_ids: np.ndarray, windows: Iterable[tuple]
    ) -> Iterator[_Match]:
        """Yield matches for windows that have enough in-order overlap with a passage or share an n-gram with its item.

        Windows with less overlap than an earlier match for the same text and item are skipped.
        """
        config, best_overlap = self._rules, {}
        for passage, text, start, stop in windows:
            passage_terms = self._terms[passage]
            window_terms = term_ids[start:stop].tolist()
            item = self._item_of[passage]
            lcs_len = lcs_length(passage_terms, window_terms)
            overlap = lcs_len / len(passage_terms)
            if overlap < best_overlap.get((text, item), 0):
                continue
            has_ngram = _starts_with_item_ngram(
                term_ids[start : words.offsets[text + 1]],
                self._item_terms[item],
                config.min_run,
            )
            if lcs_len < self._needed[passage] and not has_ngram:
                continue

            has_answer = self._answered(words, item, text, start)
            if has_ngram or overlap >= (
                config.min_overlap_with_answer if has_answer else config.min_overlap
            ):
                best_overlap[text, item] = overlap
                yield _Match(text, passage, start, overlap, has_answer)

    def _whole_quotes(self, words: Words) -> Iterator[_Match]:
        """Yield full-item exact matches, each attributed to the item's first passage."""
        for item, text, start, has_answer in self._quote_finder.quotes(words):
            yield _Match(text, bisect_left(self._item_of, item), start, 1.0, has_answer)

    def _similarities(
        self, words: Words, term_ids: np.ndarray, matches: Sequence[_Match]
    ) -> list[float]:
        """Compute the latent similarity of each match's benchmark passage and the document passage at its offset."""
        if not matches:
            return []
        texts, targets, starts = np.array(
            [(match.text, match.passage, match.start) for match in matches]
        ).T
        lengths = np.minimum(words.counts[texts], PASSAGE_WORDS)
        positions = spans(
            np.minimum(starts, words.offsets[texts + 1] - lengths), lengths
        )
        excerpts = words._replace(
            codes=words.codes[positions], offsets=lengths_to_offsets(lengths)
        )
        passages = split_passages(
            excerpts, term_ids[positions], len(self._vocabulary)
        ).weighted(self._idf)
        return (
            (passages.times(self._basis) * self._targets[targets]).sum(axis=1).tolist()
        )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the longest common subsequence length, using one bit per word of ``first`` (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if word in match_masks:
            matched = row & match_masks[word]
            row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


def _regions(candidates: _Candidates, words: Words) -> np.ndarray:
    """Return each candidate's window search bounds as a row of (passage, text, min start, max start, max stop)."""
    passages, texts, starts, _ = candidates
    min_starts = np.maximum(words.offsets[texts], starts - PASSAGE_STRIDE)
    text_ends = words.offsets[texts + 1]
    max_starts = np.minimum(text_ends, starts + PASSAGE_WORDS) - 1
    return np.column_stack(
        [
            passages,
            texts,
            min_starts,
            max_starts,
            np.minimum(text_ends, max_starts + max_window_width(PASSAGE_WORDS)),
        ]
    )


def _starts_with_item_ngram(text: np.ndarray, item: list[int], size: int) -> bool:
    """Check whether the first ``size`` words of the text are an n-gram of the item."""
    ngram = text[:size].tolist()
    return any(
        item[i : i + size] == ngram
        for i in range(len(item) - size + 1)
        if item[i] == ngram[0]
    )


def _min_words_for_overlap(min_overlap: float, size: int) -> int:
    """Return the fewest of ``size`` words that reach ``min_overlap``. Rounding up a float product can be off by one."""
    return sum(count / size < min_overlap for count in range(size + 1))


def _leaks_column(docs: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = broadcast_model(docs, index)
    return make_text_udf(
        lambda texts: broadcast_index.value.search(texts),
        f"array<struct<{_LEAK_FIELDS}>>",
    )("text")
