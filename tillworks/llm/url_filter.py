"""Classify URLs with explicit rules, falling back to a model of the words in the host and path.

Host names concatenate words, as in ``bestcasinobonus``. A unigram model trained on the crawl's own text segments
them with the Viterbi algorithm, and multinomial naive Bayes then scores the words of the host and path.
Only the most frequent words are broadcast. Counts for the rest are joined to the URLs in which they occur.
"""

import copy
import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from tillworks.functions.columns import named_struct
from tillworks.llm.boosted_trees import sigmoid
from tillworks.llm.frames import broadcast_model, join_skewed, sum_arrays, text_or_empty
from tillworks.sources.scratch import materialize

DICTIONARY_SIZE = 100_000
MAX_WORD_CHARS = 24
TOKEN_BUCKETS = 2**18

# Words in the names of gambling, adult, spam and tracking sites, used to weakly label an unlabelled crawl.
BLOCKLIST_WORDS = (
    "ads adserver adult bets betting casino escort gambling jackpot lottery malware payday pharmacy phishing "
    "pills poker porn replica roulette slots spam torrent viagra warez xxx"
).split()

_LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a lowercase host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


class Segmenter:
    """Splits runs of letters into their most likely words under a unigram model.

    ``rare`` is a DataFrame of ``word`` and ``count`` for words not in ``counts``, and ``rare_total`` is the sum of
    its counts. The DataFrame functions in this module look up rare words automatically; ``split`` and ``words``
    use them only on a copy returned by ``knowing``.
    """

    # Cost in nats per letter of an out-of-vocabulary word.
    _UNKNOWN_LETTER = math.log(26)

    def __init__(
        self,
        counts: Mapping[str, float],
        rare: DataFrame | None = None,
        rare_total: int = 0,
    ):
        self.rare = rare
        self._total = sum(counts.values()) + rare_total + 1
        self._costs = {
            word: math.log(self._total / count) for word, count in counts.items()
        }
        self._unknown_word = math.log(self._total + 1) / 2

    def __getstate__(self) -> dict:
        """Clear ``rare`` in the pickled state, since a DataFrame cannot be sent to executors."""
        return self.__dict__ | {"rare": None}

    def knowing(self, rare_words: pa.Array) -> "Segmenter":
        """Return a copy whose dictionary also includes ``rare_words``, given as lists of (word, count) structs."""
        counts = dict(
            zip(*(field.to_pylist() for field in rare_words.flatten().flatten()))
        )
        extended = copy.copy(self)
        extended._costs = self._costs | {
            word: math.log(self._total / count) for word, count in counts.items()
        }
        return extended

    def split(self, letters: str) -> list[str]:
        """Return the Viterbi segmentation of ``letters`` in linear time. Out-of-vocabulary spans are not split."""
        best_costs, backpointers = [0.0], [0]
        unknown_cost, unknown_start = math.inf, 0
        for end in range(1, len(letters) + 1):
            if best_costs[-1] + self._unknown_word < unknown_cost:
                unknown_cost = best_costs[-1] + self._unknown_word
                unknown_start = end - 1
            unknown_cost += self._UNKNOWN_LETTER
            best_cost = unknown_cost
            best_start = unknown_start
            for start in range(max(0, end - MAX_WORD_CHARS), end):
                if (
                    cost := best_costs[start]
                    + self._costs.get(letters[start:end], math.inf)
                ) < best_cost:
                    best_cost, best_start = cost, start
            best_costs.append(best_cost)
            backpointers.append(best_start)

        words, end = [], len(letters)
        while end:
            words.append(letters[backpointers[end] : end])
            end = backpointers[end]
        return words[::-1]

    def words(self, texts: Iterable[str]) -> list[list[str]]:
        """Segment each host or path into words, treating digits and punctuation as separators."""
        split = cache(self.split)
        return [
            [
                word
                for run in _LETTER_RUN_PATTERN.findall(text.lower())
                for word in split(run)
            ]
            for text in texts
        ]


class UrlModel(NamedTuple):
    """A naive Bayes model, stored as the prior log-odds of ``block`` and an additive weight per hashed token."""

    segmenter: Segmenter
    prior: float
    weights: np.ndarray


def url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` without query or fragment.

    Both are empty if the URL is null or has no ``://``. A user name or port remains part of the host.
    """
    host, path = (
        regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(
            host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ),
        "path": path,
    }


def fit_segmenter(
    pages: DataFrame, seed_words: Sequence[str] = (), max_words: int = DICTIONARY_SIZE
) -> Segmenter:
    """Fit a segmenter on the document frequencies of the words in the pages' visible text.

    The ``max_words`` most frequent words are held in memory, and ``seed_words`` are added with at least the
    average frequency. Single letters are excluded, since they would match anywhere.
    """
    visible_text = lower(regexp_replace("html", "<[^<>]*>", " "))
    words = array_distinct(regexp_extract_all(visible_text, lit(r"\p{L}{2,}"), 0))
    grouped = (
        pages.select(explode(words).alias("word"))
        .filter(length("word") <= MAX_WORD_CHARS)
        .groupBy("word")
    )
    doc_freqs = materialize(grouped.count())
    is_seed = col("word").isin(list(seed_words))
    vocab_size, total_count = doc_freqs.agg(F.count("*"), F.sum("count")).first()
    table = (
        _get_top_words(doc_freqs, max_words).union(doc_freqs.filter(is_seed)).toArrow()
    )
    counts = dict(zip(table["word"].to_pylist(), table["count"].to_pylist()))
    mean_count = total_count / vocab_size if vocab_size else 1
    seeded_counts = counts | {
        word: max(mean_count, counts.get(word, 0)) for word in seed_words
    }
    if len(counts) == vocab_size:
        return Segmenter(seeded_counts)
    in_memory_words = F.broadcast(
        pages.sparkSession.createDataFrame(table.select(["word"]))
    )
    return Segmenter(
        seeded_counts,
        materialize(doc_freqs.join(in_memory_words, "word", "left_anti")),
        total_count - sum(counts.values()),
    )


def label_by_words(
    urls: DataFrame, segmenter: Segmenter, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Return training rows of ``url`` and ``blocked``, which is true if the segmented host has a blocklisted word."""
    broadcast_segmenter, blocklist = broadcast_model(urls, segmenter), frozenset(
        blocklist
    )

    @arrow_udf("boolean")
    def has_blocklisted_word(hosts: pa.Array, rare_words: pa.Array) -> pa.Array:
        segmented = broadcast_segmenter.value.knowing(rare_words).words(
            hosts.to_pylist()
        )
        return pa.array(
            [not blocklist.isdisjoint(words) for words in segmented], pa.bool_()
        )

    urls, rare_col = _with_rare_words(urls.select("url"), segmenter)
    return urls.select(
        "url", has_blocklisted_word(url_parts("url")["host"], rare_col).alias("blocked")
    )


def fit_url_model(
    examples: DataFrame, segmenter: Segmenter, smoothing: float = 1.0
) -> UrlModel:
    """Fit naive Bayes on all rows with non-null ``url`` and ``blocked``, collecting only a fixed-size count table.

    Unseen tokens have zero weight. Unless both classes are present, the score depends only on the prior.
    """
    broadcast_segmenter = broadcast_model(examples, segmenter)

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = batch["blocked"].to_numpy()
        rows, buckets = _hash_tokens(
            broadcast_segmenter.value.knowing(batch[rare_col]),
            batch["host"],
            batch["path"],
        )
        np.add.at(acc, (labels[rows], buckets), 1)
        acc[:, -1] += np.bincount(labels, minlength=2)

    labelled = examples.select(
        "url", col("blocked").cast("boolean").cast("int")
    ).dropna()
    # Materialize first: the rare-word lookup scans its input twice, and labels may be expensive to compute.
    labelled, rare_col = _with_rare_words(
        labelled if segmenter.rare is None else materialize(labelled), segmenter
    )
    counts = sum_arrays(
        labelled.withColumns(url_parts("url")).drop("url"),
        (2, TOKEN_BUCKETS + 1),
        accumulate_counts,
    )
    token_counts = counts[:, :-1]
    class_counts = counts[:, -1]
    weights = np.zeros(TOKEN_BUCKETS)
    if class_counts.all():
        is_observed = token_counts.any(axis=0)
        smoothed = token_counts[:, is_observed] + smoothing
        allow_log_probs, block_log_probs = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        weights[is_observed] = block_log_probs - allow_log_probs
    return UrlModel(
        segmenter, math.log((class_counts[1] + 1) / (class_counts[0] + 1)), weights
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` for each row's ``url``.

    The longest matching rule applies; ties go to the longer host, then to ``block``. If no rule matches, ``rule``
    is null and the URL is blocked if its score exceeds ``threshold``. A null URL has no words, so it is scored by
    the prior alone. All rows are preserved, including duplicates, and existing columns with these names are replaced.
    """
    broadcast = broadcast_model(pages, model)

    @arrow_udf("double")
    def score_urls(hosts: pa.Array, paths: pa.Array, rare_words: pa.Array) -> pa.Array:
        segmenter, prior, weights = broadcast.value
        rows, buckets = _hash_tokens(segmenter.knowing(rare_words), hosts, paths)
        return pa.array(
            sigmoid(prior + np.bincount(rows, weights[buckets], len(hosts)))
        )

    pages, rare_col = _with_rare_words(pages, model.segmenter)
    scored = (
        pages.withColumns(url_parts("url"))
        .withColumn("block_score", score_urls("host", "path", rare_col))
        .drop(rare_col)
    )
    rule_match = _match_longest_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": coalesce(rule_match["verdict"], model_verdict),
        }
    )


def _get_top_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return the ``max_words`` most frequent words, prefiltering by order of magnitude to keep the sort small."""
    magnitude = floor(log2("count"))
    running_total, min_magnitude = 0, 0
    for min_magnitude, num_words in sorted(
        word_counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_words) >= max_words:
            break
    return (
        word_counts.filter(magnitude >= min_magnitude)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )


def _with_rare_words(df: DataFrame, segmenter: Segmenter) -> tuple[DataFrame, str]:
    """Add an array column of the rare words in each ``url`` with their counts. Return the DataFrame and column name."""
    rare_col = "rare_words".ljust(max(map(len, df.columns)) + 1, "_")
    join_key = f"{rare_col}_key"
    empty_array = array().cast("array<struct<word: string, count: bigint>>")
    if segmenter.rare is None:
        return df.withColumn(rare_col, empty_array), rare_col

    @arrow_udf("array<string>")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_letter_runs(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    # Use a digest as the join key to avoid repeating the full text for each of its chunks.
    url_text = regexp_replace(concat_ws(" ", *url_parts("url").values()), "[0-9]+", " ")
    digest = unhex(sha2(url_text, 256))
    distinct_texts = df.select(
        digest.alias(join_key), url_text.alias("text")
    ).distinct()
    chunks = materialize(
        distinct_texts.select(
            join_key, explode(split_into_chunks("text")).alias("piece")
        )
    )

    starts = (
        chunks.select("piece")
        .distinct()
        .selectExpr("piece", "explode(sequence(1, length(piece))) AS start")
    )
    sizes = sequence(
        lit(1), least(lit(MAX_WORD_CHARS), length("piece") - col("start") + 1)
    )
    substrings = starts.withColumn("size", explode(sizes)).selectExpr(
        "piece", "substr(piece, start, size) AS word"
    )
    words_agg = collect_set(struct("word", "count")).alias(rare_col)
    words_by_chunk = (
        substrings.join(segmenter.rare, "word").groupBy("piece").agg(words_agg)
    )
    words_by_text = (
        join_skewed(chunks, words_by_chunk, "piece")
        .select(join_key, inline(rare_col))
        .groupBy(join_key)
        .agg(words_agg)
    )
    joined = join_skewed(
        df.withColumn(join_key, digest), words_by_text, join_key, "left"
    ).drop(join_key)
    return joined.withColumn(rare_col, coalesce(rare_col, empty_array)), rare_col


def _split_letter_runs(text: str) -> list[str]:
    """Return the distinct letter runs, splitting long ones into overlapping chunks so every word lies within one."""
    runs = _LETTER_RUN_PATTERN.findall(text.lower())
    step = MAX_WORD_CHARS
    return sorted(
        {
            run[i : i + 2 * step]
            for run in runs
            for i in range(0, max(1, len(run) - step), step)
        }
    )


def _hash_tokens(
    segmenter: Segmenter, hosts: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each token. Host and path words are hashed as separate features."""
    pairs = [
        (row, zlib.crc32(f"{url_part} {word}".encode()) % TOKEN_BUCKETS)
        for url_part, texts in (("host", hosts), ("path", paths))
        for row, words in enumerate(segmenter.words(texts.to_pylist()))
        for word in words
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a verdict must be allow or block, not {sorted(invalid_verdicts)}"
        )
    rule_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            named_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        )
    ]
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
