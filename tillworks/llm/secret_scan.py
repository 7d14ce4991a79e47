"""Detect credentials in text using only Spark SQL functions.

Three regexes match well-known formats. Other long tokens are classified by the likelihood ratio of two
character-level Markov models, one trained on random strings and one on ordinary identifiers.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    get,
    initcap,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    rtrim,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillworks.functions.columns import named_struct
from tillworks.llm.frames import bind, sample_texts, text_or_empty
from tillworks.sources.readers import inline_table

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"
# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Common words in source code identifiers, which are underrepresented in prose.
CODE_WORDS = (
    "abstract access account adapter add application array async auth backup base batch block buffer build button "
    "cache callback change check class click client column command config connection content context controller "
    "copy count create current data database debug default delete display document download element enable error "
    "event exception execute export factory field file filter find format function get global group handler header "
    "helper http image import index info input instance interface item java job json key layout length library "
    "list load local lock log main manager map max message method model module name network next node number "
    "object option output package page parse path pointer process project property provider public query queue "
    "read remove request resource response result retry return save schema search server service session set size "
    "source start state status stream string system table task test text thread time timeout type update user util "
    "value version view widget window worker write xml zone"
).split()

# A space marks the start and end of a token.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CHAR_TO_CLASS = {
    character: char_class for char_class in _CHAR_CLASSES for character in char_class
}
# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_SMOOTHING_WEIGHT = 0.25
_ASCII_SIZE = 128


class RandomnessModel(NamedTuple):
    """Lookup table of ``log P(b | a, random) - log P(b | a, ordinary)``, indexed by ``128 * ord(a) + ord(b)``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character transition. Positive scores favour the random model."""
        # Encode the table as one literal of fixed-width fields. A list would be sent to Spark value by value.
        table = lit(
            b"".join(b"%+07d" % round(1000 * ratio) for ratio in self.log_ratios)
        )

        def add_log_ratio(acc: Column, index: Column) -> Column:
            return (
                acc
                + substring(table, 7 * index + 1, 7).cast("string").cast("int") / 1000
            )

        return aggregate(_transition_indices(token), lit(0.0), add_log_ratio) / (
            length(token) + 1
        )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 0.25
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every match in the full ``text``, sorted by start.

    Offsets are zero-based, in code points and end-exclusive. An ``assign`` span covers the name and its value.
    Only spans of different kinds can overlap. Null or empty text has no matches. All rows are preserved,
    including duplicates, and any existing ``secrets`` column is replaced. No shuffle is required.
    """

    def scan(text: Column) -> Column:
        spans = concat(
            _find_spans(text, "assign", ASSIGNMENT_PATTERN, _has_long_value),
            _find_spans(text, "access", ACCESS_KEY_PATTERN),
            _find_spans(text, "hex", HEX_KEY_PATTERN),
            _find_spans(
                text,
                "random",
                LONG_TOKEN_PATTERN,
                lambda token: model.score(token) >= min_log_ratio,
            ),
        )
        return transform(
            sort_array(spans),
            lambda s: named_struct(kind=s.kind, start=s.start, end=s.end),
        )

    return docs.withColumn("secrets", bind(text_or_empty("text"), scan))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models from rows of ``token`` and ``is_random``.

    Rows containing nulls are ignored. With empty input, the two models are identical and detect nothing.
    Only character bigram counts are collected to the driver.
    """
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("token"))).alias("step")
    ).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_random, index, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        prev_char, next_char = map(chr, divmod(index, _ASCII_SIZE))
        if prev_char in _CHAR_TO_CLASS and next_char in _CHAR_TO_CLASS:
            counts[bool(is_random)][prev_char, next_char] = count

    random_probs = _fit_markov_chain(counts[True])
    ordinary_probs = _fit_markov_chain(counts[False])
    log_ratios = [0.0] * _ASCII_SIZE**2
    for prev_char, next_char in random_probs:
        log_ratios[ord(prev_char) * _ASCII_SIZE + ord(next_char)] = math.log(
            random_probs[prev_char, next_char] / ordinary_probs[prev_char, next_char]
        )
    return RandomnessModel(tuple(log_ratios))


def label_tokens(docs: DataFrame, max_documents: int = 100) -> DataFrame:
    """Generate synthetic training rows of ``token`` and ``is_random`` for a corpus without manual labels.

    Ordinary tokens are numbers and words from ``CODE_WORDS`` and up to ``max_documents`` documents, used alone
    or combined in common naming styles. Random tokens are hashes of those words in common key encodings.
    """
    texts = sample_texts(docs, max_documents).select("text")
    texts = texts.union(
        inline_table(docs.sparkSession, [(" ".join(CODE_WORDS),)], "text string")
    )
    words = texts.select(
        explode(regexp_extract_all("text", lit("[A-Za-z][a-z]{2,}"), 0)).alias("word")
    )

    word = col("word")
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    first, last = (
        code_words[pmod(F.hash(word, lit(seed)), lit(len(CODE_WORDS)))]
        for seed in (1, 2)
    )
    separator = lit(["_", "-", "/"])[pmod(F.hash(word), lit(3))]
    number = shiftrightunsigned(xxhash64(word), 1).cast("string")
    ordinary_tokens = [
        word,
        concat(first, initcap(word), initcap(last)),
        concat(initcap(last), separator, word, separator, first),
        upper(concat_ws("_", first, word)),
        concat(word, separator, right(number, lit(4)), separator, last),
        number,
    ]
    digest = sha2(word, 256)
    base64 = rtrim(translate(F.base64(unhex(digest)), "=", " "))
    alphanumeric = translate(base64, "+/", "")
    random_tokens = [
        left(digest, lit(32)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(left(alphanumeric, lit(20))),
        lower(right(alphanumeric, lit(20))),
    ]
    rows = [
        named_struct(token=token, is_random=lit(is_random))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    return words.distinct().select(inline(array(*rows)))


def _fit_markov_chain(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Estimate ``P(next_char | prev_char)``, smoothed towards the character class transition probabilities."""
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_counts[_CHAR_TO_CLASS[prev_char], _CHAR_TO_CLASS[next_char]] += count
        class_totals[_CHAR_TO_CLASS[prev_char]] += count

    probs = {}
    for prev_char, prev_class in _CHAR_TO_CLASS.items():
        for next_char, next_class in _CHAR_TO_CLASS.items():
            class_prob = (
                (class_counts[prev_class, next_class] + 1)
                / (class_totals[prev_class] + len(_CHAR_CLASSES))
                / len(next_class)
            )
            char_prob = (counts[prev_char, next_char] + class_prob) / (
                char_totals[prev_char] + 1
            )
            probs[prev_char, next_char] = (
                _CLASS_SMOOTHING_WEIGHT * class_prob
                + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
            )
    return probs


def _transition_indices(token: Column) -> Column:
    """Return the lookup table index of each character bigram, including the start and end markers."""
    characters = split(concat(lit(" "), token, lit(" ")), "")
    codes = transform(
        characters, lambda character: least(F.ascii(character), lit(_ASCII_SIZE - 1))
    )
    return bind(
        codes,
        lambda c: transform(
            F.slice(c, 2, size(c) - 1), lambda code, i: c[i] * _ASCII_SIZE + code
        ),
    )


def _has_long_value(assignment: Column) -> Column:
    return (
        length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
    )


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern`` that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """
    predicate = predicate or (lambda match: lit(True))

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def to_span(match: Column, i: Column) -> Column:
                fields = {
                    "order": lit(SECRET_KINDS.index(kind)),
                    "end": ends[i],
                    "kind": lit(kind),
                }
                return when(
                    predicate(match),
                    named_struct(start=ends[i] - length(match), **fields),
                )

            return F.filter(transform(matches, to_span), lambda span: span.isNotNull())

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return when(
            exists(matches, predicate), bind(bind(lengths, _prefix_sums), build_spans)
        ).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would be quadratic in the match count."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    levels = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(levels, values.cast("array<int>"), add_shifted)
