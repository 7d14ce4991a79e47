"""Deobfuscate words such as ``1d10t``, ``i d i o t`` and ``idiooot`` with a noisy-channel model.

Each word is expanded into a lattice in which every run of identical glyphs has one or more candidate replacements,
each with a channel cost. Viterbi decoding finds the path that minimises the channel cost plus the cost under a
character 4-gram model of the corpus. Most words are unambiguous and skip the search.
"""

import re
import string
from array import array
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.frames import sum_arrays
from tillworks.llm.words import (
    Words,
    to_numpy_mask,
    lengths_to_offsets,
    spans,
    split_words,
    iter_text_batches,
)

# Maps each glyph to the letters it can replace: leetspeak, the masking asterisk, and Cyrillic homoglyphs.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}
# Characters inserted between letters to obfuscate a word. They can also be real word boundaries.
SEPARATORS = " .-_*/~"

# Channel costs, in nats.
SUBSTITUTION_COST = 1.5
REPETITION_COST = 1.0
DOUBLING_COST = 6.0
JOINING_COST = 4.0
SPLITTING_COST = 3.0
# Cost of treating a homoglyph as a literal symbol. A long run at either end of a word is decorative and costs nothing.
LITERAL_COST = 5.0

CACHED_WORDS = 150_000
MAX_CACHED_WORD_CHARS = 32

_NGRAM_ORDER = 4
# Model alphabet: 0 is a word boundary, 1 to 26 are a to z, and other letters are hashed into the remaining ids.
_NUM_SYMBOLS = 32
_NUM_STATES = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_OUTER_PUNCTUATION = "".join(
    sorted(set(string.punctuation + "«»“”‘’„…–—¿¡") - set("@$!|+"))
)
_INVISIBLE_PATTERN = r"[\x{00AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}]"
_DOUBLE_LETTER_PATTERN = "|".join(
    letter * 2 for letter in string.ascii_lowercase + "àáâäçèéêëíîïñóôöúûüß"
)
_AMBIGUOUS_PATTERN = (
    rf"{_DOUBLE_LETTER_PATTERN}|[^\pL\pM]|[a-z]\p{{Cyrillic}}|\p{{Cyrillic}}[a-z]"
)


def fit_deobfuscator(docs: DataFrame) -> "Deobfuscator":
    """Fit a character 4-gram model on the alphabetic words in ``text``. Only a fixed-size count array is collected."""

    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in iter_text_batches(batch["text"]):
            total += count_ngrams(texts)

    return Deobfuscator(
        sum_arrays(
            docs.select("text"), (_NUM_SYMBOLS**_NGRAM_ORDER,), accumulate_counts
        )
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the character 4-grams in purely alphabetic words. The context resets at the start of each word."""
    words = split_words(texts)
    vocabulary = _normalize_words(words.vocabulary)
    is_alpha = to_numpy_mask(pc.utf8_is_alpha(vocabulary))
    vocabulary = vocabulary.filter(is_alpha)
    word_counts = np.bincount(words.codes, minlength=len(is_alpha))[is_alpha]
    padding = " " * (_NGRAM_ORDER - 1)
    text = padding.join(["", *vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    symbols = np.where(
        code_points > ord("z"),
        27 + code_points % (_NUM_SYMBOLS - 27),
        np.maximum(code_points - ord("a") + 1, 0),
    )
    ngram_ids = sum(
        symbols[i : len(symbols) - len(padding) + i]
        * _NUM_SYMBOLS ** (len(padding) - i)
        for i in range(_NGRAM_ORDER)
    )
    counts = np.bincount(
        ngram_ids,
        np.repeat(word_counts, pc.utf8_length(vocabulary).to_numpy() + len(padding)),
        _NUM_SYMBOLS**_NGRAM_ORDER,
    )
    # Discard n-grams that end in two boundaries; they only come from the padding between words.
    counts.reshape(-1, _NUM_SYMBOLS**2)[:, 0] = 0
    return counts


class Deobfuscator:
    """Viterbi decoder backed by a character language model with Witten-Bell smoothing."""

    def __init__(self, ngram_counts: np.ndarray):
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            counts = ngram_counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            backoff_weight = np.count_nonzero(counts, axis=-1, keepdims=True) + 1
            probs = (counts + backoff_weight * probs) / (
                counts.sum(axis=-1, keepdims=True) + backoff_weight
            )
        self._costs = array("f", (-np.log(probs)).astype(np.float32).tobytes())
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> Words:
        """Return the deobfuscated words of each text, lowercased and stripped of punctuation."""
        words = split_words(texts)
        words = _join_spaced_letters(
            words._replace(vocabulary=_normalize_words(words.vocabulary))
        )
        is_ambiguous = pc.match_substring_regex(words.vocabulary, _AMBIGUOUS_PATTERN)
        ambiguous_words = pc.replace_substring_regex(
            words.vocabulary.filter(is_ambiguous), _INVISIBLE_PATTERN, ""
        ).to_pylist()
        decoded_words = pa.array(map(self._recall, ambiguous_words), pa.string())
        return words.respelled(
            pc.replace_with_mask(words.vocabulary, is_ambiguous, decoded_words)
        )

    def decode(self, word: str) -> str:
        """Return the most likely decoding of a lowercase word or a sequence of spaced letters."""
        # Maps each three-symbol context to its lowest cost and the backpointer chain of that path.
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in [*build_lattice(word), [(" ", 0.0)]]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for segment, channel_cost in candidates:
                symbols = [_encode_char(character) for character in segment]
                for prev_state, (cost, backpointer) in paths.items():
                    state, lm_cost = self.advance(prev_state, symbols)
                    if (
                        state not in next_paths
                        or cost + channel_cost + lm_cost < next_paths[state][0]
                    ):
                        next_paths[state] = (
                            cost + channel_cost + lm_cost,
                            (segment, backpointer),
                        )
            paths = next_paths

        segments, backpointer = [], paths[0][1]
        while backpointer:
            segment, backpointer = backpointer
            segments.append(segment)
        return " ".join("".join(reversed(segments)).split())

    def advance(self, state: int, symbols: list[int]) -> tuple[int, float]:
        """Return the state after consuming ``symbols`` and their cost under the language model."""
        total_cost = 0.0
        for symbol in symbols:
            if ngram_id := state * _NUM_SYMBOLS + symbol:
                total_cost += self._costs[ngram_id]
            state = ngram_id % _NUM_STATES if symbol else 0
        return state, total_cost

    def _recall(self, word: str) -> str:
        if len(word) > MAX_CACHED_WORD_CHARS:
            return self.decode(word)
        if word not in self._decoded:
            if len(self._decoded) >= CACHED_WORDS:
                self._decoded.clear()
            self._decoded[word] = self.decode(word)
        return self._decoded[word]


def build_lattice(word: str) -> list[list[tuple[str, float]]]:
    """Return the (replacement, channel cost) candidates for each run of identical glyphs. A space is a word boundary."""
    if not re.search("[a-z]", word):
        # Numbers and words in other scripts are not treated as obfuscated.
        return [[("".join(glyph if glyph.isalpha() else " " for glyph in word), 0.0)]]
    runs = [(glyph, len(list(run))) for glyph, run in groupby(word)]
    is_spaced = len(runs) >= 5 and all(glyph in SEPARATORS for glyph, _ in runs[1::2])
    lattice: list[list[tuple[str, float]]] = []
    for i, (glyph, run_length) in enumerate(runs):
        candidates = _get_glyph_candidates(
            glyph,
            run_length,
            inside=0 < i < len(runs) - 1,
            spacing=is_spaced and i % 2 == 1,
        )
        if (
            len(candidates) == 1
            and lattice
            and len(lattice[-1]) == 1
            and len(lattice[-1][0][0]) < 64
        ):
            lattice[-1] = [(lattice[-1][0][0] + candidates[0][0], 0.0)]
        else:
            lattice.append(candidates)
    return lattice


def _get_glyph_candidates(
    glyph: str, run_length: int, inside: bool, spacing: bool
) -> list[tuple[str, float]]:
    if spacing:
        return [("", 0.0), (" ", SPLITTING_COST)]
    repeats = {1: [(1, 0.0)], 2: [(2, 0.0), (1, DOUBLING_COST)]}.get(
        run_length, [(1, 0.0), (2, REPETITION_COST)]
    )
    letters = [(glyph, 0.0)] if glyph.isalpha() and glyph not in HOMOGLYPHS else []
    if glyph in HOMOGLYPHS and (inside or glyph != "*"):
        letters += [(letter, SUBSTITUTION_COST) for letter in HOMOGLYPHS[glyph]]
    candidates = [
        (letter * count, letter_cost + repeat_cost)
        for letter, letter_cost in letters
        for count, repeat_cost in repeats
    ]
    if not glyph.isalpha():
        is_suspect = (
            glyph in HOMOGLYPHS
            and glyph not in SEPARATORS
            and (inside or run_length <= 2)
        )
        candidates.append((" ", LITERAL_COST if is_suspect else 0.0))
    if inside and glyph in SEPARATORS:
        candidates.append(("", JOINING_COST))
    return candidates


def _encode_char(character: str) -> int:
    code_point = ord(character)
    return (
        27 + code_point % (_NUM_SYMBOLS - 27)
        if code_point > ord("z")
        else max(code_point - ord("a") + 1, 0)
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation, including trailing exclamation marks."""
    return pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(words), _OUTER_PUNCTUATION),
        _OUTER_PUNCTUATION + "!",
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of three or more single-character words into one word, keeping the spaces."""
    char_positions = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    )
    run_offsets = np.flatnonzero(
        (np.diff(char_positions, prepend=-2) > 1)
        | np.isin(char_positions, words.offsets)
    )
    lengths = np.diff(run_offsets, append=len(char_positions))
    starts = char_positions[run_offsets][lengths >= 3]
    lengths = lengths[lengths >= 3]
    runs = Words(
        words.vocabulary,
        words.codes[spans(starts, lengths)],
        lengths_to_offsets(lengths),
    )
    codes = words.codes.copy()
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    joined = Words(
        pa.concat_arrays([words.vocabulary, runs.joined()]), codes, words.offsets
    )
    return joined.without(spans(starts + 1, lengths - 1))
