"""Task-local exact matching of benchmark items that have too few words for an overlap ratio to be meaningful.

In scripts written without spaces, each character is treated as a word so that a match can start and end mid-clause.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.latent_space import PASSAGE_WORDS, to_term_ids
from tillworks.llm.words import (
    Words,
    to_numpy_mask,
    lengths_to_offsets,
    split_words,
    segmented_sum,
)

_SYLLABIC_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}ー"
_UNSPACED_SCRIPT_PATTERN = (
    rf"[{_SYLLABIC_SCRIPTS}\p{{Thai}}\p{{Lao}}\p{{Khmer}}\p{{Myanmar}}]"
)
# A Chinese or Japanese character carries about as much information as this many letters.
_LETTERS_PER_SYLLABLE = 3


class QuoteFinder:
    """Exact matcher for items that have fewer than ``min_words`` words or use a script without spaces.

    Items shorter than ``min_chars`` characters can occur by chance, so they only match when the answer is nearby.
    """

    def __init__(self, items: Words, answers: Words, min_words: int, min_chars: int):
        texts = items.joined()
        is_unspaced = to_numpy_mask(
            pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN)
        )
        self._items = np.flatnonzero(
            (items.counts > 0) & ((items.counts < min_words) | is_unspaced)
        )
        texts = texts.take(self._items)
        self._quotes = split_words(_pad_unspaced_chars(texts))
        self._answers = (
            split_words(_pad_unspaced_chars(answers.joined().take(self._items)))
            .joined()
            .to_pylist()
        )
        syllable_counts = pc.count_substring_regex(
            texts, f"[{_SYLLABIC_SCRIPTS}]"
        ).to_numpy()
        self._long = (
            pc.utf8_length(texts).to_numpy()
            + (_LETTERS_PER_SYLLABLE - 1) * syllable_counts
            >= min_chars
        )

    def quotes(self, words: Words) -> Iterator[tuple[int, int, int, bool]]:
        """Yield (item index, text index, start position in ``words``, whether the answer is nearby) for each match."""
        if not len(self._items):
            return
        padded_vocab = _pad_unspaced_chars(words.vocabulary)
        tokens = words.respelled(padded_vocab)
        word_starts = lengths_to_offsets(split_words(padded_vocab).counts[words.codes])
        for quote_idx, text_idx, start, stop in self._occurrences(tokens):
            has_answer = _is_answer_near_quote(
                self._answers[quote_idx], tokens, text_idx, start, stop
            )
            if has_answer or self._long[quote_idx]:
                yield int(self._items[quote_idx]), text_idx, int(
                    np.searchsorted(word_starts, start, "right")
                ) - 1, has_answer

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (quote index, text index, start, stop) per occurrence, anchoring each search on the quote's rarest word."""
        quotes = self._quotes
        term_ids = to_term_ids(words, quotes.vocabulary)
        positions = np.flatnonzero(term_ids < len(quotes.vocabulary))
        positions = positions[np.argsort(term_ids[positions])]
        term_counts = np.bincount(term_ids[positions], minlength=len(quotes.vocabulary))
        term_offsets = lengths_to_offsets(term_counts)
        text_indices = words.owners
        for quote_idx in np.flatnonzero(
            segmented_sum(term_counts[quotes.codes] == 0, quotes.offsets) == 0
        ).tolist():
            quote_terms = quotes.codes[
                quotes.offsets[quote_idx] : quotes.offsets[quote_idx + 1]
            ]
            anchor, *other_offsets = np.argsort(term_counts[quote_terms]).tolist()
            starts = (
                positions[
                    term_offsets[quote_terms[anchor]] : term_offsets[
                        quote_terms[anchor] + 1
                    ]
                ]
                - anchor
            )
            starts = starts[
                (starts >= 0) & (starts + len(quote_terms) <= len(term_ids))
            ]
            for offset in other_offsets:
                starts = starts[term_ids[starts + offset] == quote_terms[offset]]
            for start in starts[
                text_indices[starts] == text_indices[starts + len(quote_terms) - 1]
            ].tolist():
                yield quote_idx, int(text_indices[start]), start, start + len(
                    quote_terms
                )


def _pad_unspaced_chars(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, f"({_UNSPACED_SCRIPT_PATTERN})", r" \1 ")


def _is_answer_near_quote(
    answer: str, words: Words, text_idx: int, start: int, stop: int
) -> bool:
    """Check whether the answer appears in a window before or after the quote, excluding the quote itself."""
    if not answer:
        return False
    window_size = 2 * PASSAGE_WORDS + answer.count(" ")
    windows = (
        words.codes[words.offsets[text_idx] : start][-window_size:],
        words.codes[stop : words.offsets[text_idx + 1]][:window_size],
    )
    return any(
        f" {answer} " in f" {' '.join(words.vocabulary.take(window).to_pylist())} "
        for window in windows
    )
