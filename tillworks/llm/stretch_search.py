"""Task-local search for all text windows that may contain enough of a passage's words in order.

A window matching ``n`` words of a passage matches at least ``n - k`` outside the passage's ``k`` most frequent.
Only rare word positions are therefore indexed, and the text is compared with the passage only where enough of
them occur close together and in order. No step produces false negatives; word frequencies affect only the cost.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np

from tillworks.llm.latent_space import PASSAGE_WORDS
from tillworks.llm.words import lengths_to_offsets, spans

# Requiring more rare words indexes more positions, while requiring fewer compares more text. Results are unaffected.
_NUM_RARE_WORDS = 4
_POSITIONS_PER_BATCH = 250_000
_REGIONS_PER_BATCH = 1024
_TERM_CLASSES = 511


def max_window_width(passage_length: int) -> int:
    """Return about 1.5 times the passage length. Without a limit, common words scattered over a long text could match."""
    return passage_length * 3 // 2 + 4


class WindowFinder:
    """Find windows that may contain ``min_matches`` words of a passage. Each passage has up to ``PASSAGE_WORDS`` term ids."""

    def __init__(
        self,
        passages: Sequence[Sequence[int]],
        min_matches: Sequence[int],
        idf: np.ndarray,
    ):
        self._needed = np.array(min_matches)
        self._rare_needed = np.array(min_matches)
        self._widths = np.array(
            [max_window_width(len(passage)) for passage in passages]
        )
        self._words = np.full((len(passages), PASSAGE_WORDS), -1, np.int32)
        rare_terms: list[list[int]] = [[] for _ in passages]
        for passage_id, passage in enumerate(passages):
            if len(passage) < min_matches[passage_id]:
                continue
            self._words[passage_id, : len(passage)] = passage
            for term, count in sorted(
                Counter(passage).items(), key=lambda item: idf[item[0]]
            ):
                if self._rare_needed[passage_id] - count >= _NUM_RARE_WORDS:
                    self._rare_needed[passage_id] -= count
                else:
                    rare_terms[passage_id].append(term)
        self._terms = np.array(
            [term for terms in rare_terms for term in terms], np.int64
        )
        self._offsets = lengths_to_offsets(
            np.array([len(terms) for terms in rare_terms])
        )
        self._owners = np.repeat(np.arange(len(rare_terms)), np.diff(self._offsets))
        self._masks = _to_bitmask(self._words[self._owners] == self._terms[:, None])
        self._is_rare = np.bincount(self._terms, minlength=len(idf)) > 0
        # Position bitmasks per passage and term class. Out-of-vocabulary words map to a final class with an empty mask.
        self._class_of = np.append(
            np.arange(len(idf) - 1) % _TERM_CLASSES, _TERM_CLASSES
        )
        self._class_masks = np.zeros(
            (len(passages), _TERM_CLASSES + 1), self._masks.dtype
        )
        rows, positions = np.nonzero(self._words >= 0)
        bits = (1 << positions).astype(self._masks.dtype)
        np.bitwise_or.at(
            self._class_masks,
            (rows, self._class_of[self._words[rows, positions]]),
            bits,
        )

    def stretches(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage, text, start, stop) for each candidate window. Each starts with a word from its passage."""
        for postings, masks in self._rare_places(term_ids):
            yield from self.stretches_in(
                self._crowded_regions(postings, masks, offsets), term_ids
            )

    def stretches_in(
        self, regions: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate windows in ``regions``, given as rows of (passage, text, first start, last start, last stop)."""
        for batch_start in range(0, len(regions), _REGIONS_PER_BATCH):
            batch = regions[batch_start : batch_start + _REGIONS_PER_BATCH]
            for passage_id, text_id, first_start, last_start, last_stop in batch[
                self._hold_enough(batch, term_ids)
            ].tolist():
                passage_terms = set(self._words[passage_id].tolist())
                width = int(self._widths[passage_id])
                for start, term in enumerate(
                    term_ids[first_start : last_start + 1].tolist(), first_start
                ):
                    if term in passage_terms:
                        yield passage_id, text_id, start, min(last_stop, start + width)

    def _rare_places(
        self, term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted ``passage << 32 | position`` postings for all rare word occurrences, in batches of passages.

        Each posting is paired with a bitmask of that word's positions in the passage.
        """
        positions = np.flatnonzero(self._is_rare.take(term_ids, mode="clip"))
        positions = positions[np.argsort(term_ids[positions])]
        term_counts = np.bincount(term_ids[positions], minlength=len(self._is_rare))
        starts = lengths_to_offsets(term_counts)[self._terms]
        sizes = term_counts[self._terms]
        batch_starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(sizes)[self._offsets[:-1]] // _POSITIONS_PER_BATCH,
                prepend=-1,
            )
        )
        for low, high in pairwise([*self._offsets[batch_starts].tolist(), len(sizes)]):
            passage_ids = self._owners[low:high]
            base_keys = (
                (passage_ids << 32) * PASSAGE_WORDS
                + np.arange(low, high)
                - self._offsets[passage_ids]
            )
            occurrences = positions[spans(starts[low:high], sizes[low:high])]
            packed_keys = np.sort(
                np.repeat(base_keys, sizes[low:high]) + occurrences * PASSAGE_WORDS
            )
            postings = packed_keys // PASSAGE_WORDS
            yield postings, self._masks[
                self._offsets[postings >> 32] + (packed_keys - postings * PASSAGE_WORDS)
            ]

    def _crowded_regions(
        self, postings: np.ndarray, masks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (passage, text, first start, last start, last stop) rows for windows with enough rare words.

        Each row covers the windows that share a first rare word, so no window is listed twice.
        """
        passage_ids = postings >> 32
        last_indices = np.arange(len(postings)) + self._rare_needed[passage_ids] - 1
        distances = (
            np.append(postings, np.iinfo(np.int64).max).take(last_indices, mode="clip")
            - postings
        )
        candidates = np.flatnonzero(distances < self._widths[passage_ids])
        lcs_lengths = _count_in_order(
            postings,
            masks,
            candidates,
            postings[candidates] + self._widths[passage_ids[candidates]],
        )
        candidates = candidates[
            lcs_lengths >= self._rare_needed[passage_ids[candidates]]
        ]
        passage_ids = passage_ids[candidates]
        positions = postings[candidates] & 0xFFFFFFFF
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        widths = self._widths[passage_ids]
        lookback = (
            np.minimum(
                widths - distances[candidates],
                np.diff(postings, prepend=-1)[candidates],
            )
            - 1
        )
        starts = np.maximum(offsets[text_ids], positions - lookback)
        stops = np.minimum(offsets[text_ids + 1], positions + widths)
        return np.column_stack([passage_ids, text_ids, starts, positions, stops])

    def _hold_enough(self, regions: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return whether each region as a whole may have a long enough common subsequence with its passage.

        Terms in the same class are treated as equal, which gives an upper bound on the subsequence length.
        """
        passage_ids, _, starts, _, stops = regions.T
        positions = starts + np.arange((stops - starts).max())[:, None]
        classes = self._class_of.take(
            term_ids.take(positions, mode="clip"), mode="clip"
        )
        masks = self._class_masks.take(passage_ids * (_TERM_CLASSES + 1) + classes)
        masks[positions >= stops] = 0
        rows = reduce(_advance_lcs, masks, ~np.zeros(len(regions), masks.dtype))
        return np.bitwise_count(~rows) >= self._needed[passage_ids]


def _count_in_order(
    postings: np.ndarray, masks: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the longest common subsequence (LCS) length between each range's rare words and its passage.

    Each range runs from an index in ``starts`` up to, but excluding, the corresponding posting value in ``stops``.
    """
    postings = np.append(postings, np.iinfo(np.int64).max)
    rows = ~np.zeros(len(starts), masks.dtype)
    active = np.arange(len(starts))
    cursors = starts
    while len(cursors):
        rows[active] = _advance_lcs(rows[active], masks[cursors])
        remaining = np.flatnonzero(postings[cursors + 1] < stops[active])
        active = active[remaining]
        cursors = cursors[remaining] + 1
    return np.bitwise_count(~rows)


def _advance_lcs(rows: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Advance each bit-parallel LCS row by one word. The number of zero bits is the LCS length (Hyyrö, 2004)."""
    matched = rows & masks
    return rows + matched | rows - matched


def _to_bitmask(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has one flag per passage word, into an integer bitmask."""
    return (
        np.packbits(flags, bitorder="little")
        .view(f"<u{PASSAGE_WORDS // 8}")
        .reshape(flags.shape[:-1])
    )
