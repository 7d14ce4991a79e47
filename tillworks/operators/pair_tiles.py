"""Task-local co-occurrence counting for one tile of the item-by-item matrix.

A tile covers the pairs with one item from each of two blocks, or both from one block on the diagonal.
It receives all basket lines that can form such pairs, so its counts are complete and the task emits only results.
This module imports nothing from the package, so that it can be shipped to the executors with the job.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CELLS_PER_STEP = 200_000
MAX_MASKED = 63


class Tile:
    """A tile's large-basket ``lines`` and the ``precounted`` pairs from small baskets.

    ``lines`` has ``basket``, ``item`` and ``side``: -1 or 1 for the item's block, or 0 on the diagonal.
    ``precounted`` has ``item``, ``partner`` and ``baskets``. Both also have the ``prefix`` columns, and only
    items with the same prefix form pairs.
    """

    def __init__(self, lines: pa.Table, precounted: pa.Table, prefix: Sequence[str]):
        self._names = [*prefix, "item"]
        tables = [
            lines.select(self._names),
            precounted.select(self._names),
            precounted.select([*prefix, "partner"]),
        ]
        columns = [
            np.concatenate([part.to_numpy() for part in parts])
            for parts in zip(*(t.columns for t in tables))
        ]

        # Dictionary-encode items in (prefix, id) order, so an item's partners form a contiguous range after it.
        codes = np.zeros(len(columns[0]), np.int64)
        for column in columns:
            prefixes = codes
            ranks = np.unique(column, return_inverse=True)[1]
            _, unique_idx, codes = np.unique(
                prefixes * len(column) + ranks, return_index=True, return_inverse=True
            )
        self._values = [column[unique_idx] for column in columns]
        self._prefix_stop = np.searchsorted(
            prefixes[unique_idx], prefixes[unique_idx], "right"
        )
        self._width = len(unique_idx)

        items, first_items, second_items = np.split(
            codes, [len(lines), len(lines) + len(precounted)]
        )
        self._known_pairs, order = np.unique(
            first_items * self._width + second_items, return_index=True
        )
        self._known_counts = precounted["baskets"].to_numpy()[order]

        order = np.argsort(items)
        self._items = items[order]
        self._first_line = np.searchsorted(self._items, np.arange(self._width + 1))
        self._basket_ids, self._baskets = np.unique(
            lines["basket"].to_numpy()[order], return_inverse=True
        )
        # Slots are flat indices into a sparse (basket, side) x item matrix.
        # ``_facing`` holds, for each line, the offset of the matrix row that contains its partners.
        sides = lines["side"].to_numpy()[order]
        self._filled_slots = np.sort(
            (self._baskets * 2 + (sides > 0)) * self._width + self._items
        )
        self._facing = (self._baskets * 2 + (sides < 0)) * self._width

    def frequent_pairs(self, min_baskets: int) -> pa.Table:
        """Return the pairs that occur in at least ``min_baskets`` baskets."""
        pairs = self.pair_counts(min_baskets - 1, min_baskets)
        total = pairs["baskets"].to_numpy() + pairs["masked_baskets"].to_numpy()
        return pairs.drop_columns(["baskets", "masked_baskets"]).append_column(
            "baskets", [total]
        )

    def pair_counts(self, masked: int, min_baskets: int = 1) -> pa.Table:
        """Return the pairs found outside the ``masked`` largest baskets, with their unmasked and masked counts."""
        masks = self._masks(masked)
        chunks = []
        for first, second, count in self._count_unmasked(masks):
            masked_count = np.bitwise_count(
                masks.items[first] & masks.items[second]
            ).astype(np.int64)
            chunks.append(
                [
                    col[count + masked_count >= min_baskets]
                    for col in (first, second, count, masked_count)
                ]
            )
        first, second, count, masked_count = map(np.concatenate, zip(*chunks))
        return self._pairs(first, second, baskets=count, masked_baskets=masked_count)

    def locate(self) -> pa.Table:
        """Return each precounted pair with every ``basket`` containing it, probing only its rarer item's baskets."""
        first, second = np.divmod(self._known_pairs, self._width)
        line_counts = np.diff(self._first_line)
        rarer_item = np.where(line_counts[first] <= line_counts[second], first, second)
        other_item = first + second - rarer_item
        probe_counts = line_counts[rarer_item]
        chunks = []
        for start, stop in _iter_chunk_bounds(probe_counts):
            pair_idx = np.repeat(np.arange(start, stop), probe_counts[start:stop])
            line_idx = _concat_ranges(
                self._first_line[rarer_item[start:stop]], probe_counts[start:stop]
            )
            matched = self._is_filled(self._facing[line_idx] + other_item[pair_idx])
            chunks.append(
                (pair_idx[matched], self._basket_ids[self._baskets[line_idx[matched]]])
            )
        matched_pair_idx, baskets = map(np.concatenate, zip(*chunks))
        return self._pairs(
            first[matched_pair_idx], second[matched_pair_idx], basket=baskets
        )

    def partner_counts(self) -> pa.Table:
        """Count each item's distinct partners within the tile. Requires an empty prefix."""
        masks = self._masks(1)
        counts = np.zeros(self._width, np.int64)
        masked_items = self._items[masks.lines]
        row_offsets = self._facing[masks.lines]
        row_sizes = self._slots_before(row_offsets + self._width) - self._slots_before(
            row_offsets
        )
        counts[masked_items] = row_sizes - self._is_filled(row_offsets + masked_items)
        for first, second, _ in self._count_unmasked(masks):
            uncounted = masks.items[first] & masks.items[second] == 0
            np.add.at(counts, np.concatenate([first[uncounted], second[uncounted]]), 1)
        return pa.table({"item": self._values[-1], "partners": counts})

    def _masks(self, count: int) -> "_Masks":
        # Break ties by the smaller id, so that all splits of a tile mask the same baskets.
        largest = np.argsort(-np.bincount(self._baskets), kind="stable")[
            : min(count, MAX_MASKED)
        ]
        basket_bits = np.zeros(len(self._basket_ids), np.int64)
        basket_bits[largest] = 1 << np.arange(len(largest))
        item_masks = np.zeros(self._width, np.int64)
        np.bitwise_or.at(item_masks, self._items, basket_bits[self._baskets])
        return _Masks(item_masks, basket_bits[self._baskets] > 0)

    def _count_unmasked(
        self, masks: "_Masks"
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (first item, second item, count) arrays for pairs in unmasked baskets, chunked by first item."""
        starts = self._slots_before(self._facing + self._items + 1)
        sizes = np.where(
            masks.lines,
            0,
            self._slots_before(self._facing + self._prefix_stop[self._items]) - starts,
        )
        slot_items = self._filled_slots % self._width
        for start, stop in _iter_chunk_bounds(
            np.bincount(self._items, sizes, self._width)
        ):
            line_slice = slice(self._first_line[start], self._first_line[stop])
            second_items = slot_items[
                _concat_ranges(starts[line_slice], sizes[line_slice])
            ]
            first_items = np.repeat(self._items[line_slice], sizes[line_slice])
            pairs, counts = np.unique(
                first_items * self._width + second_items, return_counts=True
            )

            known_slice = slice(
                *np.searchsorted(
                    self._known_pairs, [start * self._width, stop * self._width]
                )
            )
            known_pairs = self._known_pairs[known_slice]
            known_counts = self._known_counts[known_slice]
            pair_idx = np.searchsorted(pairs, known_pairs)
            matched = np.searchsorted(pairs, known_pairs, "right") > pair_idx
            counts[pair_idx[matched]] += known_counts[matched]
            yield *np.divmod(
                np.append(pairs, known_pairs[~matched]), self._width
            ), np.append(counts, known_counts[~matched])

    def _pairs(
        self, first: np.ndarray, second: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        item_cols = {
            name: values[first] for name, values in zip(self._names, self._values)
        }
        return pa.table(
            {**item_cols, "partner": self._values[-1][second], **extra_cols}
        )

    def _slots_before(self, slots: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._filled_slots, slots)

    def _is_filled(self, slots: np.ndarray) -> np.ndarray:
        return self._filled_slots.take(self._slots_before(slots), mode="clip") == slots


class _Masks(NamedTuple):
    """Membership in the tile's largest baskets: a bitmask per item (one bit per basket) and a flag per line."""

    items: np.ndarray
    lines: np.ndarray


def _iter_chunk_bounds(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split ``costs`` into (start, stop) index ranges, each with a total cost of about ``CELLS_PER_STEP``."""
    chunk_ids = (np.cumsum(costs) - costs) // CELLS_PER_STEP
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(costs)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
