"""Vectorized, task-local processing of text as dictionary-encoded words.

Texts are processed in batches of about 1 MB, and each distinct word is processed once per batch.
This avoids per-word Python overhead and bounds worker memory by the batch size or the longest text.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1024 * 1024
# Added to each row's text size so that batches of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def without(self, positions: np.ndarray) -> "Words":
        """Return a copy without the words at ``positions``, which must be sorted in ascending order."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return self._replace(codes=np.delete(self.codes, positions), offsets=offsets)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry mapped to its replacement, which may be zero or more words."""
        replacement_words = split_words(replacements)
        lengths = replacement_words.counts[self.codes]
        codes = replacement_words.codes[
            spans(replacement_words.offsets[self.codes], lengths)
        ]
        return Words(
            replacement_words.vocabulary,
            codes,
            lengths_to_offsets(lengths)[self.offsets],
        )

    def joined(self) -> pa.Array:
        """Decode the texts, joining words with a single space."""
        word_lists = pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.vocabulary.take(self.codes)
        )
        return pc.binary_join(word_lists, " ")


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on runs of ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.values.dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )
    return words.without(
        np.flatnonzero(words.codes == encoded.dictionary.index("").as_py())
    )


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, about ``BATCH_BYTES`` each, replacing nulls with empty strings."""
    for start, stop in iter_batch_bounds(texts):
        yield texts[start:stop].cast(pa.string()).fill_null("")


def iter_batch_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` indices that split a string or binary array into batches of about ``BATCH_BYTES``."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=-1))
    yield from pairwise([*starts.tolist(), len(values)])
    # Both allocators retain freed memory. Release it so an idle worker doesn't stay at peak usage in later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that returns one value per text in a batch."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(batch) for batch in iter_text_batches(texts)])

    return arrow_udf(apply, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 31-bit integers, with their counts."""
    keys, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def as_byte_view(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]
