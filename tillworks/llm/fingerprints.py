"""Document fingerprints: bottom-k sketches of word-shingle hashes, using only Spark SQL functions.

A sketch is the ascending array of a text's ``k`` smallest distinct shingle hashes. Merging sketches gives the
sketch of the union, whose hashes are a uniform sample of that union. Jaccard similarity, containment and the
number of distinct shingles are estimated from that sample with an error of about ``1 / sqrt(k)``, and are
exact when the sets have fewer than ``k`` shingles. Sketches can only be merged or compared if they were
built with the same ``k`` and shingle width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import ColumnLike, as_column
from tillworks.llm.frames import bind, text_or_empty
from tillworks.operators.ordering import top_k_rows

SKETCH_SIZE = 128
SHINGLE_WIDTH = 5
SHINGLES_PER_PART = 512

_MAX_HASH = 2**63 - 1


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Add the ``sketch`` of each row's ``text`` and its estimated ``distinct_shingles``, without a shuffle.

    All rows are preserved, including duplicates. Existing columns with those names are replaced.
    """
    sketched = docs.withColumn("sketch", sketch("text", k, width))
    return sketched.withColumn("distinct_shingles", distinct_shingles("sketch", k))


def sketch(
    text: ColumnLike, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in case and whitespace.

    A text with fewer than ``width`` words is a single shingle. Null or blank text produces an empty sketch.
    Long texts are processed in chunks, so only hashes that can still enter the sketch are sorted.
    """

    def sketch_words(word_hashes: Column) -> Column:
        num_shingles = greatest(size(word_hashes) - width + 1, lit(1))

        def merge_chunk(acc: Column, start: Column) -> Column:
            positions = sequence(
                start, least(start + SHINGLES_PER_PART - 1, num_shingles)
            )
            hashes = transform(
                positions,
                lambda pos: shiftrightunsigned(
                    xxhash64(F.slice(word_hashes, pos, width)), 1
                ),
            )
            return merge(
                acc, _filter_to_threshold(hashes, _sketch_threshold(acc, k)), k
            )

        chunk_starts = sequence(lit(1), num_shingles, lit(SHINGLES_PER_PART))
        return when(
            size(word_hashes) > 0, aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    words = array_remove(split(lower(text_or_empty(text)), r"\s+"), "")
    return bind(transform(words, lambda word: xxhash64(word)), sketch_words)


def merge(left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group, such as the chunks of a book or the documents of a source.

    Chunks that overlap by ``width - 1`` words give exactly the sketch of the whole text. Null keys form their own
    group, and null sketches are treated as empty. Each group is limited to ``k`` hashes before ``collect_list``.
    """
    hashes = sketches.select(
        struct(*by).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k = top_k_rows(hashes, ["hash"], k, by=["key"])
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard(
    left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
    intersection = array_intersect(left, right)
    return bind(
        merge(left, right, k),
        lambda union: _size_ratio(
            _filter_to_threshold(intersection, _sketch_threshold(union, k)), union, 1.0
        ),
    )


def estimate_containment(
    query: ColumnLike, reference: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that are also in ``reference``.

    Return 1 for an empty query, and null if ``reference`` is so much larger that every query hash exceeds its threshold.
    """
    comparable_hashes = _filter_to_threshold(
        as_column(query), _sketch_threshold(as_column(reference), k)
    )
    return _size_ratio(
        array_intersect(query, reference),
        comparable_hashes,
        when(size(query) == 0, 1.0),
    )


def distinct_shingles(hashes: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the shingle set from its ``k``-th smallest hash."""
    estimate = (
        (k - 1) * float(_MAX_HASH) / (_sketch_threshold(as_column(hashes), k) + 1.0)
    )
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(estimate)


def sketch_to_hex(hashes: ColumnLike) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the threshold up to which the sketch contains every hash of its set."""
    return coalesce(get(hashes, k - 1), lit(_MAX_HASH))


def _filter_to_threshold(hashes: Column, threshold: Column) -> Column:
    return bind(threshold, lambda limit: F.filter(hashes, lambda value: value <= limit))


def _size_ratio(subset: Column, superset: Column, default: Column | float) -> Column:
    return when(size(superset) == 0, default).otherwise(size(subset) / size(superset))


def _empty_sketch() -> Column:
    return array().cast("array<bigint>")
