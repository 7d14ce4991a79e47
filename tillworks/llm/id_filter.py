"""Prefilter documents against a list of ids with a Bloom filter, to avoid shuffling the text of definite non-matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum size of the filter in 64-bit words, regardless of the number of ids.
FILTER_WORDS = 2**21


def split_by_bloom_filter(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` may be in ``ids`` and rows whose ``doc_id`` definitely is not.

    The single-hash Bloom filter allows false positives, so the first DataFrame still needs an exact join.
    A saturated filter only makes that join larger.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_idx = pmod(shiftright(id_hash, 6), lit(FILTER_WORDS))
    bit_idx = pmod(id_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bloom_filter = ids.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    joined = df.withColumn("word", word_idx).join(
        broadcast(bloom_filter), "word", "left"
    )
    is_candidate = getbit("bits", bit_idx).eqNullSafe(1)
    return joined.filter(is_candidate).drop("word", "bits"), joined.filter(
        ~is_candidate
    ).drop("word", "bits")
