"""Deterministic pseudorandom values.

``F.rand`` depends on the partitioning and, after a shuffle, can even change on a task retry. These
functions hash a seed with the row key, so a row gets the same value on every run.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.functions.columns import ColumnLike, as_column


def uniform_draw(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 11) / 2.0**53


def gen_uuid(key: ColumnLike, seed: int) -> Column:
    """Return the seeded MD5 digest of a unique key, formatted as a UUID."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
