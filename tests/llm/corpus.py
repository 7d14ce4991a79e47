"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, assert_same_rows, make_df
from tillworks.catalog import get_equivalent_sql
from tillworks.llm.tables import SCHEMAS

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "size",
    "copies",
    "seed",
    "kept",
    "count",
    "col",
    "_salt",
    "score",
    "a.b",
    "x y",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
_VOCABULARY = sorted(
    {
        "".join(random.Random(seed).choices(_SYLLABLES, k=2 + seed % 2))
        for seed in range(4000)
    }
)
random.Random(0).shuffle(_VOCABULARY)
_ZIPF_WEIGHTS = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]


def words(seed: object, num_words: int) -> list[str]:
    """Sample words from a Zipf-like distribution, deterministically for a given seed."""
    return random.Random(str(seed)).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=num_words)


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blanks, special characters, a very long text, a duplicate row and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ÉCOLE école 😀\N{NO-BREAK SPACE}漢字 \x00 it's <|endoftext|> 12.5%"),
        (6, generate_text("long", 60_000)),
        (7, generate_text("twice", 40)),
        (7, generate_text("twice", 40)),
        (8, generate_text("first", 30)),
        (8, generate_text("second", 30)),
        (None, generate_text("no id", 30)),
        (-(2**63), "x" * 50_000),
        (2**63 - 1, "one"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, list(rows))


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def assert_job_matches_sql(spark: SparkSession, job, data_dir: str) -> pa.Table:
    """Assert that the job matches its equivalent SQL on the columns the SQL selects, and return the full job result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, stored(data_dir, name))
        expected = connection.sql(get_equivalent_sql(job)).to_arrow_table()
    result = job(spark, data_dir).toArrow()
    assert result.select(expected.column_names).schema.types == expected.schema.types
    assert_same_rows(result.select(expected.column_names), expected)
    return result
