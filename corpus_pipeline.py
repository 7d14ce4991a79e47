"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input data directory, which contains
the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.frames import limit_arrow_batches
from tillworks.llm.jobs import (
    MIN_TOXICITY,
    export_tokens,
    plan_source_mix,
    train_toxicity,
)
from tillworks.llm.mixing import apply_mix, compute_document_sizes
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.tables import read_corpus_table
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.scratch import IterationState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model and drop the documents it classifies as toxic."""
    limit_arrow_batches(spark)
    return drop_toxic(
        docs,
        train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")),
        MIN_TOXICITY,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their original ID."""
    return apply_mix(docs, plan_source_mix(compute_document_sizes(docs)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    limit_arrow_batches(spark)
    return export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, each reading the previous stage's Parquet output.

    Token files are written to ``output_dir`` if given, otherwise to an application-scoped scratch directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        stage_kwargs = {"output_dir": output_dir} if stage is write_tokens else {}
        docs = state.advance(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
