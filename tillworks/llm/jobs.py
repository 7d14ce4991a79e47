"""Jobs that run the corpus operators on the stored tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillworks.llm.decontamination import flag_contamination
from tillworks.llm.fingerprints import with_fingerprints
from tillworks.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_copies,
)
from tillworks.llm.near_duplicates import find_near_duplicates
from tillworks.llm.quality import fit_quality_model, score_quality
from tillworks.llm.secret_scan import find_secrets, fit_randomness_model, label_tokens
from tillworks.llm.tables import read_corpus_table
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.tokenizing import TextEncoder
from tillworks.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tillworks.llm.url_filter import (
    BLOCKLIST_WORDS,
    UrlRule,
    fit_segmenter,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from tillworks.llm.warc import chunk_pages, describe_records, read_warc, write_warc
from tillworks.sources.scratch import create_scratch_dir

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# The number of folds, and the fold whose labels are held out for testing.
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
WEIGHT_CYCLE = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sketch and estimated number of distinct shingles."""
    sketched = with_fingerprints(read_corpus_table(spark, data_dir, "documents"))
    return sketched.select("doc_id", "sketch", "distinct_shingles")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item, and identify the matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's location and checksum."""
    return export_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document. ``base_sha256`` hashes the spans matched by fixed patterns."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(docs, fit_randomness_model(label_tokens(docs))).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_secrets(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_secrets("random")).cast("bigint").alias("n_random"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to a word-based classifier."""
    pages = read_corpus_table(spark, data_dir, "pages")
    segmenter = fit_segmenter(pages, BLOCKLIST_WORDS)
    classified = classify_urls(
        pages, fit_url_model(label_by_words(pages, segmenter), segmenter), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a quarter of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_held_out(*QUALITY_FOLD)))
    )
    return _select_predictions(scored, "quality_score", QUALITY_FOLD, MIN_QUALITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _select_predictions(
        score_toxicity(docs, train_toxicity(docs, labels)),
        "toxicity",
        TOXICITY_FOLD,
        MIN_TOXICITY,
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    return with_copies(sizes, plan_source_mix(sizes, seed)).selectExpr(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "copies * document.size AS taken",
        "copies",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back and summarise each record."""
    folder = output_dir or create_scratch_dir(spark, "warc")
    write_warc(chunk_pages(read_corpus_table(spark, data_dir, "pages")), folder)
    return describe_records(read_warc(spark, folder))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, excluding the held-out labels."""
    return fit_toxicity_model(docs, labels.filter(~_is_held_out(*TOXICITY_FOLD)))


def plan_source_mix(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mixing plan with the standard weights, budget and epoch limit."""
    return plan_mix(
        sizes,
        assign_cyclic_weights(sizes, WEIGHT_CYCLE),
        BUDGET_RATIO,
        MAX_EPOCHS,
        seed,
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read their index back. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = output_dir or create_scratch_dir(docs.sparkSession, "token-files")
    write_token_files(
        docs, TextEncoder(tokenizer_path, EOS_TOKEN_ID, by_words=True), folder
    )
    return read_token_files(docs.sparkSession, folder, with_ids=False)


def _is_held_out(num_folds: int, test_fold: int) -> Column:
    """Check whether a document is in the test fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        test_fold
    )


def _select_predictions(
    scored: DataFrame, score: str, fold_spec: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col(score) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out(*fold_spec).alias("held_out"),
        col(score).alias("score"),
        predicted,
    )
