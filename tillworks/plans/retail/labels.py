"""Category mapping, label encoding and label normalization for retail orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillworks.operators.cleaning import dedup_first, find_canonical_labels
from tillworks.operators.encoding import (
    build_dictionaries,
    encode_categories,
    translate,
)
from tillworks.operators.lookups import lookup_literal
from tillworks.sources.scratch import materialize, create_scratch_dir
from tillworks.sources.tables import read_table
from tillworks.sources.writers import write_partitioned

# Not every sub-category maps to a category.
CATEGORY_BY_SUB_CATEGORY = {
    "Chairs": "Furniture",
    "Tables": "Furniture",
    "Binders": "Office Supplies",
    "Phones": "Technology",
    "Copiers": "Technology",
}
ENCODED_COLUMNS = ("sub_category", "category", "area")
FREE_TEXT_COLUMNS = ("sub_category", "area", "region_name")


def with_category(orders: DataFrame) -> DataFrame:
    """Add each order's ``category``, or null if its sub-category has no exact match in the mapping."""
    return orders.withColumn(
        "category", lookup_literal("sub_category", CATEGORY_BY_SUB_CATEGORY)
    )


def encode_labels(orders: DataFrame, dictionary_path: str) -> DataFrame:
    """Return each order's category and label codes, and write the dictionaries partitioned by ``column_name``."""
    enriched = with_category(orders)
    dictionaries = write_partitioned(
        build_dictionaries(enriched, ENCODED_COLUMNS), dictionary_path, ["column_name"]
    )
    encoded = encode_categories(
        enriched.withColumn("category_label", enriched.category),
        dictionaries,
        ENCODED_COLUMNS,
    )
    code_cols = [
        encoded[name].cast("int").alias(f"{name}_code") for name in ENCODED_COLUMNS
    ]
    return encoded.select(
        "row_no", encoded.category_label.alias("category"), *code_cols
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalize labels, then deduplicate the orders, keeping the first occurrence, and add ``category``.

    ``copies`` is the number of source rows that each deduplicated order represents.
    """
    label_mapping = materialize(find_canonical_labels(orders, FREE_TEXT_COLUMNS))
    normalized = translate(
        orders, label_mapping, FREE_TEXT_COLUMNS, "label", "preferred_label"
    )
    return with_category(
        dedup_first(
            normalized, orders.drop("row_no").columns, "row_no", copies=count("*")
        )
    )


def retail_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each order's category, and replace its labels with integer codes."""
    path = f"{output_dir or create_scratch_dir(spark, 'retail')}/dictionaries.parquet"
    return encode_labels(read_table(spark, data_dir, "retail_orders"), path)


def retail_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels that differ only in case or leading and trailing spaces to their canonical form."""
    label_mapping = find_canonical_labels(
        read_table(spark, data_dir, "retail_orders"), FREE_TEXT_COLUMNS
    )
    return label_mapping.withColumnRenamed("occurrences", "orders")


def retail_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned retail table by normalizing labels, removing duplicates and adding the category."""
    return clean_orders(read_table(spark, data_dir, "retail_orders"))
