"""Distribution drift between consecutive batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    when,
)

from tillworks.functions.columns import named_struct
from tillworks.functions.numeric import finite, zero_if_null, safe_ratio
from tillworks.operators.aggregates import group_sum, union_all
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordering import with_preceding_aggregates
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import read_tables

NUMERIC_COLUMNS = ("amount", "quantity")
LABEL_COLUMNS = ("region_id", "category")

_COMPARISON_KEYS = ["batch_no", "column_name", "previous_batch_no"]


def compute_batch_drift(df: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) per column between each batch and the previous one by ``batch_no``.

    Numeric columns use the Kolmogorov-Smirnov statistic, the largest difference between the two empirical CDFs.
    It ignores null and non-finite values, and is null if either batch has no valid values. Categorical columns
    use the total variation distance, treating null as its own category.
    """
    counts = materialize(_align_batch_counts(df))
    totals = group_sum(counts, _COMPARISON_KEYS, ["now", "before"]).toDF(
        *_COMPARISON_KEYS, "value_count", "previous_count"
    )
    with_totals = join_dimension(counts, materialize(totals), _COMPARISON_KEYS)
    is_numeric = col("column_name").isin(*NUMERIC_COLUMNS)

    prefix_sums = {f"{side}_below": (F.sum, side) for side in ("now", "before")}
    cumulative = with_preceding_aggregates(
        with_totals.filter(is_numeric), ["number"], prefix_sums, by=_COMPARISON_KEYS
    ).withColumns(
        {side: col(side) + zero_if_null(f"{side}_below") for side in ("now", "before")}
    )
    abs_diff = F.abs(
        safe_ratio("now", "value_count") - safe_ratio("before", "previous_count")
    )
    distance = when(is_numeric, F.max(abs_diff)).otherwise(
        least(F.sum(abs_diff) / 2, lit(1.0))
    )
    return (
        union_all([cumulative, with_totals.filter(~is_numeric)])
        .groupBy(*totals.columns)
        .agg(distance.alias("distance"))
    )


def _align_batch_counts(df: DataFrame) -> DataFrame:
    """Count each column value in the current (``now``) and previous (``before``) batch of every batch pair."""
    null_number = lit(None).cast("double")
    null_label = lit(None).cast("string")
    structs = [
        named_struct(column_name=lit(name), number=finite(name), label=null_label)
        for name in NUMERIC_COLUMNS
    ]
    for name in LABEL_COLUMNS:
        structs.append(
            named_struct(
                column_name=lit(name),
                number=null_number,
                label=col(name).cast("string"),
            )
        )
    # Keep ignored values with a count of 0 so that a batch with no valid values still gets an output row.
    valid_count = count_if(
        isnotnull("number") | col("column_name").isin(*LABEL_COLUMNS)
    ).alias("rows")
    unpivoted = df.select("batch_no", inline(array(*structs)))
    counts = materialize(unpivoted.groupBy(*unpivoted.columns).agg(valid_count))

    batches = counts.select("batch_no").distinct()
    batch_pairs = materialize(
        with_preceding_aggregates(
            batches, ["batch_no"], {"previous_batch_no": (F.max, "batch_no")}
        ).dropna()
    )
    side_counts = [
        join_dimension(
            counts.withColumnsRenamed({"batch_no": join_key, "rows": side}),
            batch_pairs,
            join_key,
            "inner",
        )
        for join_key, side in (("batch_no", "now"), ("previous_batch_no", "before"))
    ]
    combined = union_all(side_counts).fillna(0, ["now", "before"])
    return group_sum(
        combined, [*_COMPARISON_KEYS, "number", "label"], ["now", "before"]
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in amount, quantity, region and category between consecutive batches."""
    transactions, products = read_tables(
        spark, data_dir, "shop_transactions", "shop_products"
    )
    return compute_batch_drift(
        join_dimension(
            transactions, products.select("product_id", "category"), "product_id"
        )
    )
