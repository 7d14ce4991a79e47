"""Pricing for line items that reference a product by its position in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions.numeric import finite
from tillworks.operators.lookups import lookup_position


def price_by_position(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``product_id`` and ``price`` by ``product_position`` and compute each line's ``amount``.

    Positions are zero-based in product id order. Ids have gaps, so positions and ids are not interchangeable.
    """
    priced = lookup_position(
        lines,
        products.select("product_id", "price"),
        "product_position",
        ["product_id"],
    )
    return priced.withColumn("amount", col("quantity") * finite("price"))
