"""Feed schema profiling to detect upstream schema drift and when it started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    map_keys,
    map_values,
    posexplode,
    reverse,
)

from tillworks.functions import json_values
from tillworks.functions.columns import alias_columns
from tillworks.sources import feed


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Return the record count, file count and earliest arrival time per top-level field and JSON type.

    Only lines that are complete JSON objects are included. For duplicate keys in a line, the last value is used.
    """
    fields = (
        feed.with_tokens(lines)
        .withColumns(
            {
                "names": reverse(map_keys("tokens")),
                "tokens": reverse(map_values("tokens")),
            }
        )
        .select(
            "file_name",
            "landed_at",
            "names",
            posexplode("tokens").alias("position", "token"),
        )
        .withColumn("name", get("names", "position"))
        .filter("array_position(names, name) = position + 1")
    )
    group_cols = alias_columns(
        field_name=json_values.as_string(col("name")),
        json_type=json_values.json_type(col("token")),
    )
    return fields.groupBy(*group_cols).agg(
        *alias_columns(
            records=count("*"),
            files=count_distinct("file_name"),
            first_landed_at=F.min("landed_at"),
        )
    )


def feed_schema_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed types of each feed field and when each type was first seen."""
    return profile_field_types(feed.read_archive(spark, data_dir))
