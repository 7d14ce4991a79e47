"""Time-based train/test splits for evaluating models on held-out dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit


def get_cutoff_date(df: DataFrame, date_col: str, days: int) -> Column:
    """Return the date ``days`` days before the latest ``date_col``, as a literal to allow predicate pushdown."""
    return lit(df.agg(date_sub(F.max(date_col), days)).first()[0]).cast("date")
