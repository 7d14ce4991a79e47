"""Column expressions for text labels."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

from tillworks.functions.columns import ColumnLike

TRIM_CHARS = " \t\N{NO-BREAK SPACE}"


def plain_label(label: ColumnLike) -> Column:
    """Trim and lowercase a label so that case and padding variants compare equal."""
    return lower(btrim(label, lit(TRIM_CHARS)))
