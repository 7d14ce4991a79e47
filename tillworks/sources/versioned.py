"""Versioned Parquet tables that tolerate failed and retried writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillworks.sources import filesystem
from tillworks.sources.readers import Schema, as_struct, empty_table, scan_parquet

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one ``<column>=<number>`` subdirectory per version.

    A version is committed only once it is fully written. Rewriting a version overwrites only that
    version, which makes the table an idempotent sink for numbered micro-batches.
    """

    path: str
    schema: Schema
    column: str = "version"

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version."""
        df.select(*as_struct(self.schema).names).write.parquet(
            self._folder(version), mode="overwrite"
        )
        # Write the success marker explicitly, because clusters can disable the one Spark normally writes.
        filesystem.touch(df.sparkSession, f"{self._folder(version)}/{_SUCCESS_MARKER}")

    def latest_version(self, spark: SparkSession) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(
            (
                version
                for version in reversed(self._numbers(spark))
                if self._is_complete(spark, version)
            ),
            -1,
        )

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest. The table is empty before version 0."""
        version = self.latest_version(spark) if version is None else version
        if version < 0:
            return empty_table(spark, self.schema)
        return scan_parquet(spark, self._folder(version), self.schema)

    def read_versions(self, spark: SparkSession) -> DataFrame:
        """Read all versions up to the latest committed one, including the version column."""
        schema = StructType(
            [*as_struct(self.schema), StructField(self.column, LongType())]
        )
        if (latest := self.latest_version(spark)) < 0:
            return empty_table(spark, schema)
        return scan_parquet(spark, self.path, schema).filter(
            f"{self.column} <= {latest}"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self.column}={version}"

    def _numbers(self, spark: SparkSession) -> list[int]:
        names = filesystem.list_names(spark, self.path, f"{self.column}=*")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _is_complete(self, spark: SparkSession, version: int) -> bool:
        return filesystem.exists(spark, f"{self._folder(version)}/{_SUCCESS_MARKER}")
