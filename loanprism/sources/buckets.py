"""Bucketing for stored tables, to avoid shuffling them in joins on the bucket key."""

import hashlib
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket layout, accessed via external tables in ``namespace`` as Spark tracks bucketing only in its catalog."""

    key: str
    count: int
    namespace: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket."""
        table_name = self._name(df.sparkSession, "writing", [path])
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(table_name, format="parquet", path=path)
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def catalog_table(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> str:
        """Register an external table over ``paths`` if it is not already in the catalog, and return its name.

        Each path becomes a partition of one table, because a union of bucketed tables would require another shuffle.
        """
        table_name = self._name(spark, "buckets", paths)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}, folder INT) USING parquet PARTITIONED BY (folder)
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {{at}}
            """,
            at=posixpath.dirname(paths[0]),
        )
        for index, path in enumerate(paths):
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS PARTITION (folder = {index}) LOCATION {{at}}",
                at=path,
            )
        return table_name

    def _name(self, spark: SparkSession, prefix: str, paths: Sequence[str]) -> str:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)}")
        return f"{quote_identifier(self.namespace)}.{prefix}_{hashlib.sha256(' '.join(paths).encode()).hexdigest()[:32]}"
