"""Read and write tables in a Spark catalog database."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.sources.base import Source
from tallyfall.sources.scratch import create_scratch_dir


class CatalogDatabase(Source):
    """The tables and permanent views of one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self.name = database

    @classmethod
    def ensure(
        cls, spark: SparkSession, database: str | None = None
    ) -> "CatalogDatabase":
        """Get or create the database. If no name is given, create a new one in a scratch directory."""
        name = database or f"tallyfall_{uuid.uuid4().hex}"
        location_clause = (
            "" if database else f" LOCATION {create_scratch_dir(spark, 'database')!r}"
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
        return cls(spark, name)

    def list_tables(self) -> list[str]:
        return sorted(
            table.name
            for table in self._spark.catalog.listTables(self.name)
            if not table.isTemporary
        )

    def read_table(self, name: str) -> DataFrame:
        return self._spark.table(self._qualified(name))

    def create_table(
        self,
        name: str,
        df: DataFrame,
        bucket_by: Sequence[str] = (),
        buckets: int = 256,
        partition_by: str | None = None,
    ) -> None:
        """Write ``df`` as an external Parquet table in a new directory. The table must not already exist.

        Two tables with the same ``bucket_by`` columns and number of ``buckets`` join on those columns without
        a shuffle. Such a join reads each bucket in a single task, so avoid bucketing by skewed keys.
        """
        if bucket_by:
            bucketed_df = df.withColumn(
                "bucket_number", F.pmod(F.hash(*bucket_by), buckets)
            )
            rebalanced_df = bucketed_df.hint("rebalance", "bucket_number").drop(
                "bucket_number"
            )
            writer = rebalanced_df.write.bucketBy(buckets, *bucket_by).sortBy(
                *bucket_by
            )
        else:
            writer = df.write
        table_path = f"{self._spark.catalog.getDatabase(self.name).locationUri}/{name}-{uuid.uuid4().hex}"
        writer.saveAsTable(
            self._qualified(name),
            format="parquet",
            partitionBy=partition_by,
            path=table_path,
        )

    def rename_over(self, name: str, target: str) -> None:
        """Rename a table to ``target``, replacing any existing table or view with that name."""
        if self._spark.catalog.tableExists(self._qualified(target)):
            self.drop(target)
        self._spark.sql(
            f"ALTER TABLE {self._qualified(name)} RENAME TO {self._qualified(target)}"
        )

    def drop(self, name: str) -> None:
        """Drop a table or view. Tables from ``create_table`` are external, so their data files are retained."""
        object_type = (
            "VIEW"
            if self._spark.catalog.getTable(self._qualified(name)).tableType == "VIEW"
            else "TABLE"
        )
        self._spark.sql(f"DROP {object_type} {self._qualified(name)}")

    def _qualified(self, name: str) -> str:
        return f"{self.name}.`{name}`"
