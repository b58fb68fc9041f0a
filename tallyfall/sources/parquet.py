"""Table source backed by a directory with one Parquet file or subdirectory per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfall.sources.base import Source
from tallyfall.sources.files import HadoopFolder

_SUFFIX = ".parquet"


class ParquetFolder(Source):
    """Tables stored at ``<location>/<name>.parquet``.

    Tables listed in ``schemas`` are read with the given schema; other schemas are inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, location)
        self._schemas = schemas or {}

    def list_tables(self) -> list[str]:
        return [
            name.removesuffix(_SUFFIX)
            for name in self._folder.names()
            if name.endswith(_SUFFIX)
        ]

    def read_table(self, name: str) -> DataFrame:
        reader = self._spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self._folder.locate(name + _SUFFIX))

    def stamp(self, name: str) -> str:
        return self._folder.stamp(name + _SUFFIX)
