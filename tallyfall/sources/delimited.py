"""Lossless CSV reading and writing.

The files follow RFC 4180: UTF-8, a header line, and quotes doubled inside quoted fields. A null is written as
an empty field and an empty string as ``""``, so no value can be mistaken for null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED_RECORD_COLUMN = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to NUL, which would cause NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must be small enough for one task.
_ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, location: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(location)


def read_delimited(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a directory of CSV files. The read fails if a header does not match ``schema``.

    The extra column ``malformed_record`` holds the raw text of each record that doesn't conform to the schema.
    """
    # Spark maps empty fields to this marker and the marker to null, which preserves "" as an empty string.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(
        StructType([*schema, StructField(MALFORMED_RECORD_COLUMN, StringType())])
    )
    return reader.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        nullValue=null_marker,
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
    ).csv(location)
