"""Make the library importable in the executors' Python workers, whether or not it is installed there."""

import io
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyfall.sources.files import HadoopFolder
from tallyfall.sources.scratch import create_scratch_dir

_PACKAGE = Path(__file__).parents[1]


def ship_library() -> None:
    """Distribute the library's source to all current and future executors. Call this before creating a Python UDF."""
    _add_package_archive(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _add_package_archive(context: SparkContext) -> None:
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    archive_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    scratch_dir = HadoopFolder(spark, create_scratch_dir(spark, "library"))
    scratch_dir.create_bytes(archive_name, buffer.getvalue())
    context.addPyFile(scratch_dir.uri(archive_name))
