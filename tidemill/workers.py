"""Make the library importable in the Python workers of executors that don't have it installed."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tidemill.scratch import create_scratch_dir
from tidemill.session import configure

_PACKAGE_DIR = Path(__file__).parent
_prepared_contexts = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    spark_context = configure(spark).sparkContext
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if spark_context in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = (
        create_scratch_dir(spark, "modules") / f"{_PACKAGE_DIR.name}-modules.zip"
    )
    archive_path.write_bytes(zip_buffer.getvalue())
    spark_context.addPyFile(archive_path.qualified_uri)
    _prepared_contexts.add(spark_context)
